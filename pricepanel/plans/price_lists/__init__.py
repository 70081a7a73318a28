"""Analyses of the published price list: coverage gaps, price changes and market comparisons."""
