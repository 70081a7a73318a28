"""Pricing and reporting analyses for outlets and outlet groups."""
