"""Data quality checks for input rows that would be dropped, be duplicated or distort the reports."""
