"""Generic DataFrame operators that take column names and contain no medicine-specific logic."""
