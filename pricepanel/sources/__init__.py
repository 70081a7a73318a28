"""Reading the input tables, staging intermediate results and storing outputs."""
