"""Column functions that take column names or SQL expressions as strings."""
