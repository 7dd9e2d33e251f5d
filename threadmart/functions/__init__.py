"""Column expressions for JSON, text and time, using only Spark's built-in functions."""
