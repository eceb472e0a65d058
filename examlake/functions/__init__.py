"""Column expressions based on Spark's built-in functions."""
