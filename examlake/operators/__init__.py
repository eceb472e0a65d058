"""General-purpose DataFrame operators for large and skewed data."""
