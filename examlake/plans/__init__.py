"""Multi-step jobs that publish their results as a set of tables."""
