"""Read releases and tables, and publish sets of tables."""
