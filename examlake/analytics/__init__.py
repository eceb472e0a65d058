"""Listings, aggregates and distributions over the data model."""
