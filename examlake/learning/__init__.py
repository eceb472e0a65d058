"""Regression, classification and clustering models for exam results."""
