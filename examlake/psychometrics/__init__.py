"""Analyse exam items and estimate abilities from the students' answer vectors."""
