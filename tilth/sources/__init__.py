"""Readers for the source tables, the database and exported JSON trees."""
