"""Readers for extracts, CSV files and relational databases."""
