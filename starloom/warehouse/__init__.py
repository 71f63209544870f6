"""Declare warehouse tables, conform source rows to them, and load, link and store them."""
