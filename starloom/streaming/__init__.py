"""Keep warehouse tables up to date as extracts arrive.

Each job takes streaming DataFrames and a warehouse, and returns a writer for the caller to trigger and start.
Extracts can arrive months late and out of order, so no job uses a watermark. State is persisted in warehouse
tables, which scale with the data far more cheaply than a state store.
"""
