"""The wholesaler's sales data model and the jobs that run on it.

Each job takes a SparkSession and the extracts folder, and returns a DataFrame. Jobs that write tables also take
a ``target`` folder; by default they use a scratch folder that is removed when the application exits.
"""
