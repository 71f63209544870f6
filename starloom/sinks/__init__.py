"""Export warehouse tables to relational databases."""
