"""Jobs that load, refresh, extend and export the warehouse."""
