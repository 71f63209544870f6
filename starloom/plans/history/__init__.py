"""Jobs that process the version history accumulated by nightly extracts."""
