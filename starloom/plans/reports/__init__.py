"""Sales reports. Unless stated otherwise, a report uses the current version of each row."""
