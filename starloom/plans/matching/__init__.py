"""Entity resolution jobs that match records within one source system or across two."""
