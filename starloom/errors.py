"""Base exception for the library."""


class StarloomError(Exception):
    """Raised when the data, a specification or the warehouse state prevents the requested operation."""
