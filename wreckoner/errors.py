"""Errors that a caller can act on."""


class InputError(ValueError):
    """Raised when a required manifest, table, column or setting is missing or invalid."""
