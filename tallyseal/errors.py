"""Shared exceptions, defined separately so that the golden package does not have to import the governed metrics."""


class DefinitionError(ValueError):
    """Raised when a definition is inconsistent or a request cannot be resolved from the definitions."""
