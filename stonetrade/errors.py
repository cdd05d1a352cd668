"""Errors that callers are expected to handle."""


class MissingDataError(LookupError):
    """A required table or source is missing."""


class ExpiredVersionError(MissingDataError):
    """The requested lake version is outside the retention window."""


class NonReadOnlyStatementError(ValueError):
    """An ad-hoc SQL statement is not read-only."""


class ChangedInputError(RuntimeError):
    """An input has changed, or can change, in a way that an append-only job cannot handle."""
