"""Exceptions that abort a job before it can publish incorrect results."""


class ReconciliationError(Exception):
    """Base class for errors raised explicitly by this package."""


class MissingColumnsError(ReconciliationError):
    """An input is missing a required column."""


class NoInputError(ReconciliationError):
    """No usable input data was found. `missing` names the input if it is the ledger, holdings or register."""

    def __init__(self, message: str, missing: str | None = None):
        super().__init__(message)
        self.missing = missing


class CorruptTableError(ReconciliationError):
    """A stored table does not match what was published, so it must not be read or updated."""


class ConcurrentRunError(ReconciliationError):
    """Another run published the same output while this one was writing it."""
