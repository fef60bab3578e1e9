"""Exceptions raised by the library."""

from pyspark.sql import DataFrame


class SparkmartError(Exception):
    """Base class of every error that the library raises itself."""


class ConfigurationError(SparkmartError):
    """A setting, name or declaration is missing or invalid."""


class RelationExistsError(SparkmartError):
    """A table or view with this name already exists."""


class RelationNotFoundError(SparkmartError):
    """The catalog has no relation of the required name and kind."""


class ColumnMismatchError(SparkmartError):
    """The input columns don't match the schema of the stored relation."""


class OutOfOrderBatchError(SparkmartError):
    """Batches arrived out of order for a target that requires ordering. They remain pending."""


class VerificationError(SparkmartError):
    """A job's output failed post-write verification."""


class RejectedRowsError(SparkmartError):
    """Invalid rows prevented the change. Nothing was written; `violations` lists them."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


class KeyViolationError(RejectedRowsError):
    """A source has null or duplicate keys."""


class IncompatibleTypeError(RejectedRowsError):
    """A stored value is incompatible with the requested column type."""
