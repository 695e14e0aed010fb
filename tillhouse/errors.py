"""Exceptions for rejected loads and failed jobs."""

from collections.abc import Mapping


class LoadRejected(Exception):
    """The input data is invalid, so retrying with the same data will not succeed."""

    outcome = "rejected"


class MissingFileError(LoadRejected):
    """The requested file does not exist in the landing folder."""

    outcome = "missing_file"


class ColumnNameCollisionError(LoadRejected):
    """Two columns in a file have the same name after sanitization."""

    outcome = "name_collision"


class MissingColumnError(LoadRejected):
    """A column required by the downstream layer is missing."""

    outcome = "missing_column"


class InvalidPartitionYearError(LoadRejected):
    """An order date's year is not a valid partition value."""

    outcome = "bad_year"


class AmbiguousMatchError(LoadRejected):
    """Multiple source rows in one batch match the same target row."""

    outcome = "ambiguous_match"


class SchemaMismatchError(Exception):
    """A write would change the columns of a table whose schema is fixed."""


class Irreversible(Exception):
    """Rolling back a load would also revert a later change that must be preserved."""


class ReconciliationError(Exception):
    """A job's output does not reconcile with its input."""


class PublishError(Exception):
    """Some tables failed to publish to the warehouse; `failures` maps each table to the reason."""

    def __init__(self, failures: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{table}: {reason}" for table, reason in failures.items())
        )
        self.failures = dict(failures)
