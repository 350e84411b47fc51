"""Custom exceptions raised by hangarcast jobs."""

from collections.abc import Sequence


class HangarcastError(Exception):
    """Base class for all hangarcast exceptions."""


class SourceError(HangarcastError):
    """An input is unreadable or has an unexpected schema or format. The original error is chained as the cause."""


class InvalidFeaturesError(SourceError):
    """Training stopped because rows lack a feature. `check` has the rows of its input check."""

    def __init__(self, message: str, check: Sequence) -> None:
        super().__init__(message)
        self.check = check


class MissingInputError(HangarcastError):
    """A job can't start because its sensor files, training set or model don't exist."""


class BatchOrderError(HangarcastError):
    """A batch is out of order: a later batch has already been merged or an earlier one is incomplete."""


class OutputError(HangarcastError):
    """A job would overwrite data that isn't the output of a previous run."""


class InvalidModelError(HangarcastError):
    """A saved model isn't a single well-formed binary tree over the known features."""


class ReconciliationError(HangarcastError):
    """The row count of a copied table doesn't match its source."""
