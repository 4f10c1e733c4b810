"""Exceptions raised by peerpitch jobs."""

from collections.abc import Iterable


class PeerpitchError(Exception):
    """Base class for all errors this library raises intentionally."""


class MissingColumnsError(PeerpitchError):
    """The events are missing columns required to compute the metrics."""

    def __init__(self, columns: Iterable[str], source: str = "events"):
        self.columns = sorted(columns)
        super().__init__(f"{source} lack required columns: {', '.join(self.columns)}")


class UnwritableColumnError(PeerpitchError):
    """A column has a data type that Parquet does not support."""

    def __init__(self, column: str, data_type: str):
        self.column = column
        super().__init__(
            f"column {column!r} of type {data_type} cannot be written to Parquet"
        )


class RoundTripError(PeerpitchError):
    """The rows read back from a table do not match the rows that were written."""


class UnreadableClockError(PeerpitchError):
    """Events with an unparseable clock were found in strict mode."""


class NoMatchesIngestedError(PeerpitchError):
    """No listed match is cached and none could be loaded."""


class MissingTableError(PeerpitchError):
    """A required table has not been written by an upstream job."""


class ChartError(PeerpitchError):
    """The chart definition references an unknown metric or category."""


class OutputFolderConflictError(PeerpitchError):
    """Multiple scopes would be published to the same site folder."""


class PlayerNotInPoolError(PeerpitchError):
    """The requested player is not in the comparison pool."""
