"""Common interface for all postings store backends."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from hirelake.operators.constraints import require_valid
from hirelake.schema import POSTING_COLUMNS


class PostingStore(ABC):
    """A store with one row per posting id. Supports a single writer and concurrent readers.

    Columns are always resolved by name; columns outside the store's schema are dropped.
    """

    @abstractmethod
    def create(self) -> None:
        """Create the schema and the table if they do not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all postings with the eleven columns of `POSTING_SCHEMA`."""

    def ids(self) -> DataFrame:
        return self.read().select("id")

    def version(self) -> int:
        """Return a version number that changes when existing rows change, but not on append."""
        return 0

    def append(self, postings: DataFrame) -> None:
        """Validate and append postings, or raise `ConstraintError` without writing any."""
        require_valid(postings, self.ids())
        self._write(postings.select(*POSTING_COLUMNS))

    def append_unseen(self, postings: DataFrame) -> None:
        """Like `append`, but skip the store scan for ids the caller has just verified are new."""
        require_valid(postings)
        self._write(postings.select(*POSTING_COLUMNS))

    @abstractmethod
    def _write(self, postings: DataFrame) -> None:
        """Append validated rows that already match the store's columns and column order."""
