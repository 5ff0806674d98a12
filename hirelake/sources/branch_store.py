"""Copy-on-write store for running any job against the live postings without modifying them."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from hirelake.sources.folder_store import FolderStore
from hirelake.workspace import new_folder_path


@dataclass(frozen=True)
class OverlayStore(FolderStore):
    """A store layered over the base table `origin`, which is neither copied nor modified.

    The overlay's files hold only appended rows until a rewrite materializes the full table.
    """

    origin: DataFrame

    @classmethod
    def of(cls, origin: DataFrame) -> Self:
        """Create an overlay on `origin` in the shared working folder."""
        overlay = cls(
            origin.sparkSession, new_folder_path(origin.sparkSession, "store"), origin
        )
        overlay.create()
        return overlay

    def read(self) -> DataFrame:
        is_rewritten = self.version() > 0
        return (
            self.own_rows()
            if is_rewritten
            else self.origin.unionByName(self.own_rows())
        )

    def own_rows(self) -> DataFrame:
        """Read only the postings stored in the overlay's files."""
        return super().read()
