"""Postings store backed by plain Parquet files."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hirelake.operators.constraints import require_valid
from hirelake.schema import POSTING_COLUMNS, POSTING_SCHEMA
from hirelake.sources import files
from hirelake.sources.store import PostingStore

_VERSION_NAME = re.compile(r"version(\d+)")
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class FolderStore(PostingStore):
    """A store of numbered version folders that reads from the latest committed version.

    Appends add files to that version. A rewrite creates the next version and writes its commit
    marker last, so a failed rewrite has no visible effect. Earlier versions are retained for
    in-flight readers.
    """

    spark: SparkSession
    location: str

    def create(self) -> None:
        files.touch(self.spark, self._marker(self.version()))

    def read(self) -> DataFrame:
        return self.spark.read.schema(POSTING_SCHEMA).parquet(self._current_folder())

    def version(self) -> int:
        versions_desc = reversed(self._versions())
        return next(
            (n for n in versions_desc if files.exists(self.spark, self._marker(n))), 0
        )

    def merge(self, postings: DataFrame) -> DataFrame:
        """Upsert postings by id using one join and one write.

        Returns all stored postings with their `action`: `inserted`, `updated` or `unchanged`.
        No new version is committed if all rows are unchanged.
        """
        require_valid(postings)
        content = struct(*(name for name in POSTING_COLUMNS if name != "id"))
        old, new = col("old"), col("new")
        action = (
            when(old.isNull(), "inserted")
            .when(new != old, "updated")
            .otherwise("unchanged")
        )
        merged = (
            self.read()
            .select("id", content.alias("old"))
            .join(postings.select("id", content.alias("new")), "id", "full")
            .select("id", coalesce(new, old).alias("content"), action.alias("action"))
            .select("id", "content.*", "action")
        )
        staged_version = self._draft(merged)
        written = self.spark.read.schema(merged.schema).parquet(
            self._folder(staged_version)
        )
        if written.where("action != 'unchanged'").isEmpty():
            return self.read().withColumn("action", lit("unchanged"))
        self._publish(staged_version)
        return written

    def update(self, columns: Mapping[str, Column]) -> None:
        """Rewrite the store, recomputing columns other than `id` row by row without a shuffle."""
        self._publish(self._draft(self.read().withColumns(dict(columns))))

    def _write(self, postings: DataFrame) -> None:
        self._add_files(postings, self._current_folder())

    def _draft(self, postings: DataFrame) -> int:
        """Write an uncommitted version and return its number. Readers ignore any extra columns."""
        version = max(self._versions()) + 1
        self._add_files(postings, self._folder(version))
        return version

    def _publish(self, version: int) -> None:
        files.touch(self.spark, self._marker(version))

    def _add_files(self, postings: DataFrame, folder: str) -> None:
        postings.write.mode("append").parquet(folder)

    def _versions(self) -> list[int]:
        matches = map(
            _VERSION_NAME.fullmatch, files.list_child_names(self.spark, self.location)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _current_folder(self) -> str:
        return self._folder(self.version())

    def _folder(self, version: int) -> str:
        return f"{self.location}/version{version:06d}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/{_COMPLETE}"
