"""Postings store backed by a bucketed Parquet table in the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirelake.operators.sizing import get_shuffle_partitions
from hirelake.schema import POSTING_SCHEMA
from hirelake.sources import files
from hirelake.sources.folder_store import FolderStore
from hirelake.workspace import unique_name

BYTES_PER_BUCKET = 512 * 1024 * 1024


@dataclass(frozen=True)
class TableStore(FolderStore):
    """A table bucketed by id, so a load shuffles only the incoming rows and not the store.

    All state lives under `location`, so `create` can also register the store in a new catalog.

    Attributes:
        name: `table` or `schema.table`.
        buckets: Bucket count for a new store. Defaults to the session's shuffle partition count.
    """

    name: str
    buckets: int | None = None

    def create(self) -> None:
        super().create()
        if schema_name := self.name.rpartition(".")[0]:
            statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder"
            self._run(statement, schema_name, f"{self.location}/schema")
        self._define_table(self.name, self._current_folder(), POSTING_SCHEMA)
        self._show_current_files()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def compact(self) -> None:
        """Compact the files accumulated by appends into one file per bucket."""
        # Ids are unique, so deduplication drops no rows. It forces one read task per bucket,
        # whereas Spark would optimize a repartition away.
        self._publish(self._draft(self.read().dropDuplicates(["id"])))

    def _write(self, postings: DataFrame) -> None:
        # Repartition by the bucket key so that each task does not write to every bucket.
        postings.repartition(self._bucket_count(), "id").write.insertInto(self.name)

    def _publish(self, version: int) -> None:
        super()._publish(version)
        self._show_current_files()

    def _add_files(self, postings: DataFrame, folder: str) -> None:
        """Write bucketed files to `folder` through a temporary external table.

        Bucketed writes require a table. Dropping an external table leaves its files in place.
        """
        temp_table = unique_name(self.name)
        self._define_table(temp_table, folder, postings.schema)
        try:
            postings.write.insertInto(temp_table)
        finally:
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": temp_table})

    def _define_table(self, name: str, folder: str, schema: StructType) -> None:
        statement = (
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY (id) SORTED BY (id) INTO {self._bucket_count()} BUCKETS"
            " LOCATION :folder"
        )
        self._run(statement, name, folder)

    def _show_current_files(self) -> None:
        statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder"
        self._run(statement, self.name, self._current_folder())
        self.spark.catalog.refreshTable(self.name)

    def _run(self, statement: str, name: str, folder: str) -> None:
        # Qualify the path, as the catalog resolves relative paths against its warehouse directory.
        self.spark.sql(
            statement, {"name": name, "folder": files.qualify_path(self.spark, folder)}
        )

    def _bucket_count(self) -> int:
        """Return the bucket count, persisting it in a marker file's name on first use."""
        if stored_counts := files.list_partition_values(
            self.spark, self.location, "buckets"
        ):
            return int(stored_counts[0])
        num_buckets = self.buckets or get_shuffle_partitions(self.spark)
        files.touch(self.spark, f"{self.location}/buckets={num_buckets}")
        return num_buckets
