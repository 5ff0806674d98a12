"""Exactly-once stream processing using batch jobs.

Spark's file sink appends each micro-batch as an `arrival` partition. A batch handler then processes
all pending partitions as one *step*, reading state from earlier steps and saving its own tables.
Because the handler runs as a batch job, it pre-aggregates hot keys before any shuffle and is
replanned on each run as its tables grow.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_millis
from pyspark.sql.types import StructType

from hirelake.operators.sizing import prefilter_by_keys
from hirelake.sources import files
from hirelake.workspace import materialize, save_table, tidied_up


@dataclass(frozen=True)
class MicroBatch:
    """A step's input `rows`, with access to its own tables and those of earlier committed steps."""

    rows: DataFrame
    folder: str
    earlier_folders: Sequence[str]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table for this step. Other readers only see it once the whole step commits."""
        return save_table(df, self.folder, name)

    def earlier(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read table `name` from all earlier steps, using the schema of `template_df`."""
        return _read(self.earlier_folders, name, template_df)

    def previous(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read table `name` from the previous step, using the schema of `template_df`."""
        return _read(self.earlier_folders[-1:], name, template_df)

    def save_unseen(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate `df` on `keys` and save the rows whose keys no earlier step has saved.

        Key comparison is null-safe, but the first key column must not contain nulls.
        """
        df = materialize(df.dropDuplicates(list(keys)), "arrived")
        seen_df = prefilter_by_keys(self.earlier(name, df), df, keys[0]).alias("seen")
        join_condition = reduce(
            and_, (col(f"new.{key}").eqNullSafe(col(f"seen.{key}")) for key in keys)
        )
        return self.save(
            name, df.alias("new").join(seen_df, join_condition, "left_anti")
        )


BatchHandler = Callable[[MicroBatch], object]


@dataclass(frozen=True)
class Journal:
    """Manages one stream's checkpoint, arrival partitions and step outputs under `folder`."""

    spark: SparkSession
    folder: str

    def follow(
        self, stream: DataFrame, handler: BatchHandler, every_seconds: int | None = None
    ) -> None:
        """Run `handler` on the data that arrived since the last run. Safe to interrupt at any point.

        Args:
            every_seconds: Polling interval for new files. If set, run continuously.
        """
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
        timestamped_df = stream.withColumn("arrival", unix_millis(current_timestamp()))
        writer = timestamped_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if every_seconds:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start(self._arrivals, format="parquet", partitionBy="arrival")
        try:
            terminated = False
            while not terminated:
                query.awaitTermination(every_seconds)
                terminated = not query.isActive
                self._take_step(timestamped_df.schema, handler)
            query.awaitTermination()
        finally:
            query.stop()

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of a table that each step rewrites, such as running totals."""
        return self.spark.read.parquet(f"{self._step_folders()[-1]}/{name}")

    def appended(self, name: str) -> DataFrame:
        """Read an append-only table, such as alerts, across all committed steps."""
        return self.spark.read.parquet(
            *(f"{folder}/{name}" for folder in self._step_folders())
        )

    def _take_step(self, schema: StructType, handler: BatchHandler) -> None:
        """Run `handler` on committed, unprocessed partitions. The first step runs even if empty."""
        processed_ranges = [
            tuple(map(int, step_name.split("-")[1:]))
            for step_name in self._finished_steps()
        ]
        pending = sorted(
            map(int, files.list_partition_values(self.spark, self._arrivals, "arrival"))
        )
        for min_arrival, max_arrival in reversed(processed_ranges):
            del pending[
                bisect_left(pending, min_arrival) : bisect_right(pending, max_arrival)
            ]
        if processed_ranges and not pending:
            return
        # The file sink's metadata log excludes files from uncommitted micro-batches.
        df = self.spark.read.schema(schema).parquet(self._arrivals)
        df = df.where(col("arrival").isin(pending))
        min_arrival, max_arrival = df.agg(F.min("arrival"), F.max("arrival")).first()
        if processed_ranges and min_arrival is None:
            return
        step_name = f"{len(processed_ranges):09d}-{min_arrival or 0}-{max_arrival or 0}"
        with tidied_up(self.spark):
            handler(
                MicroBatch(
                    df.drop("arrival"),
                    f"{self.folder}/steps/{step_name}",
                    self._step_folders(),
                )
            )
        self._finish(step_name)

    def _finish(self, step_name: str) -> None:
        files.touch(self.spark, f"{self.folder}/finished/{step_name}")

    def _finished_steps(self) -> list[str]:
        return files.list_child_names(self.spark, f"{self.folder}/finished")

    def _step_folders(self) -> list[str]:
        return [f"{self.folder}/steps/{name}" for name in self._finished_steps()]

    @property
    def _arrivals(self) -> str:
        return f"{self.folder}/arrivals"


def _read(step_folders: Sequence[str], name: str, template_df: DataFrame) -> DataFrame:
    if not step_folders:
        return template_df.limit(0)
    reader = template_df.sparkSession.read.schema(template_df.schema)
    return reader.parquet(*(f"{folder}/{name}" for folder in step_folders))
