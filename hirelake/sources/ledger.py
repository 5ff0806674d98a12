"""Durable log of completed work that lets a restarted job resume where it left off."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources import files


@dataclass(frozen=True)
class Ledger:
    """A log in `folder` with one row per completed unit of work, such as a feed day."""

    spark: SparkSession
    folder: str

    def pending(self, work_units: DataFrame) -> DataFrame:
        """Return the distinct rows of `work_units` that are not yet recorded as completed."""
        distinct_units = work_units.distinct()
        if not files.exists(self.spark, self.folder):
            return distinct_units
        completed_units = self.spark.read.schema(work_units.schema).parquet(self.folder)
        return distinct_units.join(completed_units, work_units.columns, "left_anti")

    def record(self, work_units: DataFrame) -> None:
        work_units.hint("rebalance").write.mode("append").parquet(self.folder)
