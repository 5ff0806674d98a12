"""Dead-letter storage that keeps rejected records for manual review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from hirelake.operators.listings import collect_run_dates
from hirelake.schema import LISTING_SCHEMA, PAYLOAD_SCHEMA
from hirelake.sources import files
from hirelake.sources.partitions import partitioned_writer
from hirelake.workspace import materialize

_SCHEMAS = {
    "payloads": StructType([*PAYLOAD_SCHEMA])
    .add("feed", "string")
    .add("outcome", "string"),
    "listings": StructType([*LISTING_SCHEMA]).add("reason", "string"),
    "released": (
        StructType()
        .add("feed", "string")
        .add("payload_id", "long")
        .add("run_date", "date")
    ),
}


@dataclass(frozen=True)
class RejectsFolder:
    """Reject logs under `root`, partitioned by month. Writes are idempotent across reruns."""

    spark: SparkSession
    root: str

    def quarantine(self, bad_payloads: DataFrame) -> None:
        """Quarantine failed or malformed responses with their `body` and `outcome`."""
        self._add("payloads", bad_payloads)

    def set_aside(self, listings: DataFrame) -> None:
        """Record listings that would violate the store's key constraint, with their `reason`."""
        self._add("listings", listings)

    def release(self, payloads: DataFrame) -> None:
        """Mark quarantined payloads as released after a successful retry."""
        self._add("released", payloads)

    def payloads(self) -> DataFrame:
        """Return the quarantined payloads that have not been released."""
        rejects = self._read("payloads").drop("month")
        join_keys = _SCHEMAS["released"].fieldNames()
        return rejects.join(self._read("released"), join_keys, "left_anti").select(
            *rejects.columns
        )

    def listings(self) -> DataFrame:
        return self._read("listings").drop("month")

    def _read(self, log_name: str) -> DataFrame:
        schema = StructType([*_SCHEMAS[log_name]]).add("month", "date")
        if not files.exists(self.spark, f"{self.root}/{log_name}"):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{log_name}")

    def _add(self, log_name: str, df: DataFrame) -> None:
        folder = f"{self.root}/{log_name}"
        df = df.select(
            *_SCHEMAS[log_name].fieldNames(), trunc("run_date", "month").alias("month")
        )
        if files.exists(self.spark, folder):
            df = materialize(df, "rejects")
            days = collect_run_dates(df)
            month_filter = col("month").isin({day.replace(day=1) for day in days})
            df = df.subtract(
                self._read(log_name).where(month_filter & col("run_date").isin(days))
            )
        partitioned_writer(df, "month").mode("append").parquet(folder)
