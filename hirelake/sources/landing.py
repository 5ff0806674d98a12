"""Parquet landing folders that support batch and streaming reads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.sources import files

# By default, Spark's file stream source skips files over a week older than the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingFolder:
    """An append-only folder of Parquet files with a fixed schema."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def create(self) -> None:
        """Create the folder if it does not exist, so it can be read before any data has landed."""
        files.make_folder(self.spark, self.path)

    def land(self, df: DataFrame) -> None:
        writer = df.select(*self.schema.fieldNames()).write.partitionBy(
            *self.partition_by
        )
        writer.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._read_schema).parquet(self.path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._read_schema)
        return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(self.path)

    @property
    def _read_schema(self) -> StructType:
        """The schema with partition columns last, matching Spark's order once data has landed."""
        return StructType(
            sorted(self.schema, key=lambda field: field.name in self.partition_by)
        )
