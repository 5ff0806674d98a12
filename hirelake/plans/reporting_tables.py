"""Star schema for dashboards, with fact and dimension tables joined on integer surrogate keys."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit
from pyspark.sql.types import StructType

from hirelake.concurrency import run_concurrently
from hirelake.functions.tags import posting_tags
from hirelake.operators.ordered import with_running_total
from hirelake.operators.sizing import prefilter_by_keys
from hirelake.operators.skew import lookup
from hirelake.sources import files
from hirelake.workspace import materialize

DIRECT_DIMENSIONS = ("company", "job_title", "location")
DIMENSIONS = (*DIRECT_DIMENSIONS, "tag")

_SCHEMAS = {
    "facts": "id string, date_posted date, salary_min double, average_salary double,"
    " salary_max double, level string, remote string,"
    " company_key long, job_title_key long, location_key long, refresh int",
    "posting_tags": "id string, tag_key long, refresh int",
    **{name: f"{name} string, {name}_key long, refresh int" for name in DIMENSIONS},
}


@dataclass(frozen=True)
class ReportingTables:
    """The `facts` table, the four `DIMENSIONS`, and the `posting_tags` bridge table.

    Each dimension has one member per distinct value, without normalization. Null values get a null
    key. Tables are append-only, and each row records the id of the `refresh` that inserted it.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        files.make_folder(self.spark, f"{self.folder}/{table}")
        return self.spark.read.schema(_SCHEMAS[table]).parquet(f"{self.folder}/{table}")

    def refresh(self, postings: DataFrame) -> int:
        """Append new postings and dimension members, and return the refresh id.

        Facts are written last to preserve referential integrity and to let a rerun complete an
        interrupted refresh.
        """
        facts = self.read("facts")
        refresh_id = (facts.agg(F.max("refresh")).first()[0] or 0) + 1
        new_postings = postings
        if refresh_id > 1:
            new_postings = materialize(
                postings.join(facts.select("id"), "id", "left_anti"), "unseen"
            )
        tags = new_postings.select("id", explode(posting_tags()).alias("tag"))
        sources = {name: tags if name == "tag" else new_postings for name in DIMENSIONS}
        tasks = (
            partial(self._add_members, name, sources[name], refresh_id)
            for name in DIMENSIONS
        )
        run_concurrently(self.spark, *tasks)

        links = self._with_key(tags, "tag")
        existing_links = prefilter_by_keys(
            self.read("posting_tags"), new_postings, "id"
        )
        self._append(
            "posting_tags",
            links.join(existing_links, ["id", "tag_key"], "left_anti"),
            refresh_id,
        )
        self._append(
            "facts", reduce(self._with_key, DIRECT_DIMENSIONS, new_postings), refresh_id
        )
        return refresh_id

    def member_counts(self, refresh_id: int) -> DataFrame:
        """Return the posting count for each dimension member.

        Also reports whether the given refresh added the member and how many postings it added.
        """

        def count_by_member(dimension: str) -> DataFrame:
            key = f"{dimension}_key"
            is_new = col("refresh") == refresh_id
            counts = (
                self.read("posting_tags" if dimension == "tag" else "facts")
                .groupBy(key)
                .agg(
                    count("*").alias("job_count"), count_if(is_new).alias("added_jobs")
                )
            )
            joined = self.read(dimension).join(counts, key)
            return joined.select(
                lit(dimension).alias("dimension"),
                col(dimension).alias("value"),
                col(key).alias("member_key"),
                is_new.alias("is_new"),
                "job_count",
                "added_jobs",
            )

        return reduce(DataFrame.union, map(count_by_member, DIMENSIONS))

    def _add_members(self, dimension: str, df: DataFrame, refresh_id: int) -> None:
        """Append new values, assigning surrogate keys in sort order after the current maximum."""
        members = self.read(dimension)
        key = f"{dimension}_key"
        values = materialize(df.select(dimension).dropna().distinct(), "values")
        new_values = values.join(
            prefilter_by_keys(members, values, dimension), dimension, "left_anti"
        )
        numbered = with_running_total(
            new_values.withColumn("one", lit(1)), ["one"], [dimension], "one"
        )
        next_key = (members.agg(F.max(key)).first()[0] or 0) + 1
        self._append(
            dimension,
            numbered.withColumn(key, col("total_before") + next_key),
            refresh_id,
        )

    def _with_key(self, df: DataFrame, dimension: str) -> DataFrame:
        return lookup(
            df, self.read(dimension).drop("refresh"), [dimension], "left"
        ).drop(dimension)

    def _append(self, table: str, df: DataFrame, refresh_id: int) -> None:
        columns = StructType.fromDDL(_SCHEMAS[table]).fieldNames()
        df = df.withColumn("refresh", lit(refresh_id)).select(*columns)
        df.write.mode("append").parquet(f"{self.folder}/{table}")
