"""Cumulative daily metrics by level, updated incrementally to avoid rescanning the store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from hirelake.operators.level_totals import (
    merge_level_totals,
    totals_to_metrics,
    compute_level_totals,
)
from hirelake.operators.listings import collect_run_dates
from hirelake.plans.load import plan_load
from hirelake.sources import files
from hirelake.sources.partitions import partition_overwrite_writer
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.store import PostingStore

_TOTALS_SCHEMA = (
    "level string, job_count long, salary_min double, salary_max double,"
    " salary_sum double, salary_count long, store_version int, run_date date"
)


@dataclass(frozen=True)
class LevelSummary:
    """Cumulative totals per level after each day's loads, partitioned by `run_date`."""

    spark: SparkSession
    folder: str

    def days(self) -> list[date]:
        partition_values = files.list_partition_values(
            self.spark, self.folder, "run_date"
        )
        return [date.fromisoformat(day) for day in partition_values]

    def read(self) -> DataFrame:
        return totals_to_metrics(self._saved_totals(), "run_date", "level")

    def add_days(
        self, days: Sequence[date], inserts: DataFrame, store: PostingStore
    ) -> None:
        """Write each day's summary by adding subsequent `inserts` to the latest saved totals.

        Days up to and including the latest saved day are skipped, so this is idempotent.

        Args:
            inserts: The postings added on these days, with their `run_date`.
            store: The store before `inserts` are appended. Only its row count is needed, unless the
                saved totals are missing or stale: on the first run, after a repair or upsert, or
                after other jobs have added postings.
        """
        existing, version = store.read(), store.version()
        last_saved_day = max(self.days(), default=None)
        if last_saved_day is None:
            baseline = compute_level_totals(existing, "level")
        else:
            late_rows = inserts.where(col("run_date") <= last_saved_day).select(
                *existing.columns
            )
            baseline = self._totals_as_of(
                last_saved_day, existing.unionByName(late_rows), version
            )
            inserts = inserts.where(col("run_date") > last_saved_day)
        days = [day for day in days if last_saved_day is None or day > last_saved_day]

        increments = compute_level_totals(inserts, "level", "run_date")
        subtotals = baseline.unionByName(increments, allowMissingColumns=True)
        as_of_dates = F.filter(
            lit(days).cast("array<date>"), lambda day: day >= coalesce("run_date", day)
        )
        totals = merge_level_totals(
            subtotals.withColumn("run_date", explode(as_of_dates)), "run_date", "level"
        )
        totals = totals.withColumn("store_version", lit(version))
        partition_overwrite_writer(totals, "run_date").parquet(self.folder)

    def _totals_as_of(self, day: date, postings: DataFrame, version: int) -> DataFrame:
        is_current = (col("run_date") == day) & (col("store_version") == version)
        saved = self._saved_totals().where(is_current)
        counts_match = saved.agg(F.sum("job_count")).first()[0] == postings.count()
        return saved if counts_match else compute_level_totals(postings, "level")

    def _saved_totals(self) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(self.folder)


def load_and_summarize(
    listings: DataFrame,
    store: PostingStore,
    summary: LevelSummary,
    rejects: RejectsFolder,
) -> None:
    """Load complete days for all feeds and add the inserted postings to `summary`.

    The summary is written first. If the job fails before the append completes, a rerun finishes the
    append and skips the summarized days. In reverse order, a rerun could not identify the new rows.
    """
    store.create()
    plan = plan_load(listings, store.ids())
    summary.add_days(collect_run_dates(listings), plan.inserts, store)
    plan.apply(store, rejects)
