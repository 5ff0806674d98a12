"""Batch handlers that emit each listing alert once, appending to the journal's `alerts` table.

No watermarks are used: an id can reappear after any delay and must still be recognized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    struct,
    unix_date,
)

from hirelake.feeds import ARRAY, ENVELOPE, Feed
from hirelake.functions.salary import parse_salary_amount
from hirelake.operators.listings import FEED_ID_KEYS, drop_null_ids
from hirelake.operators.sightings import OBSERVATION_KEYS
from hirelake.operators.sizing import prefilter_by_keys
from hirelake.streaming.journal import MicroBatch
from hirelake.workspace import materialize

ALERTS_TABLE = "alerts"


def unseen_ids(step: MicroBatch, stored_ids: DataFrame) -> None:
    """Emit one alert per id missing from the store, using any listing from its first batch."""
    listings = materialize(
        drop_null_ids(step.rows).select(*OBSERVATION_KEYS).dropDuplicates(["id"]),
        "listed",
    )
    known_ids = stored_ids.union(step.earlier(ALERTS_TABLE, stored_ids))
    step.save(
        ALERTS_TABLE,
        listings.join(prefilter_by_keys(known_ids, listings, "id"), "id", "left_anti"),
    )


def contested_ids(step: MicroBatch) -> None:
    """Emit an alert per id and date pair where both feeds list the id at most one day apart."""
    new_df = step.save_unseen(
        "sightings",
        drop_null_ids(step.rows).select(*OBSERVATION_KEYS),
        OBSERVATION_KEYS,
    )
    run_date = col("run_date")
    start_day, end_day = new_df.agg(
        F.min(unix_date(run_date)) - 1, F.max(unix_date(run_date)) + 1
    ).first()
    in_date_range = run_date.between(
        *(date_from_unix_date(lit(day)) for day in (start_day, end_day))
    )
    history_df = prefilter_by_keys(
        step.earlier("sightings", new_df).where(in_date_range), new_df, "id"
    )
    observations = new_df.withColumn("fresh", lit(True)).unionByName(
        history_df, allowMissingColumns=True
    )

    def select_feed_observations(feed: Feed) -> DataFrame:
        feed_df = observations.where(feed.is_source())
        return feed_df.selectExpr(
            "id", f"run_date AS {feed.name}_date", f"fresh AS {feed.name}_fresh"
        )

    envelope_date = col("envelope_date")
    step.save(
        ALERTS_TABLE,
        select_feed_observations(ENVELOPE)
        .withColumn(
            "array_date",
            explode(array(envelope_date - 1, envelope_date, envelope_date + 1)),
        )
        .join(select_feed_observations(ARRAY), ["id", "array_date"])
        .where("envelope_fresh OR array_fresh")
        .select("id", "envelope_date", "array_date"),
    )


def pay_changes(step: MicroBatch) -> None:
    """Emit an alert for each date on which a posting's salary range differs from its previous one.

    Input must arrive as complete days in date order; a replayed day emits no alerts. Rows missing
    either bound are ignored, as are days on which a posting has conflicting ranges. Each batch
    saves the latest range only for the postings it contains.
    """
    bounds = (
        parse_salary_amount(col(f"salary_{bound}")).alias(bound)
        for bound in ("min", "max")
    )
    daily_ranges = materialize(
        drop_null_ids(step.rows)
        .select(*OBSERVATION_KEYS, *bounds)
        .dropna(subset=["min", "max"])
        .groupBy(*OBSERVATION_KEYS)
        .agg(
            struct(F.min("min").alias("min"), F.min("max").alias("max")).alias("pay"),
            ((F.min("min") == F.max("min")) & (F.min("max") == F.max("max"))).alias(
                "agreed"
            ),
        )
        .where("agreed")
        .drop("agreed"),
        "sighted",
    )
    prior_ranges = prefilter_by_keys(
        step.earlier("last_ranges", daily_ranges), daily_ranges, "id"
    )
    prior_ranges = prior_ranges.groupBy(*FEED_ID_KEYS).agg(
        F.max(struct("run_date", "pay")).alias("known")
    )

    # Each posting now has one row per day, so the number of days bounds the window partition size.
    posting_window = Window.partitionBy(*FEED_ID_KEYS).orderBy("run_date")
    compared_ranges = materialize(
        daily_ranges.join(prior_ranges, list(FEED_ID_KEYS), "left")
        .where("known IS NULL OR run_date > known.run_date")
        .withColumn("old", coalesce(lag("pay").over(posting_window), "known.pay"))
        .withColumn("is_last", lead("run_date").over(posting_window).isNull())
        .where("is_last OR old != pay"),
        "compared",
    )
    step.save(
        "last_ranges", compared_ranges.where("is_last").select(*daily_ranges.columns)
    )
    key_columns = ("feed", "id", "run_date")
    changes = compared_ranges.where("old != pay").select(*key_columns, "old.*", "pay.*")
    step.save(
        ALERTS_TABLE,
        changes.toDF(*key_columns, "old_min", "old_max", "new_min", "new_max"),
    )
