"""Daily snapshot checks: missing days, field quality and day-over-day changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    getbit,
    inline,
    lit,
    lower,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from hirelake.feeds import FEEDS
from hirelake.functions.bits import WORD_BITS, single_bit
from hirelake.functions.labels import (
    UNKNOWN_LEVEL,
    level_keywords,
    seniority_level,
    whole_word_level,
)
from hirelake.functions.salary import parse_salary_amount, parse_salary_range
from hirelake.operators.listings import build_snapshot_calendar, drop_null_ids
from hirelake.operators.normalize import normalize
from hirelake.schema import FEED_DAY_KEYS, LISTING_FIELDS
from hirelake.workspace import materialize

SNAPSHOTS_PER_BLOCK = WORD_BITS


def find_missing_snapshots(listings: DataFrame) -> DataFrame:
    """Return the row count, missing flag and last staged date per feed day in the staged period."""
    counts = listings.groupBy(*FEED_DAY_KEYS).count()
    calendar = (
        counts.agg(sequence(F.min("run_date"), F.max("run_date")).alias("days"))
        .select(explode("days").alias("run_date"))
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
    )
    is_missing = col("count").isNull()
    running_window = Window.partitionBy("feed").orderBy("run_date")
    return calendar.join(counts, list(FEED_DAY_KEYS), "left").select(
        *FEED_DAY_KEYS,
        zeroifnull("count").alias("row_count"),
        is_missing.alias("missing"),
        F.max(when(~is_missing, col("run_date")))
        .over(running_window)
        .alias("last_staged"),
    )


def profile_field_quality(listings: DataFrame) -> DataFrame:
    """Count the rows in each snapshot with missing, unparseable, invalid or unknown values."""
    with_raw_values = listings.withColumn(
        "sent", struct("date_posted", "salary_min", "salary_max")
    )
    salary_min = col("salary_min")
    salary_max = col("salary_max")

    def is_unparseable(name: str) -> Column:
        return col("sent")[name].isNotNull() & col(name).isNull()

    checks = {
        "no_title": col("job_title").isNull(),
        "no_company": col("company").isNull(),
        "no_date": col("sent.date_posted").isNull(),
        "unreadable_date": is_unparseable("date_posted"),
        "unreadable_salary": is_unparseable("salary_min")
        | is_unparseable("salary_max"),
        "zero_salary": (salary_min == 0) | (salary_max == 0),
        "inverted_salary": salary_min > salary_max,
        "unknown_level": col("level") == UNKNOWN_LEVEL,
    }
    return (
        normalize(with_raw_values, keep=[*FEED_DAY_KEYS, "sent"])
        .groupBy(*FEED_DAY_KEYS)
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )


def find_unparseable_salaries(listings: DataFrame) -> DataFrame:
    """Return each salary string that normalizes to null, with its count and a lenient parse."""
    salary_text = col("salary_text")
    return (
        listings.select(explode(array("salary_min", "salary_max")).alias("salary_text"))
        .where(salary_text.isNotNull() & parse_salary_amount(salary_text).isNull())
        .groupBy(salary_text)
        .agg(count("*").alias("occurrences"))
        .withColumn("reading", parse_salary_range(salary_text))
        .select(salary_text, "occurrences", "reading.*")
    )


def diff_consecutive_snapshots(listings: DataFrame) -> DataFrame:
    """Count the ids added, removed, changed and unchanged between a feed's consecutive snapshots.

    An id is unchanged if each of its distinct rows is in both snapshots. Snapshot membership is
    stored as bitmasks, so within a block the first shuffle collapses a recurring row to one row,
    and the second leaves one row per id.
    """
    calendar = materialize(build_snapshot_calendar(listings), "calendar")
    current_mask = col("listed")
    previous_mask = col("was_listed")
    masks_by_id = (
        _build_snapshot_bitmasks(
            drop_null_ids(listings).join(broadcast(calendar), list(FEED_DAY_KEYS))
        )
        .groupBy("feed", "block", "id")
        .agg(
            bit_or(current_mask).alias("listed"),
            bit_or(previous_mask).alias("was_listed"),
            bit_or(current_mask.bitwiseXOR(previous_mask)).alias("differs"),
        )
    )
    in_current, in_previous, differs = (
        getbit(mask, "bit") == 1 for mask in (current_mask, previous_mask, "differs")
    )
    change_types = {
        "added": in_current & ~in_previous,
        "removed": in_previous & ~in_current,
        "changed": in_current & in_previous & differs,
        "unchanged": in_current & ~differs,
    }
    id_counts = {
        name: F.sum(when(condition, col("count")))
        for name, condition in change_types.items()
    }
    counts = (
        masks_by_id.groupBy("feed", "block", current_mask, previous_mask, "differs")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(SNAPSHOTS_PER_BLOCK - 1))))
        .groupBy(
            "feed", (col("block") * SNAPSHOTS_PER_BLOCK + col("bit")).alias("snapshot")
        )
        .agg(*(total.alias(name) for name, total in id_counts.items()))
    )
    return calendar.join(counts, ["feed", "snapshot"], "left").select(
        *FEED_DAY_KEYS,
        "previous_date",
        *(zeroifnull(name).alias(name) for name in change_types),
    )


def find_level_rule_conflicts(listings: DataFrame) -> DataFrame:
    """Find titles with multiple level keywords, or whose level comes from a partial-word match."""
    title = col("job_title")
    keywords = level_keywords(title)
    level = seniority_level(title)
    strict_level = whole_word_level(title)
    conflict = struct(
        array_join(keywords, ",").alias("keywords"),
        level.alias("level"),
        strict_level.alias("whole_word_level"),
    )
    # Spark would push a filter below the aggregation, evaluating it per row instead of per title.
    conflicts = when((size(keywords) > 1) | (level != strict_level), array(conflict))
    return (
        listings.groupBy(lower("position_title").alias("job_title"))
        .agg(count("*").alias("row_count"))
        .select(title, inline(conflicts), "row_count")
    )


def _build_snapshot_bitmasks(indexed_listings: DataFrame) -> DataFrame:
    """Build current (`listed`) and previous (`was_listed`) masks per distinct row and `block`."""
    current_snapshot = col("snapshot")
    next_snapshot = col("snapshot") + 1

    def get_block_index(snapshot: Column) -> Column:
        return floor(snapshot / SNAPSHOTS_PER_BLOCK)

    def build_bitmask(snapshot: Column) -> Column:
        in_block = get_block_index(snapshot) == col("block")
        return bit_or(
            when(in_block, single_bit(snapshot % SNAPSHOTS_PER_BLOCK)).otherwise(0)
        )

    return (
        indexed_listings.withColumn(
            "block",
            explode(
                sequence(
                    get_block_index(current_snapshot), get_block_index(next_snapshot)
                )
            ),
        )
        .groupBy("feed", "block", *LISTING_FIELDS)
        .agg(
            build_bitmask(current_snapshot).alias("listed"),
            build_bitmask(next_snapshot).alias("was_listed"),
        )
    )
