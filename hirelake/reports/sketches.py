"""Approximate reports built on sketches that stay compact as listing volume grows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from hirelake.operators.bloom import build_bloom_filter, might_contain
from hirelake.operators.frequent import approx_frequent_values
from hirelake.operators.listings import drop_null_ids
from hirelake.schema import FEED_DAY_KEYS
from hirelake.sources.partitions import partition_overwrite_writer
from hirelake.workspace import save_table

ALL_FEEDS = "both"
# 2^14 registers: 16 KB at most per sketch, and a standard error of 0.8 percent.
DISTINCT_PRECISION = 14

# This threshold and error bound report all companies above 0.5 percent and none below 0.4 percent.
FREQUENT_COMPANY_SHARE = 0.0045
FREQUENT_COMPANY_ERROR = 0.0003


def save_daily_sketches(listings: DataFrame, folder: str) -> DataFrame:
    """Save HyperLogLog sketches of ids and companies per feed day and return all saved sketches."""
    sketches = listings.groupBy(*FEED_DAY_KEYS).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("id", DISTINCT_PRECISION).alias("ids"),
        hll_sketch_agg("company", DISTINCT_PRECISION).alias("companies"),
    )
    partition_overwrite_writer(sketches, *FEED_DAY_KEYS).parquet(folder)
    return listings.sparkSession.read.schema(sketches.schema).parquet(folder)


def estimate_weekly_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct ids and companies, per feed and across all feeds."""
    return (
        daily_sketches.withColumn("feed", explode(array("feed", lit(ALL_FEEDS))))
        .groupBy("feed", trunc("run_date", "week").alias("week_start"))
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("approx_companies"),
        )
    )


def find_frequent_companies(listings: DataFrame) -> DataFrame:
    """Find companies with at least 0.5 percent of all listings without counting every company."""
    heavy_hitters = approx_frequent_values(
        listings, col("company"), FREQUENT_COMPANY_SHARE, FREQUENT_COMPANY_ERROR
    )
    return heavy_hitters.withColumnRenamed("value", "company")


def save_id_bloom_filter(stored_ids: DataFrame, folder: str) -> DataFrame:
    """Save a Bloom filter of the stored ids, using less than two bytes per id."""
    return save_table(build_bloom_filter(stored_ids, "id"), folder, "id_filter")


def probe_id_bloom_filter(listings: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Return distinct listing ids with a `maybe_stored` flag. Only hits need an exact lookup."""
    return might_contain(
        id_filter, drop_null_ids(listings).select("id").distinct(), "id", "maybe_stored"
    )
