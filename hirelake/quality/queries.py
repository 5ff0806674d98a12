"""Entry points for running the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.quality import history, loads, payloads, snapshots
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.tables import FeedTables
from hirelake.workspace import new_folder_path, save_table


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed response, and quarantine failed and malformed ones."""
    rejects = RejectsFolder(spark, new_folder_path(spark, "rejects"))
    return payloads.triage(FeedTables(spark, data_dir).payloads_by_feed(), rejects)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON keys and types observed in each feed."""
    return payloads.detect_schema_drift(FeedTables(spark, data_dir).payloads_by_feed())


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's runs of consecutive failed calls, with their recovery times."""
    tables = FeedTables(spark, data_dir)
    return payloads.find_endpoint_outages(tables.calls(), tables.endpoints())


def endpoint_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and ids each endpoint returns, including new ids exclusive to it."""
    tables = FeedTables(spark, data_dir)
    stored_ids = tables.postings().select("id")
    return payloads.compute_endpoint_yield(
        tables.payloads_by_feed(), tables.endpoints(), stored_ids
    )


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed and day, flagging days with no snapshot."""
    return snapshots.find_missing_snapshots(FeedTables(spark, data_dir).listings())


def snapshot_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's missing values and values that normalize to null or unknown."""
    return snapshots.profile_field_quality(FeedTables(spark, data_dir).listings())


def unreadable_salary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary strings that normalize to null, with a lenient parse of each."""
    return snapshots.find_unparseable_salaries(FeedTables(spark, data_dir).listings())


def snapshot_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the feed's previous snapshot."""
    return snapshots.diff_consecutive_snapshots(FeedTables(spark, data_dir).listings())


def level_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with an ambiguous seniority level."""
    return snapshots.find_level_rule_conflicts(FeedTables(spark, data_dir).listings())


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of all staged postings, and read it back."""
    versions = history.build_version_history(FeedTables(spark, data_dir).listings())
    return save_table(versions, new_folder_path(spark, "history"), "posting_versions")


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which each posting is continuously listed on a feed."""
    return history.find_listing_intervals(FeedTables(spark, data_dir).listings())


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each feed's postings still listed after a given number of days."""
    return history.estimate_time_on_market(FeedTables(spark, data_dir).listings())


def posting_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of posting arrival lag for each feed."""
    return history.compute_arrival_lag(FeedTables(spark, data_dir).listings())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily load's staged rows by outcome."""
    tables = FeedTables(spark, data_dir)
    return loads.audit_loads(tables.listings(), tables.postings().select("id"))


def ignored_posting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored postings that have changed on a feed since they were loaded."""
    tables = FeedTables(spark, data_dir)
    return loads.find_ignored_updates(tables.listings(), tables.postings())
