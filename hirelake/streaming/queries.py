"""Queries that replay a folder of tables through this package's streaming jobs.

Each job stops after the first half of the dates and resumes from its checkpoint for the rest.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.feeds import union_feeds
from hirelake.sources.branch_store import OverlayStore
from hirelake.sources.rejects import RejectsFolder
from hirelake.sources.tables import FeedTables
from hirelake.streaming import alerts, live_figures
from hirelake.streaming.alerts import ALERTS_TABLE
from hirelake.streaming.ingest import ingest_landed
from hirelake.streaming.live_figures import METRICS_TABLE
from hirelake.streaming.replay import Replay, SnapshotReplay
from hirelake.workspace import new_folder_path


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds as their responses land and return the final contents of the store."""
    tables = FeedTables(spark, data_dir)
    store = OverlayStore.of(tables.postings())
    rejects = RejectsFolder(spark, new_folder_path(spark, "rejects"))
    progress_folder = new_folder_path(spark, "ingest")
    replay = Replay(tables.payloads_by_feed())
    replay.run(lambda: ingest_landed(replay.landings, store, rejects, progress_folder))
    return store.read()


def stream_unseen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each staged id that is not in the store."""
    tables = FeedTables(spark, data_dir)
    replay = SnapshotReplay(tables, ["id"])
    handler = partial(alerts.unseen_ids, stored_ids=tables.postings().select("id"))
    return replay.through(replay.listings(), handler).appended(ALERTS_TABLE)


def stream_cross_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for ids that both feeds list within a day of each other."""
    replay = SnapshotReplay(FeedTables(spark, data_dir), ["id"])
    return replay.through(replay.listings(), alerts.contested_ids).appended(
        ALERTS_TABLE
    )


def stream_pay_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for postings whose salary range has changed."""
    replay = SnapshotReplay(
        FeedTables(spark, data_dir), ["id", "salary_min", "salary_max"]
    )
    return replay.through(replay.listings(), alerts.pay_changes).appended(ALERTS_TABLE)


def stream_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-level metrics after streaming all stored postings."""
    columns = ("level", "salary_min", "salary_max", "average_salary")
    postings = FeedTables(spark, data_dir).postings().select("date_posted", *columns)
    replay = Replay({"postings": postings}, "date_posted")
    stream = replay.stream("postings").select(*columns)
    return replay.through(stream, live_figures.level_report).latest(METRICS_TABLE)


def stream_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by distinct postings after streaming all staged rows."""
    replay = SnapshotReplay(FeedTables(spark, data_dir), ["id", "company"])
    return replay.through(replay.listings(), live_figures.leading_companies).latest(
        METRICS_TABLE
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call, failure and byte totals per feed and hour after streaming all responses."""
    replay = Replay(FeedTables(spark, data_dir).payloads_by_feed())
    calls = union_feeds(
        lambda feed: replay.stream(feed).withColumn("feed", lit(feed.name))
    )
    stream = live_figures.select_call_metrics(calls)
    return replay.through(stream, live_figures.fetch_health).latest(METRICS_TABLE)
