"""The four standard dashboard reports.

Three of them are views of `level_figures`. When one is run alone, Spark prunes the unused
aggregates and reads only the columns that the remaining ones need.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number

from hirelake.concurrency import run_concurrently
from hirelake.functions.labels import CHARTED_LEVELS, level_rank
from hirelake.operators.ranking import count_jobs, order_by_job_count_desc, top
from hirelake.workspace import materialize, save_table

TOP_N_COMPANIES = 5


def level_figures(postings: DataFrame) -> DataFrame:
    """Compute the job count, lowest `salary_min` and `salary_max`, and mean midpoint per level.

    Zero salaries are included. `postings` may be a streaming DataFrame.
    """
    return postings.groupBy("level").agg(
        F.count("*").alias("job_count"),
        F.min("salary_min").alias("salary_min"),
        F.min("salary_max").alias("salary_max"),
        avg("average_salary").alias("average_salary"),
    )


def jobs_by_level(figures: DataFrame) -> DataFrame:
    """Return the posting count for each charted level that has postings."""
    return _sort_by_level(
        figures.where(col("level").isin(*CHARTED_LEVELS)), "job_count"
    )


def min_salary_by_level(figures: DataFrame) -> DataFrame:
    """Return the lowest `salary_min` and the mean salary midpoint per level."""
    return _sort_by_level(figures, "salary_min", "average_salary")


def max_salary_by_level(figures: DataFrame) -> DataFrame:
    """Return the *lowest* `salary_max` and the mean salary midpoint per level.

    This matches what the dashboard has always shown; see `salary_spread_by_level` for the highest.
    """
    return _sort_by_level(figures, "salary_max", "average_salary")


def top_companies(postings: DataFrame, count: int = TOP_N_COMPANIES) -> DataFrame:
    """Return the companies with the most postings. Spelling variants are counted separately."""
    return top(
        count_jobs(postings, "company"), order_by_job_count_desc("company"), count
    )


def publish_dashboard(postings: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four reports to `folder`, overwriting existing ones, and return them by name."""
    metrics = materialize(level_figures(postings), "level_figures")
    reports = {
        "jobs_by_level": jobs_by_level(metrics),
        "min_salary_by_level": min_salary_by_level(metrics),
        "max_salary_by_level": max_salary_by_level(metrics),
        "top_companies": top_companies(postings),
    }
    writes = (
        partial(save_table, report, folder, name) for name, report in reports.items()
    )
    return dict(
        zip(reports, run_concurrently(postings.sparkSession, *writes), strict=True)
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published reports, tagging each row with its `report` and position (`place`)."""
    column_mapping = {
        "level": "label",
        "company": "label",
        "salary_min": "lowest_salary",
        "salary_max": "lowest_salary",
        "level_rank": "rank",
        "place": "rank",
    }
    tagged_reports = (
        report.withColumnsRenamed(column_mapping).withColumn("report", lit(name))
        for name, report in reports.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_reports
    )
    position = row_number().over(Window.partitionBy("report").orderBy("rank", "label"))
    metric_cols = ("job_count", "lowest_salary", "average_salary")
    return combined.select("report", position.alias("place"), "label", *metric_cols)


def _sort_by_level(figures: DataFrame, *columns: str) -> DataFrame:
    rank = level_rank(col("level")).alias("level_rank")
    return figures.select("level", *columns, rank).orderBy("level_rank", "level")
