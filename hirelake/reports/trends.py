"""Posting trends. Windows run over daily or monthly aggregates, which bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from hirelake.functions.labels import is_remote
from hirelake.operators.periods import prior_period_count

TRAILING_DAYS = 28


def drop_undated_postings(postings: DataFrame) -> DataFrame:
    return postings.where(col("date_posted").isNotNull())


def monthly_postings_by_level(postings: DataFrame) -> DataFrame:
    """Compute monthly count, month-over-month change, remote share and mean salary per level."""
    monthly = (
        drop_undated_postings(postings)
        .groupBy(trunc("date_posted", "month").alias("month_start"), "level")
        .agg(
            count("*").alias("job_count"),
            (count_if(is_remote()) / count("*")).alias("remote_share"),
            avg("average_salary").alias("average_salary"),
        )
    )
    change = col("job_count") - prior_period_count("level", "month_start", months=1)
    return monthly.select(
        "month_start",
        "level",
        "job_count",
        change.alias("count_change"),
        "remote_share",
        "average_salary",
    )


def level_remote_year_totals(postings: DataFrame) -> DataFrame:
    """Build a cube of posting count, company count and mean salary by level, remote flag and year.

    `rolled_up` is the grouping id bitmask: 4 for level, 2 for remote flag and 1 for year. Postings
    are pre-aggregated by company, so far fewer rows are expanded into the eight grouping sets.
    """
    dimensions = ("level", "remote", "posted_year")
    per_company = (
        postings.withColumn("posted_year", year("date_posted"))
        .groupBy(*dimensions, "company")
        .agg(
            count("*").alias("jobs"),
            F.sum("average_salary").alias("salary_sum"),
            count("average_salary").alias("salary_count"),
        )
    )
    totals = per_company.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("jobs").alias("job_count"),
        count_distinct("company").alias("company_count"),
        try_divide(F.sum("salary_sum"), F.sum("salary_count")).alias("average_salary"),
    )
    return totals.select(
        "rolled_up", *dimensions, "job_count", "company_count", "average_salary"
    )


def rolling_posting_volume(postings: DataFrame) -> DataFrame:
    """Compute each posting date's count and its rolling 28-day posting and distinct company counts.

    Each posting date marks a company as active until its next one, for at most 28 days. A company's
    intervals never overlap, so a sum gives the exact distinct count and only daily aggregates need
    to be exploded.
    """
    day, age = col("date_posted"), col("age")
    next_posting_date = lead(day).over(Window.partitionBy("company").orderBy(day))
    active_days = least(datediff(next_posting_date, day), lit(TRAILING_DAYS))
    return (
        drop_undated_postings(postings)
        .groupBy("company", day)
        .count()
        .withColumn("stretch", active_days)
        .groupBy(day, "stretch")
        .agg(F.sum("count").alias("jobs"), count("company").alias("companies"))
        .withColumn("age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1))))
        .groupBy(date_add(day, age).alias("date_posted"))
        .agg(
            F.sum(when(age == 0, col("jobs"))).alias("job_count"),
            F.sum("jobs").alias("jobs_28d"),
            F.sum(when(age < col("stretch"), col("companies"))).alias("companies_28d"),
        )
        .where(col("job_count").isNotNull())
    )
