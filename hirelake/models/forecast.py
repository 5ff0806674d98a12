"""Forecast weekly posting counts with a linear trend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)

DAYS_PER_WEEK = 7


def forecast_weekly_postings(
    postings: DataFrame, first_monday: date, history_weeks: int, weeks_ahead: int
) -> DataFrame:
    """Fit a least-squares trend to each level's weekly counts and extrapolate `weeks_ahead` weeks.

    Weeks without postings count as 0 and contribute nothing to the sums. The fit therefore needs no
    date spine, only two aggregates per level: the posting count and the sum of their week indices.
    """
    if history_weeks < 2:
        raise ValueError("A trend needs at least two weeks of history")
    day_offset = datediff("date_posted", lit(first_monday))
    last_day = date_add(lit(first_monday), history_weeks * DAYS_PER_WEEK - 1)
    level_totals = (
        postings.where(col("date_posted").between(first_monday, last_day))
        .groupBy("level")
        .agg(
            count("*").alias("history_count"),
            F.sum(floor(day_offset / DAYS_PER_WEEK)).alias("week_sum"),
        )
    )

    mean_week = (history_weeks - 1) / 2
    week_sum_of_squares = history_weeks * (history_weeks**2 - 1) / 12
    total = col("history_count")
    week = col("week")
    slope = (col("week_sum") - mean_week * total) / week_sum_of_squares
    trend = total / history_weeks + slope * (week - mean_week)
    forecast_weeks = sequence(lit(history_weeks), lit(history_weeks + weeks_ahead - 1))
    return level_totals.withColumn("week", explode(forecast_weeks)).select(
        "level",
        date_add(lit(first_monday), week * DAYS_PER_WEEK).alias("week_start"),
        greatest(trend, lit(0.0)).alias("forecast"),
        "history_count",
    )
