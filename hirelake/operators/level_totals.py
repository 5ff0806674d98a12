"""Dashboard metrics as mergeable partial aggregates, with the mean stored as a sum and a count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def compute_level_totals(postings: DataFrame, *keys: str) -> DataFrame:
    return postings.groupBy(*keys).agg(
        count("*").alias("job_count"),
        F.sum("average_salary").alias("salary_sum"),
        count("average_salary").alias("salary_count"),
        F.min("salary_min").alias("salary_min"),
        F.min("salary_max").alias("salary_max"),
    )


def merge_level_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates from `compute_level_totals` into one row per group."""
    return totals.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("job_count", "salary_sum", "salary_count")
        ),
        *(F.min(name).alias(name) for name in ("salary_min", "salary_max")),
    )


def totals_to_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    average_salary = try_divide("salary_sum", "salary_count").alias("average_salary")
    return totals.select(*keys, "job_count", "salary_min", "salary_max", average_salary)
