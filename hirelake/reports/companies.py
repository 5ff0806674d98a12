"""Reports on company hiring activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    min_by,
    struct,
)

from hirelake.functions.labels import is_remote
from hirelake.functions.salary import disclosed_salary
from hirelake.operators.ordered import with_previous_row
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.ranking import (
    count_jobs,
    order_by_job_count_desc,
    top_n_per_group,
)
from hirelake.reports.dashboard import TOP_N_COMPANIES

VACANCY_KEYS = ("company", "job_title", "location")


def top_companies_by_level(
    postings: DataFrame, count: int = TOP_N_COMPANIES
) -> DataFrame:
    """Return the companies with the most postings at each level, and their share of that level."""
    counts = count_jobs(postings, "level", "company")
    top_companies = top_n_per_group(
        counts, ["level"], order_by_job_count_desc("company"), count
    )
    level_totals = postings.groupBy("level").agg(F.count("*").alias("level_total"))
    share = (col("job_count") / col("level_total")).alias("job_share")
    return top_companies.join(level_totals, "level").select(
        "level", "place", "company", "job_count", share
    )


def company_hiring_profile(postings: DataFrame) -> DataFrame:
    """Summarize volume, titles, date range, top level, remote share and median pay per company."""
    with_company = postings.where(col("company").isNotNull())
    level_stats = with_company.groupBy("company", "level").agg(
        F.count("*").alias("jobs"),
        count_if(is_remote()).alias("remote_jobs"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
    )
    totals = level_stats.groupBy("company").agg(
        F.sum("jobs").alias("job_count"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        min_by("level", struct(-col("jobs"), "level")).alias("main_level"),
        (F.sum("remote_jobs") / F.sum("jobs")).alias("remote_share"),
    )
    title_counts = with_company.groupBy("company").agg(
        count_distinct("job_title").alias("title_count")
    )
    medians = exact_percentiles(
        with_company, ["company"], disclosed_salary(), {"median_salary": 0.5}
    )
    return (
        totals.join(title_counts, "company")
        .join(medians, "company", "left")
        .select(
            "company",
            "job_count",
            "title_count",
            "first_posted",
            "last_posted",
            "main_level",
            "remote_share",
            "median_salary",
        )
    )


def repost_pay_changes(postings: DataFrame) -> DataFrame:
    """Compute the days elapsed and pay ratio between each repost and the vacancy's prior posting.

    Postings belong to the same vacancy if their company, title and location match.
    """
    valid_postings = postings.dropna(
        subset=["company", "job_title", "date_posted"]
    ).select(*VACANCY_KEYS, "date_posted", "id", disclosed_salary().alias("pay"))
    return (
        with_previous_row(valid_postings, VACANCY_KEYS, ["date_posted", "id"])
        .where(col("previous").isNotNull())
        .select(
            "id",
            col("previous.id").alias("previous_id"),
            datediff("date_posted", "previous.date_posted").alias("days_since"),
            (col("pay") / col("previous.pay")).alias("pay_ratio"),
        )
    )
