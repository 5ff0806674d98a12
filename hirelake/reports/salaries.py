"""Salary reports. Postings without a disclosed salary are excluded from all salary metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    trim,
    when,
)

from hirelake.functions.labels import is_remote
from hirelake.functions.salary import (
    is_finite,
    is_disclosed,
    is_plausible,
    disclosed_salary,
)
from hirelake.functions.text import empty_to_null
from hirelake.operators.percentiles import exact_percentiles
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
OUTLIER_FACTOR = 5
DASHBOARD_PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def salary_spread_by_level(postings: DataFrame) -> DataFrame:
    """Compute exact salary midpoint quartiles and the highest `salary_max` for each level."""
    has_salary = is_disclosed(col("average_salary"))
    salary_max = col("salary_max")
    totals = postings.groupBy("level").agg(
        count("*").alias("job_count"),
        count_if(has_salary).alias("paid_count"),
        F.max(when(has_salary & is_finite(salary_max), salary_max)).alias(
            "highest_salary"
        ),
    )
    quartiles = exact_percentiles(postings, ["level"], disclosed_salary(), QUARTILES)
    return totals.join(quartiles, "level", "left").select(
        "level", "job_count", "paid_count", *QUARTILES, "highest_salary"
    )


def salary_outliers(postings: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return postings paying above `median * factor` or below `median / factor` for their level."""
    salary = col("average_salary")
    median = col("level_median")
    disclosed = postings.where(is_disclosed(salary)).select(
        "id", "level", "average_salary"
    )
    medians = exact_percentiles(disclosed, ["level"], salary, {"level_median": 0.5})
    direction = when(salary > factor * median, "high").when(
        factor * salary < median, "low"
    )
    return (
        lookup(disclosed, materialize(medians, "level_medians"), ["level"])
        .select("id", "level", salary, median, direction.alias("direction"))
        .where(col("direction").isNotNull())
    )


def approx_salary_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate midpoint percentiles by level and remote flag in one pass with bounded memory."""
    fractions = [percent / 100 for percent in DASHBOARD_PERCENTILES]
    salary_by_percentile = map_from_arrays(lit(list(DASHBOARD_PERCENTILES)), "salaries")
    return (
        postings.where(is_disclosed(col("average_salary")))
        .groupBy("level", "remote")
        .agg(
            count("*").alias("paid_count"),
            percentile_approx("average_salary", fractions, RANK_ACCURACY).alias(
                "salaries"
            ),
        )
        .select("*", explode(salary_by_percentile).alias("pct", "salary"))
        .select("level", "remote", "pct", "paid_count", "salary")
    )


def postings_by_location(postings: DataFrame) -> DataFrame:
    """Compute posting count and share, remote count and median salary per trimmed location."""
    normalized = postings.withColumn("location", coalesce(trim("location"), lit("")))
    totals = normalized.groupBy("location").agg(
        count("*").alias("job_count"), count_if(is_remote()).alias("remote_count")
    )
    medians = exact_percentiles(
        normalized, ["location"], disclosed_salary(), {"median_salary": 0.5}
    )
    total_count = postings.select(count("*")).scalar()
    return totals.join(medians, "location", "left").select(
        empty_to_null(col("location")).alias("location"),
        "job_count",
        (col("job_count") / total_count).alias("job_share"),
        "remote_count",
        "median_salary",
    )


def remote_pay_gap(postings: DataFrame) -> DataFrame:
    """Compute the `pay_ratio` of remote to non-remote postings with the same title, per level.

    Only titles with plausible salaries in both groups are included. The ratio comes from regressing
    log salary on the remote flag with title fixed effects, which controls for the job mix.
    """
    salary = col("average_salary")
    log_pay = log(salary)
    remote_count = col("remote_count")
    other_count = col("other_count")
    log_pay_gap = avg(when(is_remote(), log_pay)) - avg(when(~is_remote(), log_pay))
    weight = remote_count / (remote_count + other_count) * other_count
    return (
        postings.where(is_plausible(salary) & col("job_title").isNotNull())
        .groupBy("level", "job_title")
        .agg(
            count_if(is_remote()).alias("remote_count"),
            count_if(~is_remote()).alias("other_count"),
            log_pay_gap.alias("gap"),
        )
        .where(col("gap").isNotNull())
        .groupBy("level")
        .agg(
            count("*").alias("title_count"),
            F.sum(remote_count).alias("remote_count"),
            F.sum(other_count).alias("other_count"),
            exp(F.sum(weight * col("gap")) / F.sum(weight)).alias("pay_ratio"),
        )
    )
