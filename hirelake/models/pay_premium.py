"""Estimate each company's pay premium, controlling for job title.

Log pay is modelled as a title effect plus a company effect. A ridge penalty shrinks the effects of
companies with few postings towards zero; title effects are not penalized. Given the company
effects, the optimal title effects are simple means, which leaves a linear system in the company
effects alone. It is solved with the conjugate gradient method on DataFrames, since the titles and
companies may not fit on a single machine.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log

from hirelake.functions.salary import is_plausible
from hirelake.operators.skew import lookup, repeated_lookup
from hirelake.workspace import drop_materialized, materialize

L2_PENALTY = 5.0
# The solver converges once the residual falls to this fraction of its initial value.
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000


def estimate_pay_premium(postings: DataFrame, penalty: float = L2_PENALTY) -> DataFrame:
    """Estimate each company's `premium`: 1.1 means 10% more than others pay for the same titles."""
    salary = col("average_salary")
    company_titles = materialize(
        postings.where(is_plausible(salary))
        .dropna(subset=["company", "job_title"])
        .groupBy("company", "job_title")
        .agg(count("*").alias("jobs"), F.sum(log(salary)).alias("log_pay")),
        "pay_cells",
    )
    titles = materialize(
        company_titles.groupBy("job_title").agg(
            F.sum("jobs").alias("title_jobs"),
            (F.sum("log_pay") / F.sum("jobs")).alias("title_mean"),
        ),
        "pay_titles",
    )
    jobs = col("jobs")
    companies = materialize(
        lookup(company_titles, titles, ["job_title"])
        .groupBy("company")
        .agg(
            F.sum(jobs).alias("job_count"),
            (F.sum(jobs * (1 - jobs / col("title_jobs"))) + penalty).alias("diagonal"),
            F.sum(col("log_pay") - jobs * col("title_mean")).alias("residual"),
        ),
        "pay_companies",
    )

    def matvec(vector: DataFrame) -> DataFrame:
        title_effects = (
            join_on_company(vector.select("company", "trial"))
            .groupBy("job_title")
            .agg((F.sum(jobs * col("trial")) / F.sum(jobs)).alias("title_effect"))
        )
        absorbed = (
            join_on_title(title_effects)
            .groupBy("company")
            .agg(F.sum(jobs * col("title_effect")).alias("absorbed"))
        )
        product = (col("job_count") + penalty) * col("trial") - col("absorbed")
        return (
            vector.join(absorbed, "company")
            .withColumn("product", product)
            .drop("absorbed")
        )

    with (
        repeated_lookup(company_titles, companies, ["company"]) as join_on_company,
        repeated_lookup(company_titles, titles, ["job_title"]) as join_on_title,
    ):
        solved = _solve_conjugate_gradient(companies, matvec)
    return solved.select("company", "job_count", exp("solution").alias("premium"))


def _solve_conjugate_gradient(
    system: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve a positive definite system with one row per unknown, adding a `solution` column.

    Uses the single-reduction variant of conjugate gradient (Chronopoulos and Gear, 1989), which
    computes both inner products in one aggregation per iteration.

    Args:
        system: Contains the matrix `diagonal`, and the right-hand side as `residual`.
        matvec: Adds `product`, the matrix-vector product with the `trial` column.
    """
    preconditioned = col("trial")
    residual = col("residual")
    state = system.withColumns(
        dict.fromkeys(("solution", "direction", "change"), lit(0.0))
    )
    initial_norm_sq = prev_norm_sq = step_size = None
    prev_state = state
    for _ in range(MAX_ITERATIONS):
        state = materialize(
            matvec(state.withColumn("trial", residual / col("diagonal"))), "solver"
        )
        drop_materialized(prev_state)
        prev_state = state
        norm_sq, curvature = state.agg(
            F.sum(preconditioned * residual), F.sum(preconditioned * col("product"))
        ).first()
        initial_norm_sq = initial_norm_sq or norm_sq
        if not norm_sq or norm_sq <= initial_norm_sq * TOLERANCE**2:
            return state

        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        step_size = norm_sq / (
            curvature - (beta * norm_sq / step_size if prev_norm_sq else 0.0)
        )
        prev_norm_sq = norm_sq
        direction = preconditioned + beta * col("direction")
        direction_product = col("product") + beta * col("change")
        state = state.withColumns(
            {
                "direction": direction,
                "change": direction_product,
                "solution": col("solution") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
    raise RuntimeError(f"No convergence within {MAX_ITERATIONS} steps")
