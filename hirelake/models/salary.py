"""Salary prediction for postings that do not list one."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    nullif,
    percentile_approx,
    sequence,
    stddev_pop,
    zeroifnull,
)

from hirelake.functions.salary import (
    MAX_PLAUSIBLE_SALARY,
    MIN_PLAUSIBLE_SALARY,
    is_plausible,
)
from hirelake.functions.tags import posting_tags
from hirelake.functions.text import fold, words
from hirelake.models.features import (
    FIT_SETTINGS,
    L2_PENALTY,
    fit_stages,
    make_token_hasher,
    tokens,
)
from hirelake.models.holdout import report_quality, split_by_date
from hirelake.operators.sizing import spread
from hirelake.workspace import materialize

NUM_FEATURES = 2**16
# Sentinel value that feeds send when the date is unknown.
PLACEHOLDER_DATE = date(1970, 1, 1)
# Salaries drift over time. Age buckets span about two months near the cutoff and widen with age.
AGE_STEPS = 6


def predict_missing_salary(postings: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on plausible salaries before `cutoff` and predict salaries for all other postings.

    Saves the model to `folder`, with its holdout error and that of a training-median baseline.
    """
    salary = col("average_salary")
    examples = materialize(salary_inputs(spread(postings), cutoff), "salary_inputs")
    train_df, scoring_df = split_by_date(examples, is_plausible(salary), cutoff)
    median = train_df.agg(percentile_approx(salary, 0.5)).first()[0]
    if median is None:
        return scoring_df.select(
            "id", "held_out", lit(None).cast("double").alias("predicted_salary")
        )

    _fit(train_df).write().overwrite().save(f"{folder}/model")
    predictions = estimate_salary(scoring_df, folder).select(
        "id", "held_out", "predicted_salary", salary
    )
    predictions = materialize(predictions, "salary_estimates")
    abs_error = F.abs(col("predicted_salary") - salary)
    report_quality(
        predictions, "mean_absolute_error", abs_error, F.abs(median - salary), folder
    )
    return predictions.drop("average_salary")


def salary_inputs(postings: DataFrame, cutoff: date) -> DataFrame:
    """Build feature tokens from each posting's title, tags, level, company, location and age."""
    date_posted = nullif("date_posted", lit(PLACEHOLDER_DATE))
    years_from_cutoff = zeroifnull(datediff(date_posted, lit(cutoff))) / 365
    # Include every bucket between the posting and the cutoff, so similar ages share most weights.
    age_buckets = sequence(lit(0), (asinh(years_from_cutoff) * AGE_STEPS).cast("int"))
    feature_tokens = tokens(
        age=age_buckets.cast("array<string>"),
        word=words(col("job_title")),
        tag=posting_tags(),
        level=array("level"),
        company=array(fold(col("company"))),
        location=array(fold(col("location"))),
    )
    return postings.select(
        "id", "date_posted", "average_salary", feature_tokens.alias("tokens")
    )


def estimate_salary(inputs: DataFrame, folder: str) -> DataFrame:
    """Add `predicted_salary` to the output of `salary_inputs` using the model saved in `folder`."""
    prediction = greatest(exp("prediction"), lit(MIN_PLAUSIBLE_SALARY))
    scored = PipelineModel.load(f"{folder}/model").transform(inputs)
    return scored.withColumn(
        "predicted_salary", least(prediction, lit(MAX_PLAUSIBLE_SALARY))
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log salary, since role, level and location act multiplicatively."""
    train_df = train_df.withColumn("label", log("average_salary"))
    # Compensate for Spark dividing the penalty by the standard deviation of the labels.
    penalty = L2_PENALTY * train_df.agg(stddev_pop("label") / count("*")).first()[0]
    regression = LinearRegression(regParam=penalty, solver="l-bfgs", **FIT_SETTINGS)
    return fit_stages([make_token_hasher(NUM_FEATURES), regression], train_df)
