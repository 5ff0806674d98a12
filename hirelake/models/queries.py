"""Entry points that train and apply each model on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.models import families, forecast, level, pay_premium, salary, tag
from hirelake.sources.tables import FeedTables
from hirelake.workspace import new_folder_path

# Models are trained on postings before this date and evaluated on later ones.
TRAINING_CUTOFF = date(2025, 1, 1)

HISTORY_START = date(2023, 1, 2)
HISTORY_WEEKS = 117
FORECAST_WEEKS = 8


def predict_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every posting outside the training set."""
    postings = FeedTables(spark, data_dir).postings()
    return salary.predict_missing_salary(
        postings, TRAINING_CUTOFF, new_folder_path(spark, "salary")
    )


def infer_unknown_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a level for postings with an unknown level and for the holdout set."""
    postings = FeedTables(spark, data_dir).postings()
    return level.infer_unknown_level(
        postings, TRAINING_CUTOFF, new_folder_path(spark, "level")
    )


def suggest_industry_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tag for untagged postings and for the holdout set."""
    postings = FeedTables(spark, data_dir).postings()
    return tag.suggest_industry_tag(
        postings, TRAINING_CUTOFF, new_folder_path(spark, "tag")
    )


def company_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much more or less each company pays than others for the same titles."""
    return pay_premium.estimate_pay_premium(FeedTables(spark, data_dir).postings())


def forecast_weekly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast posting counts per level for the next eight weeks from the historical trend."""
    postings = FeedTables(spark, data_dir).postings()
    return forecast.forecast_weekly_postings(
        postings, HISTORY_START, HISTORY_WEEKS, FORECAST_WEEKS
    )


def cluster_job_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored posting to a job family."""
    return families.cluster_job_families(FeedTables(spark, data_dir).postings())
