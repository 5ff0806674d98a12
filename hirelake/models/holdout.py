"""Time-based holdout split and evaluation reporting shared by the predictive models."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from hirelake.workspace import save_table

log = logging.getLogger(__name__)


def split_by_date(
    postings: DataFrame, has_label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split postings into a training set (labelled, before `cutoff`) and a scoring set (the rest).

    Labelled rows in the scoring set are flagged `held_out`. They are the more recent postings, so
    metrics computed on them estimate performance on new data.
    """
    flagged = postings.withColumn("held_out", coalesce(has_label, lit(False)))
    is_training = col("held_out") & coalesce(col("date_posted") < cutoff, lit(False))
    return flagged.where(is_training).drop("held_out"), flagged.where(~is_training)


def report_quality(
    predictions: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
    folder: str,
) -> DataFrame:
    """Save and log the mean `model_score` and `baseline_score` on the held-out postings."""
    mean_scores = predictions.where("held_out").agg(
        lit(metric).alias("metric"),
        count("*").alias("held_out_rows"),
        avg(model_score.cast("double")).alias("model"),
        avg(baseline_score.cast("double")).alias("baseline"),
    )
    metrics = save_table(mean_scores, folder, "quality")
    log.info("Held-out quality of %s: %s", folder, metrics.first().asDict())
    return metrics
