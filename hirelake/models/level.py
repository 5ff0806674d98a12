"""Predict the seniority level of postings whose title does not specify one."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    floor,
    lit,
    log2,
    when,
)

from hirelake.functions.labels import CHARTED_LEVELS, UNKNOWN_LEVEL
from hirelake.functions.salary import is_plausible
from hirelake.functions.tags import posting_tags
from hirelake.functions.text import fold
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

NUM_FEATURES = 2**14
PAY_BANDS_PER_DOUBLING = 4


def infer_unknown_level(postings: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on charted levels before `cutoff`, then score later and unknown-level postings.

    Saves the model and its holdout accuracy, alongside a majority-class baseline, to `folder`.
    """
    level = col("level")
    eligible = postings.where(level.isin(*CHARTED_LEVELS, UNKNOWN_LEVEL))
    examples = materialize(level_inputs(spread(eligible)), "level_inputs")
    training, scoring = split_by_date(examples, level != UNKNOWN_LEVEL, cutoff)
    level_counts = dict(training.groupBy(level).count().collect())
    if not level_counts:
        null = lit(None)
        return scoring.select(
            "id",
            "held_out",
            null.cast("string").alias("predicted_level"),
            null.cast("double").alias("confidence"),
        )

    levels = sorted(level_counts, key=lambda name: (-level_counts[name], name))
    _fit(training, levels).write().overwrite().save(f"{folder}/model")
    predictions = suggest_level(scoring, folder)
    predictions = materialize(
        predictions.select("id", "held_out", "predicted_level", "confidence", level),
        "levels",
    )
    is_correct = col("predicted_level") == level
    report_quality(predictions, "accuracy", is_correct, level == levels[0], folder)
    return predictions.drop("level")


def level_inputs(postings: DataFrame) -> DataFrame:
    """Build the model's feature tokens, excluding the title because it would leak the label.

    Pay only indicates level relative to job function and location. Postings that state pay
    therefore repeat their tags and add their location as interaction features, which lets the model
    control for both.
    """
    salary = col("average_salary")
    pay_band = floor(log2(salary) * PAY_BANDS_PER_DOUBLING).cast("string")
    pay_tokens = tokens(
        pay=array(pay_band),
        paid_tag=posting_tags(),
        paid_in=array(fold(col("location"))),
    )
    pay_tokens = when(is_plausible(salary), pay_tokens).otherwise(lit(["no pay"]))
    feature_tokens = concat(tokens(tag=posting_tags()), pay_tokens)
    return postings.select("id", "date_posted", "level", feature_tokens.alias("tokens"))


def suggest_level(inputs: DataFrame, folder: str) -> DataFrame:
    """Add `predicted_level` and `confidence` to `level_inputs` rows using the model in `folder`."""
    scored = PipelineModel.load(f"{folder}/model").transform(inputs)
    return scored.withColumn("confidence", array_max(vector_to_array("probability")))


def _fit(training: DataFrame, levels: list[str]) -> PipelineModel:
    penalty = L2_PENALTY / training.count()
    stages = [
        make_token_hasher(NUM_FEATURES),
        LogisticRegression(family="multinomial", regParam=penalty, **FIT_SETTINGS),
        IndexToString(
            inputCol="prediction", outputCol="predicted_level", labels=levels
        ),
    ]
    label = array_position(lit(levels), col("level")) - 1
    return fit_stages(stages, training.withColumn("label", label))
