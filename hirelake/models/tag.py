"""Tag suggestion from job titles using a decision list (Yarowsky, 1994).

A title's features (the `cue` column) are its unigrams and bigrams. Each feature has a rule that
predicts its most frequent tag, and a title is classified by its most reliable matching rule. The
model is stored as a table, so the number of features and tags is unbounded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from hirelake.functions.tags import has_tags, posting_tags
from hirelake.functions.text import words
from hirelake.models.holdout import report_quality, split_by_date
from hirelake.operators.sizing import spread
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize, save_table

# Every title has this feature, so its rule (the most frequent tag) acts as the fallback.
ANY_TITLE = ""
# Smoothing: a pseudocount of misses added to each rule to down-weight rules with low support.
PRIOR_MISSES = 10


def suggest_industry_tag(postings: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on tagged postings before `cutoff` and suggest a tag for all other postings.

    Saves the rules to `folder`, with their holdout hit rate and a most-frequent-tag baseline.
    """
    train_df, scoring_df = split_by_date(postings, has_tags(), cutoff)
    rules = save_table(_learn_rules(train_df), folder, "model")

    predictions = suggest_tag(
        scoring_df.select("id", "held_out", "job_title", "job_industry"), rules
    )
    baseline_tag = rules.where(col("cue") == ANY_TITLE).select(F.max("tag")).scalar()
    is_hit = array_contains(posting_tags(), col("suggested_tag"))
    with_baseline = predictions.withColumn(
        "baseline_hit", array_contains(posting_tags(), baseline_tag)
    )
    report_quality(with_baseline, "hit_rate", is_hit, col("baseline_hit"), folder)
    return predictions.select("id", "held_out", "suggested_tag")


def suggest_tag(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `suggested_tag`, computed once per distinct title."""
    with_title = postings.withColumn("title", coalesce("job_title", lit("")))
    suggestions = (
        with_title.select("title")
        .distinct()
        .withColumn("words", words(col("title")))
        .select("title", explode(_title_features(col("words"))).alias("cue"))
        .transform(lookup, rules, ["cue"])
        .groupBy("title")
        .agg(min_by("tag", struct(-col("reliability"), "tag")).alias("suggested_tag"))
    )
    return lookup(
        with_title, materialize(suggestions, "suggestions"), ["title"], "left"
    ).drop("title")


def _learn_rules(train_df: DataFrame) -> DataFrame:
    """Learn one rule per feature. A null tag added to each posting gives the feature's total."""
    tag = col("tag")
    posting_count = col("postings")
    title_tag_counts = (
        spread(train_df.select("job_title", "job_industry"))
        .select(
            "job_title", explode(array_append(posting_tags(), lit(None))).alias("tag")
        )
        .groupBy("job_title", tag)
        .count()
    )
    top_tag = F.min(
        when(tag.isNotNull(), struct((-posting_count).alias("minus_hits"), tag))
    )
    return (
        title_tag_counts.withColumn("words", words(col("job_title")))
        .withColumn("cue", explode(_title_features(col("words"))))
        .groupBy("cue", tag)
        .agg(F.sum("count").alias("postings"))
        .groupBy("cue")
        .agg(
            top_tag["tag"].alias("tag"),
            (-top_tag["minus_hits"] / (F.max(posting_count) + PRIOR_MISSES)).alias(
                "reliability"
            ),
        )
    )


def _title_features(title_words: Column) -> Column:
    bigrams = transform(
        title_words,
        lambda word, index: concat_ws(" ", word, get(title_words, index + 1)),
    )
    return array_distinct(concat(lit([ANY_TITLE]), title_words, bigrams))
