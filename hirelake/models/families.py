"""Cluster postings into job families.

Titles in different languages share no words, and the two feeds share no tags. However, a title word
co-occurs with tags from both feeds, and its translations co-occur with the same tags. Each title
word is therefore represented by a tag co-occurrence profile, and the profiles are clustered. A
posting is assigned to the family with the highest affinity to its words and, to a lesser degree,
its own tags.

The vocabulary is not capped. Words and tags stay in distributed tables, and only cluster-level
results such as centroids and family names are collected to the driver.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_position,
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.functions.tags import posting_tags
from hirelake.functions.text import words
from hirelake.models.features import tokens
from hirelake.operators.ranking import top_n_per_group
from hirelake.operators.sizing import spread
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

# Title stop words that indicate seniority rather than job function.
SENIORITY_WORDS = (
    "intern internship trainee graduate junior jr associate ii iii senior sr staff principal lead"
    " team manager head of group director vp chief officer board member"
).split()

CLUSTERS = 48
# Dimension of the profile vectors used for clustering, built by signed feature hashing of tags.
PROFILE_WIDTH = 512
# Smoothing pseudo-count: shrinks a word's profile as if it had this many extra neutral postings.
PRIOR_POSTINGS = 20
# Only co-occurrences beyond this many standard deviations above the expected count contribute.
Z_SCORE_THRESHOLD = 2
# Minimum cosine similarity for merging clusters into one family.
SAME_FAMILY_COSINE = 0.45
TAGS_IN_NAME = 3
UNCLASSIFIED = "unclassified"


def cluster_job_families(
    postings: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Assign each posting a `family_id` and a `family_name` built from the family's top tags.

    Family 0 holds postings whose title and tags have no affinity to any family.

    Args:
        num_clusters: The k for k-means. Set it above the expected number of families, since similar
            clusters are merged.
    """
    role_words = array_except(words(col("job_title")), lit(SENIORITY_WORDS))
    feature_cols = (role_words.alias("words"), posting_tags().alias("tags"))
    features = materialize(spread(postings).select("id", *feature_cols), "described")
    profiles = materialize(
        _build_word_profiles(features.where(size("tags") > 0)), "word_profiles"
    )
    if profiles.isEmpty():
        return features.select(
            "id", lit(0).alias("family_id"), lit(UNCLASSIFIED).alias("family_name")
        )

    tag_affinities = _compute_tag_affinities(
        profiles, _cluster_words(profiles, num_clusters)
    )
    names = _build_family_names(tag_affinities)
    token = explode_outer(_feature_tokens(col("words"), col("tags")))
    posting_tokens = features.select("id", token.alias("cue"))
    max_score = array_max("scores")
    family_id = when(
        max_score > 0, array_position("scores", max_score).cast("int")
    ).otherwise(0)
    return (
        lookup(
            posting_tokens,
            _compute_feature_affinities(profiles, tag_affinities, len(names)),
            ["cue"],
            "left",
        )
        .groupBy("id")
        .agg(
            _sum_per_family(len(names), lambda family: col("leaning")[family]).alias(
                "scores"
            )
        )
        .select("id", family_id.alias("family_id"))
        .withColumn("family_name", get(lit([UNCLASSIFIED, *names]), col("family_id")))
    )


def _build_word_profiles(tagged: DataFrame) -> DataFrame:
    """Compute each word-tag pair's standardized `excess` over its expected co-occurrence count."""
    # Word weights sum to 1 per title, so a few very long titles cannot outweigh a family.
    occurrences = tagged.selectExpr(
        "tags", "try_divide(1, size(words)) AS vote", "explode(words) AS word"
    )
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("postings"), avg("vote").alias("vote")
    )
    rate = (count("*") / tagged.count()).alias("rate")
    tag_rates = tagged.select(explode("tags").alias("tag")).groupBy("tag").agg(rate)

    pair_counts = (
        occurrences.select("word", explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )
    pair_counts = lookup(
        materialize(pair_counts, "meetings"), materialize(word_stats, "words"), ["word"]
    )
    observed = col("count")
    posting_count = col("postings")
    excess_count = (
        observed - posting_count * col("rate") - Z_SCORE_THRESHOLD * sqrt(observed)
    )
    excess = excess_count / (posting_count + PRIOR_POSTINGS) / sqrt("rate")
    return (
        lookup(pair_counts, materialize(tag_rates, "tags"), ["tag"])
        .where(excess_count > 0)
        .withColumns({"excess": excess, "say": sqrt(posting_count) * col("vote")})
        .select("word", "tag", "excess", "say")
    )


def _cluster_words(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Return each word's profile `norm` and `family`, indexed from 0 with highest weight first."""
    tag_hash = xxhash64("tag")
    buckets = sequence(lit(0), lit(PROFILE_WIDTH - 1))
    hashed = materialize(
        profiles.groupBy(
            "word", "say", pmod(tag_hash, lit(PROFILE_WIDTH)).alias("place")
        )
        .agg(F.sum(signum(tag_hash) * col("excess")).alias("value"))
        .groupBy("word", "say")
        .agg(
            map_from_entries(collect_list(struct("place", "value"))).alias("values"),
            sqrt(F.sum(col("value") ** 2)).alias("norm"),
        )
        .where("norm > 0"),
        "hashed_profiles",
    )
    vector = transform(
        buckets, lambda bucket: zeroifnull(try_element_at("values", bucket))
    )
    hashed = hashed.withColumns(
        {"features": array_to_vector(vector), "weight": col("say") * col("norm") ** 2}
    )
    model = KMeans(
        k=num_clusters, distanceMeasure="cosine", weightCol="weight", seed=0
    ).fit(hashed)
    clustered = materialize(
        model.transform(hashed).drop("values", "features"), "word_clusters"
    )
    weights = dict(clustered.groupBy("prediction").sum("weight").collect())
    families = lit(_merge_similar_clusters(model.clusterCenters(), weights))
    return clustered.select(
        "word", "norm", get(families, col("prediction")).alias("family")
    )


def _merge_similar_clusters(
    centroids: list[np.ndarray], weights: dict[int, float]
) -> list[int]:
    """Return each cluster's family index. Every non-empty cluster is assigned, however small."""
    family_vectors = []
    families = [0] * len(centroids)
    for cluster in sorted(weights, key=weights.get, reverse=True):
        similarities = [
            _l2_normalize(vector) @ _l2_normalize(centroids[cluster])
            for vector in family_vectors
        ]
        if max(similarities, default=0) >= SAME_FAMILY_COSINE:
            families[cluster] = int(np.argmax(similarities))
        else:
            families[cluster] = len(family_vectors)
            family_vectors.append(np.zeros(PROFILE_WIDTH))
        family_vectors[families[cluster]] += weights[cluster] * _l2_normalize(
            centroids[cluster]
        )
    return families


def _compute_tag_affinities(profiles: DataFrame, word_families: DataFrame) -> DataFrame:
    """Compute each family's L2-normalized centroid over the unhashed tags.

    The result has one row per family and tag, with the affinity in `leaning`.
    """
    weight = F.sum(col("say") * col("norm") * col("excess")).alias("pull")
    tag_weights = (
        lookup(profiles, word_families, ["word"]).groupBy("family", "tag").agg(weight)
    )
    tag_weights = materialize(tag_weights, "family_tags")
    norms = tag_weights.groupBy("family").agg(
        sqrt(F.sum(col("pull") ** 2)).alias("length")
    )
    affinity = (col("pull") / col("length")).alias("leaning")
    # Safe to broadcast: the number of families is bounded by the number of clusters.
    return tag_weights.join(broadcast(norms), "family").select(
        "family", "tag", affinity
    )


def _build_family_names(tag_affinities: DataFrame) -> list[str]:
    order = [desc("leaning"), asc("tag")]
    top_tags = top_n_per_group(tag_affinities, ["family"], order, TAGS_IN_NAME)
    name = array_join(sort_array(collect_list(struct("place", "tag")))["tag"], ", ")
    return [name for _, name in sorted(top_tags.groupBy("family").agg(name).collect())]


def _compute_feature_affinities(
    profiles: DataFrame, tag_affinities: DataFrame, num_families: int
) -> DataFrame:
    """Return a materialized table of every word's and tag's affinity to each family."""
    affinities = _sum_per_family(
        num_families, lambda family: when(col("family") == family, col("leaning"))
    )
    tag_vectors = materialize(
        tag_affinities.groupBy("tag").agg(affinities.alias("leaning")), "tag_leanings"
    )
    affinities = _sum_per_family(
        num_families, lambda family: col("excess") * col("leaning")[family]
    )
    word_vectors = (
        lookup(profiles, tag_vectors, ["tag"])
        .groupBy("word")
        .agg(affinities.alias("leaning"))
    )
    combined = word_vectors.unionByName(tag_vectors, allowMissingColumns=True)
    token = _feature_tokens(
        *(array_compact(array(column)) for column in ("word", "tag"))
    )[0]
    return materialize(combined.select(token.alias("cue"), "leaning"), "leanings")


def _feature_tokens(title_words: Column, tags: Column) -> Column:
    return tokens(word=title_words, tag=tags)


def _sum_per_family(num_families: int, value_fn) -> Column:
    return array(
        *(zeroifnull(F.sum(value_fn(family))) for family in range(num_families))
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
