"""Canonicalize company names across spelling variants and typos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.functions.text import fold, collapse_spaces
from hirelake.operators.components import build_star_edges, with_component_aggregates
from hirelake.operators.ranking import count_jobs
from hirelake.operators.sizing import get_shuffle_partitions
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

# Shorter names at edit distance 1 are too often different companies.
MIN_FUZZY_MATCH_LENGTH = 8


def group_company_names(postings: DataFrame) -> DataFrame:
    """Return each company name with its group's most frequent spelling as `main_name`.

    Names are linked if they differ only in case and whitespace, or by a single-character insertion,
    deletion or substitution. Groups are the connected components of the resulting graph.
    """
    with_company = postings.where(col("company").isNotNull())
    companies = materialize(
        count_jobs(with_company, "company").withColumn(
            "node", collapse_spaces(fold(col("company")))
        ),
        "companies",
    )
    return with_component_aggregates(
        companies,
        _build_typo_edges(companies.select("node")),
        min_by("company", struct(-col("job_count"), "company")).alias("main_name"),
        F.sum("job_count").alias("group_job_count"),
    )


def _build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect names at edit distance 1, without pairwise comparisons.

    Each name generates patterns with one wildcard, replacing a character or inserted between two:
    `abc`, `axc` and `ac` all generate `a_c`. Two names share a pattern if and only if they are one
    edit apart. Nearly all patterns are unique to one name, so only those with a duplicate hash are
    built and compared.
    """
    name, prefix_len = col("node"), col("cut")
    eligible_names = names.where(length(name) >= MIN_FUZZY_MATCH_LENGTH).distinct()
    name_id = monotonically_increasing_id().alias("number")
    indexed_names = materialize(eligible_names.select(name, name_id), "names")
    hashes = materialize(_pattern_hashes(indexed_names), "pattern_hashes")
    duplicates = materialize(
        hashes.groupBy("hash").count().where(col("count") > 1), "recurring"
    )
    candidates = lookup(
        lookup(hashes, duplicates, ["hash"], "left_semi"), indexed_names, ["number"]
    )
    pattern = array(left(name, prefix_len), substr(name, prefix_len + col("gap") + 1))
    patterns = materialize(
        candidates.select(name, pattern.alias("pattern")), "shared_patterns"
    )
    return build_star_edges(patterns, "node", via="pattern")


def _pattern_hashes(indexed_names: DataFrame) -> DataFrame:
    """Compute the `hash` of each pattern that omits `gap` characters of a name at offset `cut`.

    Prefix characters are hashed with their offset from the start, and suffix characters with their
    offset from the end. Both hashes are cumulative XORs, so the cost is linear in the name length.
    """
    pos, char = col("cut"), col("character")
    prefix_term = xxhash64(char, pos)
    suffix_term = xxhash64(char, col("length") - pos)
    window = Window.partitionBy("number").orderBy(pos)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    suffix_hash = (
        bit_xor(suffix_term)
        .over(unbounded)
        .bitwiseXOR(zeroifnull(bit_xor(suffix_term).over(preceding)))
    )
    suffix_hashes = array("tail", when(char != "", col("tail").bitwiseXOR(suffix_term)))
    # The trailing empty match allows a wildcard after the last character.
    chars = regexp_extract_all("node", lit(r"(?s).|\z"), 0)
    return (
        indexed_names.repartition(
            get_shuffle_partitions(indexed_names.sparkSession), "number"
        )
        .withColumn("length", length("node"))
        .select("number", "length", posexplode(chars).alias("cut", "character"))
        .withColumns(
            {"head": bit_xor(prefix_term).over(preceding), "tail": suffix_hash}
        )
        .select("number", "head", pos, posexplode(suffix_hashes).alias("gap", "tail"))
        .where(col("tail").isNotNull())
        .select("number", pos, "gap", xxhash64("head", "tail").alias("hash"))
    )
