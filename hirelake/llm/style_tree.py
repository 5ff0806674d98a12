"""Main text extraction using site style trees (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree, stored as a table with one row per node. A node's
importance reflects how much its presentation and content vary across pages, both measured by
entropy. Subtrees with no important node are treated as boilerplate and removed from each page.

User comments and rotating ads vary as much as articles do, and a single-page host has no variation
to measure. Blocks that the markup itself flags as boilerplate are therefore removed as well.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hirelake.llm.batches import make_batched_udf, repartition_small_input
from hirelake.llm.dom import outline
from hirelake.llm.texts import sanitize_text
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

MIN_IMPORTANCE = 0.4
# Weight of subtree content in the importance of a node that has a single style.
ATTENUATION = 0.9
# With only a few pages, parts of a labelled article (such as its title) can match by chance.
MIN_ARTICLE_PAGES = 5

_OUTLINE_SCHEMA = """struct<
    nodes: array<struct<
        node: long, path: array<long>, label: string, style: long, in_article: boolean
    >>,
    blocks: array<struct<node: long, text: string, marked: boolean>>
>"""
_NODE_KEY = ["host", "node"]


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return each page's `page_id`, `url` and the main `text` extracted from its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space in document order. Null HTML yields empty text. Pages with a null URL or no host
    are filtered by markup only. All rows are preserved, including duplicates, but pages with
    identical unmarked text count once in the tree. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    parsed = parse_pages(pages)
    template_nodes = style_tree(parsed).where(
        (col("peak_importance") < min_importance)
        & (~col("in_article") | (col("pages") >= MIN_ARTICLE_PAGES))
    )
    # Pages with the same nodes are pruned identically, so join the text to a per-layout lookup.
    removals = (
        parsed.select("host", "layout", explode("nodes.node").alias("node"))
        .distinct()
        .join(template_nodes.select(*_NODE_KEY, "path"), _NODE_KEY)
        .groupBy("layout")
        .agg(collect_list("node").alias("removed"), F.min(size("path")).alias("top"))
        # If even the root would be pruned, the pages are near-duplicates and reveal no template.
        .where("top > 1")
    )
    pages_with_removals = lookup(
        parsed.drop("nodes"), materialize(removals, "removals"), ["layout"], "left"
    )

    def is_main_content(block: Column) -> Column:
        return ~block["marked"] & ~array_contains("removed", block["node"]).eqNullSafe(
            True
        )

    text = array_join(F.filter("blocks", is_main_content)["text"], " ")
    return pages_with_removals.select("page_id", "url", text.alias("text"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its `host`, `nodes` and `blocks`, and materialize the result.

    `layout` is a hash of the host and nodes, and `content` is a hash of the unmarked text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))
    parse_udf = make_batched_udf(
        lambda html_batch: pa.array(map(outline, html_batch.to_pylist()), arrow_type),
        _OUTLINE_SCHEMA,
    )
    host = regexp_extract(
        lower("url"), r"^\s*[a-z]+://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )
    unmarked_blocks = F.filter("blocks", lambda block: ~block["marked"])
    parsed = (
        repartition_small_input(pages.select("page_id", "url", "html"))
        .select("page_id", "url", parse_udf(sanitize_text("html")).alias("outline"))
        .select("page_id", "url", nullif(host, lit("")).alias("host"), "outline.*")
        .withColumn("layout", xxhash64("host", "nodes.node"))
        .withColumn("content", xxhash64(unmarked_blocks["text"]))
    )
    return materialize(parsed, "parsed_pages", compression="zstd")


def style_tree(parsed: DataFrame) -> DataFrame:
    """Build each host's style tree from `parse_pages` output: one row per `node`, with its `path`.

    `presentation` is the entropy of a node's styles across its `pages`. `content` is 1 minus the
    entropy of a text's distribution over pages, as a length-weighted average over the subtree's
    distinct texts. Both range from 0 to 1, and equal 1 for a single page. `importance` is their
    weighted average, and `peak_importance` is the maximum importance in the node's subtree.
    """
    page_count = col("uses")
    log_pages = log("pages")
    nodes = materialize(
        parsed.dropna(subset="host")
        .select("host", "content", inline("nodes"))
        .groupBy(*_NODE_KEY, "path", "label", "in_article", "style")
        .agg(count_distinct("content").alias("uses"))
        .groupBy(*_NODE_KEY, "path", "label", "in_article")
        .agg(
            F.sum(page_count).alias("pages"),
            count("*").alias("styles"),
            (F.sum(page_count * log(page_count)) / F.sum(page_count)).alias("sameness"),
        ),
        "style_nodes",
    )
    # Normalize digits so that texts differing only in dates or counters are treated as equal.
    normalized_text = regexp_replace("text", "[0-9]+", "0")
    text_stats = (
        parsed.select("host", "content", inline("blocks"))
        .select(*_NODE_KEY, "content", normalized_text.alias("text"))
        .groupBy(*_NODE_KEY, xxhash64("text"), octet_length("text").alias("length"))
        .agg(count_distinct("content").alias("uses"))
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("length").alias("length"),
            F.sum(col("length") * log(page_count)).alias("spread"),
        )
    )
    weighted_entropy = zeroifnull(try_divide("spread", log_pages))
    content_scores = (
        text_stats.join(nodes, _NODE_KEY)
        .select(
            "host",
            explode("path").alias("node"),
            "length",
            weighted_entropy.alias("spread"),
        )
        .groupBy(*_NODE_KEY)
        .agg((1 - F.sum("spread") / F.sum("length")).alias("content"))
    )
    content_weight = F.pow(ATTENUATION, "styles")
    importance = (1 - content_weight) * col("presentation") + content_weight * col(
        "content"
    )
    tree = materialize(
        nodes.join(content_scores, _NODE_KEY)
        .withColumn("presentation", 1 - zeroifnull(try_divide("sameness", log_pages)))
        .withColumn("importance", importance)
        .drop("sameness"),
        "style_tree",
    )
    peak_importances = (
        tree.select("host", explode("path").alias("node"), "importance")
        .groupBy(*_NODE_KEY)
        .agg(F.max("importance").alias("peak_importance"))
    )
    return tree.join(peak_importances, _NODE_KEY)
