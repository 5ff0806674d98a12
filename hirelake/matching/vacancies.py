"""Group postings into vacancies across feeds, reposts and edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    md5,
    to_json,
    unhex,
    when,
)

from hirelake.functions.text import fold
from hirelake.operators.components import with_component_aggregates
from hirelake.operators.listings import FEED_ID_KEYS, drop_null_ids
from hirelake.operators.sizing import materialize_if_large
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize


def group_vacancies(listings: DataFrame) -> DataFrame:
    """Return each posting with the `group_key` and `group_size` of its vacancy.

    A listing's signature is its normalized company, title and location. Postings that share a
    signature are grouped transitively using connected components. The nodes are signatures and only
    edited postings link two of them, so the graph is far smaller than a graph of postings.
    """
    fields = [fold(col(name)) for name in ("company", "position_title", "location")]
    is_complete = (fields[0] != "") & (fields[1] != "") & (fields[2] != "")
    # Use a digest of each signature as the node id instead of its full text.
    signature = when(is_complete, unhex(md5(to_json(array(*fields)))))
    signatures = materialize(
        drop_null_ids(listings)
        .select(*FEED_ID_KEYS, "company", "position_title", "location")
        .distinct()
        .select(*FEED_ID_KEYS, signature.alias("source")),
        "signatures",
    )

    # Represent each posting by its minimum signature, or by its own key if it has none.
    posting_key = concat_ws(":", "feed", "id")
    postings = materialize(
        signatures.groupBy(*FEED_ID_KEYS).agg(
            coalesce(F.min("source"), posting_key.cast("binary")).alias("node"),
            (count("source") > 1).alias("edited"),
        ),
        "postings",
    )
    edited = materialize_if_large(postings.where("edited"), "edited")
    edges = lookup(signatures, edited, FEED_ID_KEYS).select(
        "source", col("node").alias("target")
    )
    aggregates = (F.min(posting_key).alias("group_key"), count("*").alias("group_size"))
    return with_component_aggregates(
        postings.select("feed", "id", "node"), edges, *aggregates
    )
