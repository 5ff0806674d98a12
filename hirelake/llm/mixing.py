"""Mix sources to target weights, interleaved so that any contiguous range reflects those weights.

Each source's documents are shuffled per epoch and packed into blocks with a fixed word count.
Van der Corput points, mapped through the sources' cumulative weights, assign each slot of the mix
to a source, and a source's n-th slot holds its n-th block. Only Spark SQL expressions are used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hirelake.llm.batches import repartition_small_input
from hirelake.llm.texts import sanitize_text, word_count
from hirelake.operators.ordered import with_running_total
from hirelake.operators.skew import lookup
from hirelake.workspace import materialize

BLOCK_WORDS = 2048
MAX_EPOCHS = 3

_DOCUMENT_COLUMNS = ("doc_id", "source_number", "size")


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Return an expression that looks up each source's weight by name."""
    source = col("source")
    cases = (when(source.eqNullSafe(name), weight) for name, weight in weights.items())
    return coalesce(*cases, lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    return get(lit(list(weights)), (col("source_number") - 1) % len(weights))


@dataclass(frozen=True)
class Mix:
    """The DataFrames that describe a planned mix.

    Attributes:
        sizes: Each document's `doc_id`, `source_number` and `size` in words.
        sources: Each `source` with its `source_number`, `source_size` and `target`.
        pieces: The document segments in the mix. Each row places `words` words of a document,
            from word `start`, at word `offset` of the block in `slot`. `epoch` distinguishes
            repeated copies of a document.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's source statistics, `taken` words and full or partial `copies`."""
        totals = (
            self.pieces.select(*_DOCUMENT_COLUMNS, "words", "epoch")
            .unionByName(self.sizes, allowMissingColumns=True)
            .groupBy(*_DOCUMENT_COLUMNS)
            .agg(
                zeroifnull(F.sum("words")).alias("taken"),
                zeroifnull(F.max("epoch") + 1).alias("copies"),
            )
        )
        source_stats = self.sources.select(
            "source_number", "source", "source_size", "target"
        )
        return lookup(totals, source_stats, ["source_number"]).drop("source_number")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the rows of `documents`, repeated once per full or partial copy in the mix.

        A copy truncated by its source's target is returned in full. Documents that have no words or
        were not sampled are dropped. Duplicate rows of a document are reduced to the minimum row.
        """
        copies = self.taken().where("copies > 0")
        copies = copies.select(
            struct("doc_id", "source", "size").alias("document"), "copies"
        )
        document_key = struct(
            "doc_id", "source", word_count(sanitize_text()).alias("size")
        )
        row = struct(*(documents[name] for name in documents.columns))
        return (
            documents.select(document_key.alias("document"), row.alias("row"))
            .groupBy("document")
            .agg(F.min("row").alias("row"))
            .join(copies, "document")
            .select(inline(array_repeat("row", col("copies").cast("int"))))
        )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `documents`, which must have `doc_id`, `source` and `text` columns.

    Each source contributes its target, rounded to a whole word, regardless of row order or
    partitioning. Null sources and ids are treated as ordinary values, and a null text has no words.
    Rows are deduplicated by id, source and size. Other columns are ignored. Empty input produces
    empty DataFrames.

    Args:
        weight: An expression over `source`, `source_number` and `source_size`, such as
            `named_weights` or a power of the size. Only sources with a positive weight are sampled.
        share: The word count of the mix, as a multiple of the corpus word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
    """
    sizes = materialize(
        repartition_small_input(documents.select("doc_id", "source", "text"))
        .select("doc_id", "source", word_count(sanitize_text()).alias("size"))
        .distinct(),
        "sizes",
    )
    sources = materialize(
        _allocate_source_targets(sizes, weight, share, max_epochs, block_words),
        "sources",
    )
    # Wrap the join key in a struct to make the join null-safe.
    source_key = struct("source").alias("name")
    source_quotas = sources.select(source_key, "source_number", "source_size", "quota")
    sizes = lookup(
        sizes.select("doc_id", "size", source_key), source_quotas, ["name"]
    ).drop("name")
    pieces = _pack_blocks(sizes, block_words, seed).join(
        _assign_slots(sources), ["source_number", "block"]
    )
    return Mix(
        sizes.select(*_DOCUMENT_COLUMNS),
        sources,
        pieces.select("slot", "offset", *_DOCUMENT_COLUMNS, "epoch", "start", "words"),
    )


def _allocate_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: float, block_words: int
) -> DataFrame:
    """Return one row per source, with its target and the range of points assigned to its blocks.

    Uses water-filling: sources reach their caps in order of cap divided by weight. Assuming that
    all preceding sources are capped gives a candidate level (words per unit of weight) for the
    rest. The true level is the maximum of these candidates.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    fill_window = Window.orderBy(try_divide(cap, "weight"), "source_number")
    preceding_rows = fill_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_budget = F.sum("source_size").over(all_rows) * share
    remaining_words = word_budget - zeroifnull(F.sum(cap).over(preceding_rows))
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    preceding_sources = Window.orderBy("source_number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_number", F.rank().over(Window.orderBy(asc_nulls_last("source")))
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", zeroifnull(try_divide(remaining_words, remaining_weight)))
        .withColumn("target", least(cap, col("weight") * F.max("level").over(all_rows)))
        .withColumn("quota", least(F.round("target"), cap).cast("long"))
        .withColumn("blocks", ceil(col("quota") / block_words))
        .withColumn("first_point", zeroifnull(F.sum("blocks").over(preceding_sources)))
        .drop("level")
    )


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that fill each source's blocks, up to its quota."""
    epochs = sequence(lit(0), expr("(quota - 1) DIV source_size"))
    copies = (
        sizes.where("size > 0 AND quota > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("shuffled", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    sort_keys = ["epoch", "shuffled", "doc_id", "size"]
    doc_start = col("total_before")
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    blocks = expr(
        f"sequence(total_before DIV {block_words}, (end - 1) DIV {block_words})"
    )
    return (
        with_running_total(copies, ["source_number"], sort_keys, "size")
        .where(doc_start < col("quota"))
        .withColumn("end", least(doc_start + col("size"), "quota"))
        .withColumn("block", explode(blocks))
        .select(
            *_DOCUMENT_COLUMNS,
            "epoch",
            "block",
            (piece_start - block_start).alias("offset"),
            (piece_start - doc_start).alias("start"),
            (least("end", block_start + block_words) - piece_start).alias("words"),
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return each `slot` with its `source_number` and `block`, the slot's rank within that source.

    Scaled by 2^k, the first 2^k van der Corput points are the integers below 2^k in bit-reversed
    order. A source therefore gets exactly one slot per integer in its range, and the preceding
    points in any range can be counted bit by bit, without sorting a source's slots.
    """
    block_count, source_count = sources.agg(
        zeroifnull(F.sum("blocks")), count("*")
    ).first()
    bits = range(max(block_count - 1, 1).bit_length())
    point_sql = " + ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits[-1] - bit})" for bit in bits
    )

    def count_preceding_points(upper_bound: str) -> Column:
        terms = (
            f"(shiftright(point, {bit}) & 1)"
            f" * shiftright({upper_bound} - point % {2**bit} + {2 ** (bit + 1) - 1}, {bit + 1})"
            for bit in bits
        )
        return expr(" + ".join(terms))

    # Bin the range join. With as many cells as sources, a point joins to two sources on average.
    cell_width = math.ceil(block_count / source_count) if block_count else 1
    cells = expr(
        f"sequence(first_point DIV {cell_width}, (first_point + blocks - 1) DIV {cell_width})"
    )
    source_ranges = sources.where("blocks > 0").select(
        "source_number", "first_point", "blocks", explode(cells).alias("cell")
    )
    points = (
        sources.sparkSession.range(2 ** len(bits))
        .select(expr(point_sql).alias("point"))
        .withColumn("cell", expr(f"point DIV {cell_width}"))
    )
    rank = count_preceding_points("first_point + blocks") - count_preceding_points(
        "first_point"
    )
    return (
        lookup(points, source_ranges, ["cell"])
        .where("point >= first_point AND point < first_point + blocks")
        .select(
            count_preceding_points(f"{block_count}L").alias("slot"),
            "source_number",
            rank.alias("block"),
        )
    )
