"""Store constraints: `id` is unique, and `id`, `level` and `remote` are not null.

Parquet does not enforce constraints, and a database only fails partway through a write, so they are
validated here before anything is written.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from hirelake.operators.skew import repeat_rows
from hirelake.schema import FEED_DAY_KEYS, REQUIRED_COLUMNS


class ConstraintError(ValueError):
    """Raised when a write is rejected. `violations` maps each violation type to its row count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{count} x {name}" for name, count in sorted(self.violations.items())
        )
        super().__init__(
            f"Refusing to write postings that break the store's constraints: {summary}"
        )


def require_valid(postings: DataFrame, stored_ids: DataFrame | None = None) -> None:
    """Raise `ConstraintError` if `postings` violate a constraint or reuse any of `stored_ids`."""
    counts_per_id = _count_violations_per_id(postings, ())
    if stored_ids is not None:
        counts_per_id = counts_per_id.join(
            stored_ids.withColumn("stored_id", lit(1)), "id", "left"
        )
    violation_cols = [name for name in counts_per_id.columns if name != "id"]
    totals = counts_per_id.agg(
        *(F.sum(name).alias(name) for name in violation_cols)
    ).first()
    violations = {name: totals[name] for name in violation_cols if totals[name]}
    if violations:
        raise ConstraintError(violations)


def find_violations(postings: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return `feed`, `run_date`, `id` and `violation` for each row that would fail its daily load.

    Each feed day is validated independently. Stored ids are excluded because loads skip them.
    """
    keys = [*FEED_DAY_KEYS, "id"]
    violation_counts = (
        _count_violations_per_id(postings, FEED_DAY_KEYS)
        .unpivot(keys, None, "violation", "row_count")
        .where(col("row_count") > 0)
        .join(stored_ids, "id", "left_anti")
    )
    return repeat_rows(violation_counts, "row_count").select(*keys, "violation")


def profile_columns(postings: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, type, `required` flag and row and null counts."""
    column_profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            lit(name in REQUIRED_COLUMNS).alias("required"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(postings.dtypes, start=1)
    )
    return postings.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )


def _count_violations_per_id(
    postings: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Count violating rows per batch and id, with one column per violation type."""
    id_count = F.count("id")
    return postings.groupBy(*batch_keys, "id").agg(
        when(id_count > 1, id_count).otherwise(0).alias("duplicate_id"),
        *(
            count_if(col(name).isNull()).alias(f"null_{name}")
            for name in REQUIRED_COLUMNS
        ),
    )
