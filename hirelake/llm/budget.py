"""Select which rows of a growing table to broadcast within a size budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

BINS_PER_DOUBLING = 4


def select_within_budget(
    df: DataFrame, frequency: Column, row_bytes: Column, budget_bytes: int
) -> DataFrame:
    """Return the rows with the highest `frequency` per byte, up to a total of `budget_bytes`.

    `df` should already be materialized. Rows are binned by frequency per byte on a log scale and
    selected a whole bin at a time, so a histogram replaces a global sort.
    """
    bin_index = floor(log2(frequency / row_bytes) * BINS_PER_DOUBLING)
    histogram = (
        df.groupBy(bin_index.alias("worth"))
        .agg(F.sum(row_bytes).alias("bytes"))
        .collect()
    )
    for current_bin, bin_bytes in sorted(histogram, reverse=True):
        budget_bytes -= bin_bytes
        if budget_bytes < 0:
            return df.where(bin_index > current_bin)
    return df
