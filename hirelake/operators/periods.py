"""Period-over-period comparisons."""

from pyspark.sql import Column, Window
from pyspark.sql.functions import add_months, lag, when


def prior_period_count(key: str, period_start: str, months: int) -> Column:
    """Return the key's `job_count` for the period starting `months` earlier, or 0 if it has no row.

    Expects one row per key and period, so the number of periods bounds the window size.
    """
    period_window = Window.partitionBy(key).orderBy(period_start)
    is_consecutive = lag(period_start).over(period_window) == add_months(
        period_start, -months
    )
    return when(is_consecutive, lag("job_count").over(period_window)).otherwise(0)
