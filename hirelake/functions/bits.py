"""Bitmasks for small sets, which can be unioned with a standard aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

WORD_BITS = 64


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
