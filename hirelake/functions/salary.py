"""Salary parsing and validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    replace,
    struct,
    translate,
    trim,
    when,
)

# Annual pay outside this range is most likely hourly, a placeholder or in another currency.
MIN_PLAUSIBLE_SALARY = 10_000.0
MAX_PLAUSIBLE_SALARY = 1_000_000.0

# A plain cast would also accept `NaN`, `Infinity`, `10d` and hexadecimal.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Free-text amounts such as `72,000`, `72.000`, `60 000` or `85k`, alone or as a range.
_GROUPED_AMOUNT = r"[1-9]\d{0,2}(?:[,. ]\d{3})+"
_SALARY_AMOUNT = rf"({_GROUPED_AMOUNT}|\d+(?:\.\d+)?k?)"
_CURRENCY = "[$€£]"
_SALARY_RANGE = rf"\A{_CURRENCY}? ?{_SALARY_AMOUNT}(?: ?- ?{_CURRENCY}?{_SALARY_AMOUNT})? ?{_CURRENCY}?\z"


def parse_salary_amount(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces, or return null."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_salary_range(text: Column) -> Column:
    """Leniently parse a salary into `low`, `high` and `currency`. Return null if unrecognized.

    A dot before three digits is a thousands separator. In `80-100k` the `k` applies to both bounds.
    """
    normalized = lower(trim(text))
    first, second = (
        regexp_extract(normalized, _SALARY_RANGE, group) for group in (1, 2)
    )

    def parse_amount(raw: Column) -> Column:
        digits = when(raw.rlike(rf"\A{_GROUPED_AMOUNT}\z"), translate(raw, ",. ", ""))
        return digits.otherwise(replace(raw, lit("k"), lit("e3"))).try_cast("double")

    scaled_low = concat(first, lit("e3")).try_cast("double")
    shares_k_suffix = second.endswith("k") & (scaled_low <= parse_amount(second))
    salary_range = struct(
        when(shares_k_suffix, scaled_low).otherwise(parse_amount(first)).alias("low"),
        coalesce(parse_amount(second), parse_amount(first)).alias("high"),
        regexp_substr(text, lit(_CURRENCY)).alias("currency"),
    )
    return when(normalized.rlike(_SALARY_RANGE), salary_range)


def midpoint(low: Column, high: Column) -> Column:
    """Average the bounds, or return null if either is null. Allows zeros and inverted ranges."""
    return (low + high) / 2


def is_finite(amount: Column) -> Column:
    """Return whether an amount is finite. NaN fails too, as Spark orders it above infinity."""
    return F.abs(amount) < math.inf


def is_disclosed(amount: Column) -> Column:
    """Return whether an amount is positive and finite. Feeds send zero for "not disclosed"."""
    return (amount > 0) & (amount < math.inf)


def disclosed_salary() -> Column:
    """Return a posting's `average_salary` if disclosed, otherwise null."""
    salary = col("average_salary")
    return when(is_disclosed(salary), salary)


def is_plausible(amount: Column) -> Column:
    """Return whether an amount is a plausible annual salary, and so usable as training data."""
    return amount.between(MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY)
