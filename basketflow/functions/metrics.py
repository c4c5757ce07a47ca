"""Column expressions for sums, ratios and ranking metrics."""

from itertools import accumulate
from math import log2

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, least, lit, try_divide

MONEY_TOTAL_TYPE = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 if the group has no non-null values."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def discounted_gain(rank: Column) -> Column:
    """Return the discounted cumulative gain (DCG) contribution of a hit at ``rank`` (Järvelin and Kekäläinen, 2002)."""
    return 1 / F.log2(rank + 1)


def ideal_dcg(num_relevant: Column, k: int) -> Column:
    """Return the ideal DCG at cutoff ``k``. Requires at least one relevant item."""
    cumulative_gains = list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1)))
    return element_at(lit(cumulative_gains), least(num_relevant, lit(k)).cast("int"))
