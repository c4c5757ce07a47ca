"""Random train/validation split with exact sizes, independent of row order and partitioning."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright, when, xxhash64

RADIX_BITS = 8


def _find_quantile_threshold(hashes: DataFrame, fraction: Fraction) -> int | None:
    """Return the inclusive 64-bit upper bound on the lowest ``fraction`` of the hashes, or None if it selects no rows.

    The row count is exact, rounded up. Uses radix selection: each pass counts the hashes by their next byte and narrows
    to the bucket containing the threshold. A billion rows take about four passes, with no distributed sort and at most
    256 counts collected per pass.
    """
    remaining = None
    for shift in range(64 - RADIX_BITS, -1, -RADIX_BITS):
        bucket = shiftright("draw", shift)
        counts = sorted(hashes.groupBy(bucket).count().collect())
        if remaining is None:
            remaining = ceil(fraction * sum(count for _, count in counts))
        if remaining == 0:
            return None
        for prefix, count in counts:
            if count >= remaining:
                break
            remaining -= count
        if count == remaining:
            break
        hashes = hashes.filter(bucket == prefix)
    return ((prefix + 1) << shift) - 1


def holdout_split(
    rows: DataFrame, key: str, validation_share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column: validation for ``validation_share`` of the rows, rounded up, and train for the rest.

    Each row's unique ``key`` is hashed with the seed, and the rows with the lowest hashes are held out. Distinct
    64-bit keys never collide. The rows themselves are not shuffled.
    """
    if not 0 <= validation_share <= 1:
        raise ValueError(
            f"validation_share must lie between 0 and 1, not {validation_share}."
        )
    key_hash = xxhash64(lit(seed), key)
    hashes = rows.select(key_hash.alias("draw")).persist()
    try:
        threshold = _find_quantile_threshold(hashes, Fraction(str(validation_share)))
    finally:
        hashes.unpersist()
    return rows.withColumn(
        "split", when(key_hash <= lit(threshold), "validation").otherwise("train")
    )
