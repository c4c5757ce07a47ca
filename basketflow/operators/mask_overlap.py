"""Find each product's top-k partners by bitmask overlap, using tiles to avoid materializing a row per pair."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from basketflow.session import get_shuffle_partitions

TILE_SEEKERS = 1024
TILE_PARTNERS = 65_536
PARTNERS_AT_ONCE = 256
BEST = "id bigint, partner_id bigint, partner_support bigint, shared bigint"


def to_bitmask_matrix(masks: pa.Array) -> np.ndarray:
    """Convert a column of equal-length bitmasks to a matrix with one row of uint64 words per mask."""
    return (
        masks.flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, len(masks[0]) if len(masks) else 1)
    )


def find_top_k_in_tile(
    seekers: pa.Table, partners: pa.Table, score: Callable, min_overlap: int, count: int
) -> pa.Table:
    """Return the top ``count`` partners for each query row in ``seekers``, by descending score and then ascending id.

    Partners are processed in batches, in descending popcount order. A query skips a batch if the upper bound on its
    score there is below its current top-k threshold.
    """
    query_masks = to_bitmask_matrix(seekers["mask"].combine_chunks())
    query_supports = seekers["support"].to_numpy()
    partner_masks = to_bitmask_matrix(partners["mask"].combine_chunks())
    partner_ids = partners["id"].to_numpy()
    partner_supports = partners["support"].to_numpy()
    query_popcounts, partner_popcounts = (
        np.bitwise_count(words).sum(1, dtype=np.int64)
        for words in (query_masks, partner_masks)
    )
    thresholds = np.zeros(len(query_masks))
    top_k = np.empty((3, 0), np.int64)
    for batch in np.array_split(
        np.lexsort((partner_supports, -partner_popcounts)),
        ceil(len(partner_masks) / PARTNERS_AT_ONCE),
    ):
        max_overlap = np.minimum(query_popcounts, partner_popcounts[batch].max())
        active_idx = np.flatnonzero(
            score(
                max_overlap,
                query_supports,
                np.maximum(max_overlap, partner_supports[batch].min()),
            )
            >= thresholds
        )
        batch_overlaps = np.zeros((len(active_idx), len(batch)), np.int32)
        for query_word, partner_word in zip(
            query_masks[active_idx].T, partner_masks[batch].T
        ):
            batch_overlaps += np.bitwise_count(query_word[:, None] & partner_word)
        meets_threshold = (
            score(
                batch_overlaps,
                query_supports[active_idx, None],
                partner_supports[batch],
            )
            >= thresholds[active_idx, None]
        )
        row_idx, col_idx = np.nonzero(meets_threshold & (batch_overlaps >= min_overlap))

        query_idx, partner_idx, overlaps = top_k = np.hstack(
            [
                top_k,
                [active_idx[row_idx], batch[col_idx], batch_overlaps[row_idx, col_idx]],
            ]
        )
        scores = score(
            overlaps, query_supports[query_idx], partner_supports[partner_idx]
        )
        order = np.lexsort((partner_ids[partner_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == count - 1]
        thresholds[query_idx[kth_idx]], top_k = (
            scores[kth_idx],
            top_k[:, order[ranks < count]],
        )
    query_idx, partner_idx, overlaps = top_k
    result_cols = [
        seekers["id"].take(query_idx),
        partner_ids[partner_idx],
        partner_supports[partner_idx],
        overlaps,
    ]
    return pa.table(result_cols, ["id", "partner_id", "partner_support", "shared"])


def find_top_k_by_bitmask(
    seekers: DataFrame,
    partners: DataFrame,
    score: Callable,
    min_overlap: int,
    count: int,
) -> DataFrame:
    """Return the top ``count`` partners per tile for each query row in ``seekers``.

    Both inputs are materialized tables of (id, support, mask). Every query-partner pair is assigned to exactly one
    tile, regardless of how many bits they share.
    """
    grid_rows = ceil(seekers.count() / TILE_SEEKERS) or 1
    grid_cols = ceil(partners.count() / TILE_PARTNERS) or 1
    num_partitions = min(
        grid_rows * grid_cols, get_shuffle_partitions(seekers.sparkSession)
    )
    id_hash = xxhash64("id")
    query_tiles = sequence(
        pmod(id_hash, grid_rows) * grid_cols,
        (pmod(id_hash, grid_rows) + 1) * grid_cols - 1,
    )
    partner_tiles = sequence(
        pmod(id_hash, grid_cols), lit(grid_rows * grid_cols - 1), lit(grid_cols)
    )
    left, right = (
        df.withColumn("tile", explode(tiles.cast("array<int>")))
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
        for df, tiles in ((seekers, query_tiles), (partners, partner_tiles))
    )

    def score_tile(query_rows: pa.Table, partner_rows: pa.Table) -> pa.Table:
        return (
            find_top_k_in_tile(query_rows, partner_rows, score, min_overlap, count)
            if len(query_rows) and len(partner_rows)
            else pa.table({})
        )

    return left.cogroup(right).applyInArrow(score_tile, BEST)
