"""Co-locate products that occur in the same group, without shuffling the product pairs.

Products are hash-partitioned into stripes, and each pair of stripes defines a block. A group sends its products in
those two stripes to the block only if they form at least one pair, and the pairs are generated there. Supports and
bitmasks are sent to each block only once.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from basketflow.operators.mask_overlap import to_bitmask_matrix
from basketflow.operators.parcels import (
    BlockPayloads,
    flatten_lists,
    pack_arrays,
    spans,
    unpack_arrays,
)

PAIRS_AT_ONCE = 1_000_000


class BlockGrid(NamedTuple):
    """Assignment of product stripes to blocks.

    Best sellers get an extra, dedicated stripe. Pairs of best sellers are salted by group across ``shares`` blocks.
    """

    stripes: int
    best_sellers: list[int]
    shares: int

    @property
    def blocks(self) -> list[tuple[int, int]]:
        """The stripe pair of each block. Only the first ``shares`` blocks hold partial counts."""
        cross_stripe_pairs = combinations(range(self.stripes + bool(self.shares)), 2)
        return [(self.stripes, self.stripes)] * self.shares + [
            *cross_stripe_pairs,
            *((stripe, stripe) for stripe in range(self.stripes)),
        ]

    def _dealt(self, ids: np.ndarray) -> list[np.ndarray]:
        """Partition ``ids`` by stripe and return each stripe's indices in ascending order."""
        stripes = np.where(
            np.isin(ids, self.best_sellers),
            self.stripes,
            pd.util.hash_array(ids) % self.stripes,
        )
        order = stripes.argsort(kind="stable")
        return np.split(order, stripes[order].searchsorted(range(1, self.stripes + 1)))

    def pack_products(self, products: pa.Table) -> BlockPayloads:
        """Pack (product_id, support, mask) rows by stripe and yield each payload for every block using that stripe."""
        ids = products["product_id"].to_numpy()
        supports = products["support"].to_numpy()
        masks = to_bitmask_matrix(products["mask"].combine_chunks()).view(np.int64)
        payloads = [
            pack_arrays(ids[idx], supports[idx], *masks[idx].T) if len(idx) else None
            for idx in self._dealt(ids)
        ]
        for block, stripes in enumerate(self.blocks):
            yield from (
                (block, payloads[stripe]) for stripe in set(stripes) if payloads[stripe]
            )

    def pack_groups(self, groups: pa.Table) -> BlockPayloads:
        """Pack each group's products for the blocks where it has pairs.

        Each input row holds a group's hash in ``lot`` and its sorted ``products``.
        """
        lengths, flat_products = flatten_lists(groups["products"])
        ids = flat_products.to_numpy()
        row_ids = np.repeat(np.arange(len(groups)), lengths)
        indices_by_stripe = self._dealt(ids)
        group_hashes = groups["lot"].to_numpy()

        def select_product_lists(idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(row_ids[idx], return_counts=True)[1], ids[idx]

        for block, (left_stripe, right_stripe) in enumerate(self.blocks):
            left = indices_by_stripe[left_stripe]
            right = indices_by_stripe[right_stripe]
            if block < self.shares:
                left = left[group_hashes[row_ids[left]] % self.shares == block]
            if left_stripe == right_stripe:
                left = left[np.bincount(row_ids[left])[row_ids[left]] > 1]
                right = right[:0]
            else:
                left, right = (
                    left[np.isin(row_ids[left], row_ids[right])],
                    right[np.isin(row_ids[right], row_ids[left])],
                )
            if len(left):
                yield block, pack_arrays(
                    *select_product_lists(left), *select_product_lists(right)
                )


def _encode_product_lists(
    ids: pd.Index, lengths: np.ndarray, flat_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode product lists as (lengths, indices into ``ids``), dropping products that are not in ``ids``."""
    codes = ids.get_indexer(flat_products).astype(np.int32)
    return (
        np.add.reduceat(codes >= 0, lengths.cumsum() - lengths, dtype=np.int32),
        codes[codes >= 0],
    )


def count_pairs(
    ids: np.ndarray, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct pairs in a block's groups in batches, as left and right indices into ``ids`` plus their counts."""
    index = pd.Index(ids)
    left_sizes, left, right_sizes, right = unpack_arrays(
        block,
        lambda *arrays: _encode_product_lists(index, *arrays[:2])
        + _encode_product_lists(index, *arrays[2:]),
    )
    if len(right_sizes):
        ends = np.repeat(right_sizes.cumsum(), left_sizes)
        lengths = np.repeat(right_sizes, left_sizes)
    else:
        # Within a single stripe, pair each product with those that follow it in the same list.
        right = left
        ends = np.repeat(left_sizes.cumsum(), left_sizes)
        lengths = ends - np.arange(1, len(left) + 1)
    num_batches = ceil(lengths.sum() / PAIRS_AT_ONCE) or 1
    batch_ids = left % num_batches
    for batch_id in range(num_batches):
        idx = np.flatnonzero(batch_ids == batch_id)
        pair_keys = (
            np.repeat(left[idx].astype(np.int64) * len(ids), lengths[idx])
            + right[spans(ends[idx], lengths[idx])]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        yield *np.divmod(pair_keys, len(ids)), counts
