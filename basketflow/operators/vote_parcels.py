"""Aggregate weighted neighbor votes into candidate scores for each block of customers.

A product's neighbor list is shuffled once per block, regardless of how many of the block's customers bought it.
"""

from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa

from basketflow.operators.parcels import (
    BlockPayloads,
    flatten_lists,
    pack_arrays,
    cumcount_sorted_keys,
    spans,
    unpack_arrays,
)

BALLOTS_AT_ONCE = 500_000
NEIGHBOR = ["neighbor_id", "common_buyers", "kind"]
CHOSEN = "customer_id bigint, rank int, product_id bigint, score bigint, because_product_id bigint"


def pack_votes(votes: pa.Table) -> BlockPayloads:
    """Serialize rows of (block, product_id, owners, neighbors) into one payload per block. Lists must not be null."""
    sort_order = votes["block"].to_numpy().argsort(kind="stable")
    blocks, block_starts = np.unique(
        votes["block"].to_numpy()[sort_order], return_index=True
    )
    for block, block_rows in zip(
        blocks.tolist(), map(votes.take, np.split(sort_order, block_starts[1:]))
    ):
        (buyer_counts, buyers), (neighbor_counts, neighbors) = flatten_lists(
            block_rows["owners"]
        ), flatten_lists(block_rows["neighbors"])
        fields = [
            neighbors.field(name)
            for name in NEIGHBOR
            if neighbors.type.get_field_index(name) >= 0
        ]
        yield block, pack_arrays(
            buyer_counts,
            neighbor_counts,
            *(
                array.to_numpy()
                for array in (block_rows["product_id"], buyers, *fields)
            ),
        )


def select_top_candidates_in_block(block: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` candidates for each customer, in the ``CHOSEN`` schema.

    The ``kind`` field of ``NEIGHBOR`` is optional. If present, only the top candidate of each kind is kept.
    """
    (
        buyer_counts,
        neighbor_counts,
        source_products,
        buyers,
        neighbors,
        weights,
        *kinds,
    ) = unpack_arrays(block)
    product_ids = pd.Index(np.union1d(source_products, pd.unique(neighbors)))
    source_products, neighbors = product_ids.get_indexer(
        source_products
    ), product_ids.get_indexer(neighbors)
    buyers, customer_ids = pd.factorize(buyers)
    purchase_to_source = np.repeat(np.arange(len(source_products)), buyer_counts)
    neighbor_ends = neighbor_counts.cumsum()

    def rank_batch(purchase_idx: np.ndarray) -> pa.Table:
        source_idx = purchase_to_source[purchase_idx]
        customer_offsets = buyers[purchase_idx] * len(product_ids)
        neighbor_idx = spans(neighbor_ends[source_idx], neighbor_counts[source_idx])
        pair_keys = (
            np.repeat(customer_offsets, neighbor_counts[source_idx])
            + neighbors[neighbor_idx]
        )
        sort_order = pair_keys.argsort()
        pair_keys = pair_keys[sort_order]
        neighbor_idx = neighbor_idx[sort_order]
        contributors = np.repeat(
            source_products[source_idx], neighbor_counts[source_idx]
        )[sort_order]
        group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
        vote_weights = weights[neighbor_idx]
        customer_codes, product_codes = np.divmod(
            pair_keys[group_starts], len(product_ids)
        )
        scores = np.add.reduceat(vote_weights, group_starts)
        # Encode weight and contributor in one integer, so the minimum is the highest weight, ties broken by lowest id.
        top_contributor_keys = np.minimum.reduceat(
            contributors - vote_weights * len(product_ids), group_starts
        )

        ranked_idx = np.flatnonzero(
            ~pd.Index(pair_keys[group_starts]).isin(
                customer_offsets + source_products[source_idx]
            )
        )
        ranked_idx = ranked_idx[
            np.lexsort((-scores[ranked_idx], customer_codes[ranked_idx]))
        ]
        if kinds:
            kind_codes, unique_kinds = pd.factorize(
                np.maximum.reduceat(kinds[0][neighbor_idx], group_starts)[ranked_idx]
            )
            ranked_idx = ranked_idx[
                ~pd.Index(
                    customer_codes[ranked_idx] * len(unique_kinds) + kind_codes
                ).duplicated()
            ]
        top_idx = ranked_idx[cumcount_sorted_keys(customer_codes[ranked_idx]) < count]
        return pa.table(
            {
                "customer_id": customer_ids[customer_codes[top_idx]],
                "rank": cumcount_sorted_keys(customer_codes[top_idx]).astype(np.int32)
                + 1,
                "product_id": product_ids.values[product_codes[top_idx]],
                "score": scores[top_idx],
                "because_product_id": product_ids.values[
                    top_contributor_keys[top_idx] % len(product_ids)
                ],
            }
        )

    num_batches = ceil(buyer_counts @ neighbor_counts / BALLOTS_AT_ONCE) or 1
    batch_ids = buyers % num_batches
    return pa.concat_tables(
        rank_batch(np.flatnonzero(batch_ids == batch_id))
        for batch_id in range(num_batches)
    )
