"""Tests that parcel serialization is lossless and partitioning does not affect results. Purchases are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from basketflow.operators import pair_parcels, vote_parcels
from basketflow.operators.parcels import pack_arrays, unpack_arrays


def group_parcels_by_block(parcels):
    parcels_by_block = defaultdict(list)
    for block_id, parcel in parcels:
        parcels_by_block[block_id].append(parcel)
    return [
        pa.table({"parcel": block_parcels})
        for block_parcels in parcels_by_block.values()
    ]


def test_pack_arrays_round_trips_int64_extremes_and_empty_arrays():
    inputs = [[-(2**63), 2**63 - 1, 0], [], [7]]
    parcel = pack_arrays(*(np.array(values, np.int64) for values in inputs))
    assert [
        arr.tolist() for arr in unpack_arrays(pa.table({"parcel": [parcel] * 2}))
    ] == [row * 2 for row in inputs]


@pytest.mark.parametrize(
    "layout", [(1, [], 0), (5, [], 0), (90, [3], 2), (4, [-1, 2, 3, 8], 3)]
)
def test_each_pair_is_counted_once_for_any_grid_layout(monkeypatch, layout):
    monkeypatch.setattr(pair_parcels, "PAIRS_AT_ONCE", 20)
    rng = random.Random(2)
    grid = pair_parcels.BlockGrid(*layout)
    product_ids = np.arange(15, -21, -1)
    groups = [sorted(rng.sample(range(-20, 20), rng.randint(1, 25))) for _ in range(60)]
    table = pa.table({"lot": range(-30, 30), "products": groups})
    pair_counts = Counter()
    for block in group_parcels_by_block(
        [*grid.pack_groups(table[:25]), *grid.pack_groups(table[25:])]
    ):
        for left_idx, right_idx, counts in pair_parcels.count_pairs(product_ids, block):
            pairs = [
                tuple(sorted(pair))
                for pair in zip(product_ids[left_idx], product_ids[right_idx])
            ]
            assert all(
                set(pair) <= set(grid.best_sellers)
                for pair in pairs
                if pair in pair_counts
            )
            pair_counts.update(dict(zip(pairs, counts)))
    assert pair_counts == Counter(
        pair for group in groups for pair in combinations(group, 2) if pair[1] <= 15
    )


@pytest.mark.parametrize("ballots_at_once", [1, 1000])
def test_top_candidates_exclude_purchased_products_and_break_ties_by_id(
    monkeypatch, ballots_at_once
):
    monkeypatch.setattr(vote_parcels, "BALLOTS_AT_ONCE", ballots_at_once)

    def make_vote(product_id, buyer_ids, *edges):
        neighbors = [
            dict(zip(["neighbor_id", "common_buyers", "kind"], edge)) for edge in edges
        ]
        return {
            "block": 0,
            "product_id": product_id,
            "owners": buyer_ids,
            "neighbors": neighbors,
        }

    votes = [
        make_vote(2, [10, 11], (7, 3, 0), (-5, 6, 1), (3, 9, 2), (8, 6, 1)),
        make_vote(1, [10], (7, 3, 0), (9, 4, 2)),
        make_vote(3, [10, 12]),
    ]
    [block] = group_parcels_by_block(
        vote_parcels.pack_votes(pa.Table.from_pylist(votes))
    )
    assert sorted(
        tuple(row.values())
        for row in vote_parcels.select_top_candidates_in_block(block, 5).to_pylist()
    ) == [
        (10, 1, -5, 6, 2),
        (10, 2, 7, 6, 1),
        (10, 3, 9, 4, 1),
        (11, 1, 3, 9, 2),
        (11, 2, -5, 6, 2),
        (11, 3, 7, 3, 2),
    ]
