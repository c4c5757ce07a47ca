"""Verify the Jaccard similarity of candidate sets in bounded-size tiles, without materializing a row per pair."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from basketflow.llm.arrays import (
    flatten_lists,
    sizes_to_offsets,
    sizes_to_parent_indices,
)

LINKS_PER_BATCH = 10_000


def _build_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per element that occurs in at least two sets."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    occurrence_mask = is_shared[element_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[element_ids[occurrence_mask]]
    bitsets = np.zeros((len(sets), -(-is_shared.sum() // 64)), np.uint64)
    word_indices = (
        sizes_to_parent_indices([len(members) for members in sets])[occurrence_mask]
        * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


def find_tile_links(
    sets: list[np.ndarray], num_probes: int, threshold: Fraction, every_link: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set's index with the indices of later sets that meet the Jaccard ``threshold``.

    The first ``num_probes`` sets are compared with the remaining sets, or with each other if there are none. Unless
    ``every_link`` is true, sets already in the same connected component are skipped, giving fewer links than sets.
    """
    bitsets = _build_bitsets(sets)
    sizes = np.array([len(members) for members in sets])
    components = np.arange(len(sets))
    for probe in range(num_probes):
        first_candidate = num_probes if num_probes < len(sets) else probe + 1
        candidates = first_candidate + np.flatnonzero(
            components[first_candidate:] != components[probe]
        )
        intersection_sizes = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
            1, dtype=np.int64
        )
        union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
        matches = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        if len(matches) and not every_link:
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            matches, components[np.isin(components, matched_components)] = (
                matches[first_indices],
                components[probe],
            )
        yield probe, matches


def _iter_tile_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        elements, sizes = flatten_lists(batch["shingles"])
        tile_keys = zip(
            *(batch[name].to_pylist() for name in ("leader", "row", "column"))
        )
        sets = np.split(elements, sizes_to_offsets(sizes)[1:-1])
        yield from zip(
            tile_keys, batch["doc_id"].to_pylist(), batch["probes"].to_pylist(), sets
        )


def verify_tiles(
    threshold: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield links between the similar documents in each tile.

    The input must be sorted by tile (leader, row, column), with rows flagged as ``probes`` first within each tile.
    """

    def to_record_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        endpoints = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.record_batch(
            {"larger": endpoints.max(1), "smaller": endpoints.min(1)}
        )

    links = []
    for _, members in groupby(_iter_tile_members(batches), key=itemgetter(0)):
        _, doc_ids, probe_flags, sets = zip(*members)
        for probe, matches in find_tile_links(
            list(sets), sum(probe_flags), threshold, every_link
        ):
            links += [(doc_ids[probe], doc_ids[match]) for match in matches]
        if len(links) >= LINKS_PER_BATCH:
            yield to_record_batch(links)
            links = []
    yield to_record_batch(links)
