"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the run lengths for a mask from ``mark_run_starts``."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def chunk_by_group(groups: np.ndarray, weights: np.ndarray, limit: int) -> list[slice]:
    """Chunk rows sorted by group without splitting any group.

    The total weight of each chunk, excluding its last group, is below ``limit``.
    """
    group_starts = np.flatnonzero(mark_run_starts(groups))
    chunk_starts = group_starts[
        mark_run_starts(sizes_to_offsets(weights)[group_starts] // limit)
    ]
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(groups)])]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for every occurrence of a duplicated value."""
    order = np.argsort(values)
    duplicate_idx = np.flatnonzero(~mark_run_starts(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx - 1]] = True
    return mask


def crosstab(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a frequency table of (row, column) pairs."""
    return np.bincount(
        rows * shape[1] + columns.astype(np.int64), minlength=shape[0] * shape[1]
    ).reshape(shape)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list column. Null lists are treated as empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


class HashIndex:
    """Static index of uniformly distributed hashes. A bitmap filters out nearly all misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(26, max(16, len(hashes).bit_length() + 6))
        self._shift = hashes.dtype.itemsize * 8 - prefix_bits
        self._present = np.zeros(2**prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def _search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidate_idx = np.flatnonzero(
            self._present.take((hashes >> self._shift).astype(np.intp))
        )
        starts = np.searchsorted(self._sorted, hashes[candidate_idx])
        return (
            candidate_idx,
            starts,
            np.searchsorted(self._sorted, hashes[candidate_idx], "right") - starts,
        )

    def count(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` that have a match, and the match count for each."""
        candidate_idx, _, match_counts = self._search(hashes)
        return candidate_idx[match_counts > 0], match_counts[match_counts > 0]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in ``hashes`` (ascending) and its position in the indexed array."""
        candidate_idx, starts, match_counts = self._search(hashes)
        return (
            np.repeat(candidate_idx, match_counts),
            self._order[concat_ranges(starts, match_counts)],
        )
