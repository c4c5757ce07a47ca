"""Vectorized text processing: flat byte buffers, word splitting, shingling and batched Arrow UDFs."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from basketflow.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    mark_run_starts,
)

SLICE_BYTES = 2**19
SLICE_ROWS = 1024

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Characters are classified by their UTF-8 leading byte. Unlisted byte values are continuation bytes.
CHARACTER_CLASSES = {
    "white space": WHITE_SPACE,
    "lower case": string.ascii_lowercase.encode(),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "emphasis": b"!?",
    "quote or bracket": b"\"'`()[]{}",
    "symbol": b"#*$%&|<>",
    "connector": b"+-/=@\\^_~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "accented Latin": bytes(range(0xC0, 0xCC)),
    "other alphabets": bytes(range(0xCC, 0xE2)),
    "typographic sign": bytes([0xE2]),
    "East Asian": bytes(range(0xE3, 0xF0)),
    "emoji and rare": bytes(range(0xF0, 0x100)),
}
CONTINUATION = len(CHARACTER_CLASSES)
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(CHARACTER_CLASSES.values())
            if code in members
        ),
        CONTINUATION,
    )
    for code in range(256)
)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous UTF-8 buffer; text ``i`` is ``content[offsets[i]:offsets[i + 1]]``."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
        return cls(content[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.content[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow string array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.content)
        )

    def codes(self, translation: bytes | None = None) -> np.ndarray:
        """Return the content as a uint8 array, optionally mapped through a 256-byte translation table."""
        return np.frombuffer(self.content.translate(translation), np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.content.lower(), self.offsets)

    def split(self, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text into words, defined as maximal runs of bytes not in ``separators``."""
        in_word = self.codes(bytes(code not in separators for code in range(256))).view(
            bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Words(
            self,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def eights(self) -> np.ndarray:
        """Return the 8-byte window at each position as a little-endian uint64."""
        return np.ndarray(
            len(self.content), "<u8", self.content + bytes(8), strides=(1,)
        )

    def hash_spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
        windows = self.eights()
        hashes = mix64(
            windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_spans] - 1) // 8
        spans = np.repeat(long_spans, extra_chunks)
        offsets = concat_ranges(1, extra_chunks) * 8
        chunks = (
            windows[starts[spans] + offsets]
            & LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.astype(np.uint64)),
            sizes_to_offsets(extra_chunks)[:-1],
        )
        return hashes * ODD_MULTIPLIER


@dataclass(frozen=True)
class HashLists:
    """One list of 64-bit hashes per text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def distinct(self) -> "HashLists":
        """Return each list deduplicated and sorted in ascending order."""
        hashes = self.hashes.copy()
        text_indices = sizes_to_parent_indices(self.sizes)
        for start, end in pairwise(sizes_to_offsets(self.sizes).tolist()):
            hashes[start:end].sort()
        is_first = mark_run_starts(hashes, text_indices)
        return HashLists(
            hashes[is_first],
            np.bincount(text_indices[is_first], minlength=len(self.sizes)),
        )


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts; text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hash_spans(self.starts, self.ends - self.starts)

    def shingles(self, width: int) -> HashLists:
        """Hash each text's ``width``-word shingles in order. A shorter text has one, or none if it has no words."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < width))
        window_hashes = np.zeros(len(self.hashes), np.uint64)
        short_hashes = np.zeros(len(short_texts), np.uint64)
        for step in range(width):
            window_hashes ^= window_hashes >> 29
            window_hashes *= ODD_MULTIPLIER
            window_hashes += padded[step : step + len(window_hashes)]
            short_hashes = np.where(
                step < self.counts[short_texts],
                window_hashes[self.offsets[short_texts]],
                short_hashes,
            )
        window_hashes[self.offsets[short_texts]] = short_hashes
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        return HashLists(
            mix64(window_hashes[concat_ranges(self.offsets[:-1], sizes)]), sizes
        )


def iter_text_slices(column: pa.Array) -> Iterator[Texts]:
    """Split a column into slices of whole texts, small enough for their working arrays to fit in the CPU cache."""
    # Workers are reused across tasks, and Arrow's pool retains memory freed by earlier batches, which NumPy cannot use.
    pa.default_memory_pool().release_unused()
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (
        sizes_to_offsets(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS))[:-1]
        // SLICE_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(slice_ids)), len(column)]
    ):
        yield Texts.of(column.slice(start, end - start))


def make_text_udf(
    func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF for a text column from ``func``, which maps a ``Texts`` batch to one value per text."""

    def process_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in iter_text_slices(column)])

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF a second time for a filter.
    return arrow_udf(process_texts, return_type).asNondeterministic()
