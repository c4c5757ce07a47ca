"""Encode texts with a ``tokenizer.json``, caching token ids so each distinct word is tokenized only once."""

import json
import string

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketflow.llm.arrays import sizes_to_offsets, concat_ranges
from basketflow.llm.texts import NOT_ALPHANUMERIC, Texts

CACHE_SLOTS = 3 * 2**20
CACHED_IDS = 2**23
PIECES_PER_CALL = 500

LETTERS = list(string.ascii_letters.encode())
# UTF-8 final bytes that never end a whitespace character. The highest whitespace code point is U+3000.
VISIBLE_ENDINGS = sorted(
    set(range(0xC0))
    - {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def build_safe_split_table(tokenizer_config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs where a text can be split without changing its token ids.

    The byte-level pre-tokenizer splits at a space after a non-whitespace character, and wherever a letter is followed
    by punctuation or whitespace. For other tokenizers no split is assumed safe, so texts are encoded whole.
    """
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    model = tokenizer_config["model"]
    added_tokens = tokenizer_config["added_tokens"]
    can_split = np.zeros((256, 256), bool)
    if (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["rstrip"] or token["lstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        can_split[np.ix_(LETTERS, list(NOT_ALPHANUMERIC))] = True
        can_split[VISIBLE_ENDINGS, ord(" ")] = True
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into pieces, whose token ids are cached in an open-addressing hash table keyed by each piece's
    64-bit hash. The cache is cleared when it is half full.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._cuts = build_safe_split_table(json.loads(self.tokenizer.to_str()))
        self._forget(CACHE_SLOTS)

    def _forget(self, num_slots: int) -> None:
        self._hashes, self._entries = np.zeros(num_slots, np.uint64), np.zeros(
            (num_slots, 2), np.int32
        )
        self._ids, self._pieces, self._used = (
            np.empty(CACHED_IDS, np.min_scalar_type(self.largest_id)),
            0,
            0,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each hash, inserting new hashes with linear probing."""
        slots = ((hashes >> 32) * len(self._hashes) >> 32).astype(np.intp)
        pending_idx = np.flatnonzero(self._hashes.take(slots) != hashes)
        while len(pending_idx):
            insert_idx = pending_idx[self._hashes[slots[pending_idx]] == 0]
            self._hashes[slots[insert_idx]] = hashes[insert_idx]
            pending_idx = pending_idx[
                self._hashes[slots[pending_idx]] != hashes[pending_idx]
            ]
            slots[pending_idx] = (slots[pending_idx] + 1) % len(self._hashes)
        return slots

    def _encode_apart(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        pieces = [
            texts.content[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        encoding = self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )

    def _encode_chained(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Encode pieces as one concatenated text, then split the ids by byte length.

        Twice as fast as ``_encode_apart``, but only valid if every boundary between pieces is a safe split point.
        """
        joined_text = (
            np.frombuffer(texts.content, np.uint8)[concat_ranges(starts, ends - starts)]
            .tobytes()
            .decode()
        )
        ids = self.tokenizer.encode_batch_fast([joined_text], add_special_tokens=False)[
            0
        ].ids
        return ids, np.diff(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                sizes_to_offsets(ends - starts),
            )
        )

    def _learn(self, slots: np.ndarray, ids: list[int], sizes: np.ndarray) -> None:
        """Cache the token ids and record each piece's offset and length. An offset of 0 marks a slot with no entry."""
        offsets = self._used + 1 + sizes_to_offsets(sizes)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, 2 * offsets[-1])
        self._ids[offsets[0] : offsets[-1]], self._entries[slots] = (
            ids,
            np.column_stack([offsets[:-1], sizes]),
        )
        self._pieces, self._used = self._pieces + len(slots), offsets[-1]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        is_boundary = np.ones(len(texts.content) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            np.ndarray(len(is_boundary[1:-1]), ">u2", texts.content, strides=(1,))
        )
        is_boundary[texts.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        if (
            2 * (self._pieces + len(offsets)) > len(self._hashes)
            or self._used > CACHED_IDS
        ):
            self._forget(max(CACHE_SLOTS, 2 * len(offsets)))

        slots = self._slots(texts.hash_spans(offsets[:-1], np.diff(offsets)) | 1)
        cache_misses = np.flatnonzero(self._entries.take(slots, 0)[:, 0] == 0)
        unique_misses = cache_misses[
            np.unique(slots[cache_misses], return_index=True)[1]
        ]
        text_bytes = np.frombuffer(texts.content, np.uint8)
        can_concat = (text_bytes[offsets[unique_misses]] == ord(" ")) & self._cuts[
            text_bytes[offsets[unique_misses + 1] - 1], ord(" ")
        ]
        for piece_idx, encode_fn in (
            (unique_misses[can_concat], self._encode_chained),
            (unique_misses[~can_concat], self._encode_apart),
        ):
            for start in range(0, len(piece_idx), PIECES_PER_CALL):
                batch = piece_idx[start : start + PIECES_PER_CALL]
                self._learn(
                    slots[batch], *encode_fn(texts, offsets[batch], offsets[batch + 1])
                )
        starts, sizes = self._entries.take(slots, 0).T
        return self._ids.take(concat_ranges(starts, sizes)), np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(offsets, texts.offsets)]
        )
