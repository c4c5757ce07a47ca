"""Load tokenizer vocabularies, broadcast them to executors and save them alongside the encoded data."""

import base64
import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

from pyspark import Broadcast
from pyspark.sql import SparkSession

from basketflow.sources.filesystem import read_text, write_text

END_TOKEN = "<|endoftext|>"
MAX_FILE_CHARACTERS = 64 * 2**20

# Pre-tokenization regex that byte-level BPE applies before merging. Rank files do not include it.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer(Protocol):
    """Interface for converting between text and token ids."""

    end_id: int
    size: int

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` without truncating or adding special tokens. Each end token in the text maps to one id."""

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids``, skipping special tokens. An incomplete UTF-8 sequence becomes U+FFFD."""


class RankFileTokenizer:
    """Tokenizer backed by a ``.tiktoken`` rank file. The end token gets the id after the highest rank."""

    def __init__(self, content: str, end_token: str):
        import tiktoken

        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, content.splitlines())
        }
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        special_tokens = {end_token: self.end_id}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(
            [token_id for token_id in ids if token_id != self.end_id]
        )


class JsonFileTokenizer:
    """Tokenizer backed by a ``tokenizer.json`` file, the format most published models ship with."""

    def __init__(self, content: str, end_token: str):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id, self.size = (
            self._tokenizer.token_to_id(end_token),
            self._tokenizer.get_vocab_size(),
        )
        if self.end_id is None:
            raise ValueError(f"The vocabulary has no end token {end_token!r}.")

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=True)


def _load_tokenizer(file_name: str, content: str, end_token: str) -> Tokenizer:
    return (JsonFileTokenizer if file_name.endswith(".json") else RankFileTokenizer)(
        content, end_token
    )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast vocabulary available to every task. The end token id is also used for padding."""

    file_name: str
    content: Broadcast
    end_token: str
    end_id: int

    @property
    def digest(self) -> str:
        """SHA-256 of the end token and file content, which identifies the vocabulary regardless of file name."""
        return hashlib.sha256(
            (self.end_token + self.content.value).encode()
        ).hexdigest()

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer. Call this once per task, not once per row."""
        return _load_tokenizer(self.file_name, self.content.value, self.end_token)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a copy of the vocabulary file to ``folder``."""
        write_text(spark, f"{folder}/{self.file_name}", self.content.value)


def get_installed_vocabulary_uri(file_name: str) -> str:
    """Return the URI of a vocabulary file in the folder set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder of {file_name}."
        )
    return Path(os.environ["TOKENIZER_DIR"], file_name).absolute().as_uri()


@dataclass(frozen=True)
class VocabularyFile:
    """The path and end token of a rank file or ``tokenizer.json``. Defaults to byte_bpe_50k in TOKENIZER_DIR."""

    path: str | None = None
    end_token: str = END_TOKEN

    def load(self, spark: SparkSession) -> Vocabulary:
        """Read the file and broadcast it to the executors."""
        path = self.path or get_installed_vocabulary_uri("byte_bpe_50k.tiktoken")
        file_name = path.rpartition("/")[2]
        content = read_text(spark, path)
        if len(content) > MAX_FILE_CHARACTERS:
            raise ValueError(f"{path} is too large to be a vocabulary.")
        end_id = _load_tokenizer(file_name, content, self.end_token).end_id
        return Vocabulary(
            file_name, spark.sparkContext.broadcast(content), self.end_token, end_id
        )
