"""Read and write tokenized training data as Arrow stream files of fixed-length sequences.

Documents are tokenized in ascending ``doc_id`` order, terminated with an EOS token and packed contiguously; only the
last sequence of a file is padded. Each row of a file is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists, so a batch is a plain matrix and needs no decoding;
- ``doc_ids`` and ``doc_ends`` list the documents that end in the sequence and their exclusive end offsets within it.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from basketflow.llm.arrays import (
    flatten_lists,
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from basketflow.llm.encoding import Encoder
from basketflow.llm.shards import (
    StagingArea,
    commit_files,
    partition_into_shards,
    repartition_manifest,
    open_file,
    read_manifest,
    compute_shard_bounds,
)
from basketflow.llm.texts import iter_text_slices
from basketflow.llm.workers import per_worker
from basketflow.sources.filesystem import to_absolute_uri, read_text
from basketflow.sources.scratch import materialize
from basketflow.sources.vocabulary import MAX_FILE_CHARACTERS

MANIFEST_SCHEMA = "file_name string, file_bytes bigint, shard bigint, documents bigint, tokens bigint, sequences bigint"


@dataclass(frozen=True)
class TokenLayout:
    """Token file layout. ``end_id`` is the EOS and padding token; each file covers about ``shard_bytes`` of text."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    end_id: int = 0
    shard_bytes: int | None = None


class SequenceWriter:
    """Packs documents into the sequences of one file. All batches but the last have the same number of rows."""

    def __init__(self, file: pa.NativeFile, layout: TokenLayout, max_token_id: int):
        self._layout = layout
        self._ids = np.empty(0, np.uint16 if max_token_id < 2**16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self._stream = pa.ipc.new_stream(file, self._take(0).schema)

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        """Remove the first ``num_tokens`` tokens from the buffer and return them as a record batch."""
        seq_len = self._layout.sequence_length
        num_docs = np.searchsorted(self._ends, num_tokens, "right")
        ids = np.pad(
            self._ids[:num_tokens],
            (0, -num_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        eos_rows, eos_positions = np.divmod(self._ends[:num_docs] - 1, seq_len)
        docs_per_row = np.bincount(eos_rows, minlength=len(ids) // seq_len)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, seq_len
            ),
            "doc_ids": list_array(self._doc_ids[:num_docs], docs_per_row),
            "doc_ends": list_array((eos_positions + 1).astype(np.int32), docs_per_row),
        }
        self._ids, self._doc_ids, self._ends = (
            self._ids[num_tokens:],
            self._doc_ids[num_docs:],
            self._ends[num_docs:] - num_tokens,
        )
        return pa.record_batch(columns)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents given their flattened token ``ids`` and per-document ``sizes``, both excluding EOS."""
        ids_with_eos = np.insert(
            ids.astype(self._ids.dtype), np.cumsum(sizes), self._layout.end_id
        )
        self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(sizes + 1)])
        self._ids, self._doc_ids = np.concatenate(
            [self._ids, ids_with_eos]
        ), pa.concat_arrays([self._doc_ids, doc_ids])
        tokens_per_batch = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._ids) >= tokens_per_batch:
            self._stream.write_batch(self._take(tokens_per_batch))

    def close(self) -> None:
        """Flush any buffered tokens and close the stream."""
        if len(self._ids):
            self._stream.write_batch(self._take(len(self._ids)))
        self._stream.close()


def _write_shard(
    load: Callable[[], Encoder],
    layout: TokenLayout,
    staging: StagingArea,
    shard: int,
    batches: Iterator[pa.RecordBatch],
) -> list[dict]:
    encoder, num_docs, num_tokens = load(), 0, 0
    temporary_name, file = staging.create()
    with file:
        writer = SequenceWriter(file, layout, max(encoder.largest_id, layout.end_id))
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"]):
                ids, sizes = encoder.encode(texts)
                writer.add(doc_ids[: len(texts)], ids, sizes)
                doc_ids = doc_ids[len(texts) :]
                num_docs, num_tokens = num_docs + len(texts), num_tokens + len(
                    ids
                ) + len(texts)
        writer.close()
        file_bytes = file.tell()
    return [
        {
            "temporary_name": temporary_name,
            "file_name": f"tokens-{shard:06d}.arrows",
            "file_bytes": file_bytes,
            "shard": shard,
            "documents": num_docs,
            "tokens": num_tokens,
            "sequences": -(-num_tokens // layout.sequence_length),
        }
    ]


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize documents with a ``tokenizer.json`` into a new directory and return the manifest, one row per file.

    Texts are never truncated, and a null or empty text produces only an EOS token. Every row is written, including
    duplicates; rows with the same ``doc_id`` are ordered by text, and null ids sort first. Empty input produces an empty
    manifest. Text is shuffled once, and token ids are never shuffled.
    """
    spark = docs_df.sparkSession
    tokenizer_json = read_text(docs_df.sparkSession, tokenizer_file)
    if len(tokenizer_json) > MAX_FILE_CHARACTERS:
        raise ValueError(f"{tokenizer_file} is too large to be a vocabulary.")
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
    sizes_df = texts_df.select(
        col("doc_id").alias("key"),
        (coalesce(octet_length("text"), lit(0)) + 8).alias("bytes"),
    )
    shards = partition_into_shards(
        texts_df,
        compute_shard_bounds(materialize(sizes_df, "text-sizes"), layout.shard_bytes),
        "doc_id",
        "text",
    )
    with per_worker(spark, lambda text: Encoder(text), tokenizer_json) as load_encoder:
        return commit_files(
            shards, path, partial(_write_shard, load_encoder, layout), MANIFEST_SCHEMA
        )


def _iter_document_batches(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    """Unpack a file's sequences into documents, carrying any incomplete document over to the next batch."""
    carryover = np.empty(0, "<u4")
    for batch in pa.ipc.open_stream(file):
        ends_in_row, docs_per_row = flatten_lists(batch["doc_ends"])
        ends = (
            len(carryover)
            + sizes_to_parent_indices(docs_per_row) * batch["input_ids"].type.list_size
            + ends_in_row
        )
        ids = np.concatenate([carryover, batch["input_ids"].flatten().to_numpy()])
        bounds = np.append(0, ends)
        buffers = [
            None,
            pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
            }
        )
        start = start + bounds[-1]
        carryover = ids[bounds[-1] :]


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read committed token files into a DataFrame with one row per document.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its ``n_tokens`` token ids,
    including EOS, as little-endian unsigned 32-bit integers.
    """
    base_uri = to_absolute_uri(spark, path)
    manifest_df = read_manifest(spark, path, MANIFEST_SCHEMA)
    files_df = manifest_df.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(base_uri, entry["file_name"]) as file:
                yield from _iter_document_batches(file, entry["start"])

    return repartition_manifest(files_df).mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenSequences:
    """Random access to the training sequences in a local, memory-mapped file. Only batch headers are read up front."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._firsts = sizes_to_offsets(
            np.array([len(batch) for batch in self._batches], np.int64)
        ).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the memory-mapped file."""
        row = range(len(self))[index]
        batch_index = bisect_right(self._firsts, row) - 1
        batch = self._batches[batch_index]
        row_in_batch = row - self._firsts[batch_index]
        return (
            batch["input_ids"][row_in_batch].values.to_numpy(),
            batch["attention_mask"][row_in_batch].values,
        )
