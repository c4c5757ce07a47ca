"""Pack integer arrays into compressed per-block payloads, so each value takes only a few bytes in a shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

CHUNK_BYTES = 32 * 2**20

BlockPayloads = Iterator[tuple[int, bytes]]


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into one compressed payload, storing values as offsets from their array's minimum.

    Values are split into byte planes, least significant first, so the unused high bytes compress to almost nothing.
    """
    minimums = [array.min() if len(array) else 0 for array in arrays]
    offsets = (
        np.subtract(array, minimum, dtype=np.int64)
        for array, minimum in zip(arrays, minimums)
    )
    encoded = np.concatenate(
        [[len(arrays), *map(len, arrays), *minimums], *offsets], dtype="<i8"
    )
    byte_planes = encoded.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decode_payload(payload: bytes) -> list[np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), np.uint8
    )
    encoded = byte_planes.reshape(8, -1).T.copy().view("<i8").ravel()
    lengths, minimums, offsets = np.split(encoded[1:], [encoded[0], 2 * encoded[0]])
    return list(map(np.add, np.split(offsets, lengths.cumsum()[:-1]), minimums))


def unpack_arrays(
    block: pa.Table, convert: Callable = lambda *arrays: arrays
) -> list[np.ndarray]:
    """Decode a block's payloads and concatenate their corresponding arrays.

    ``convert`` can shrink each payload's arrays before the next payload is decoded.
    """
    parts = list(
        zip(
            *(convert(*_decode_payload(payload.as_py())) for payload in block["parcel"])
        )
    )
    return [np.concatenate(parts.pop(0)) for _ in range(len(parts))]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def shuffle_payloads(
    rows: DataFrame,
    pack_chunk: Callable[[pa.Table], BlockPayloads],
    num_partitions: int,
) -> GroupedData:
    """Pack each chunk of rows into (block, payload) pairs, then repartition and group them by block."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            for block, payload in pack_chunk(chunk):
                yield pa.record_batch(
                    {
                        "block": pa.array([block], pa.int32()),
                        "parcel": pa.array([payload]),
                    }
                )

    return (
        rows.mapInArrow(pack_partition, "block int, parcel binary")
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )


def flatten_lists(list_column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the list lengths and flattened values of a list column."""
    list_array = list_column.combine_chunks()
    return list_array.value_lengths().to_numpy(), list_array.flatten()


def spans(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[end - length, end)`` for each pair of ``ends`` and ``lengths``."""
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def cumcount_sorted_keys(keys: np.ndarray) -> np.ndarray:
    """Return each key's 0-based position within its run of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - keys.searchsorted(keys)
