"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_CHUNK_BYTES = 2**14


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` in the WARC digest header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_hex(digest: str) -> str:
    """Convert a ``sha1:<base32>`` digest to lowercase hexadecimal."""
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + BLANK_LINE
    )


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its parsed header fields and its body."""
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its content length and block digest. The output is deterministic."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        format_header(VERSION, all_fields) + block + BLANK_LINE, level, GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield the offset, header fields and block of each record. Truncated or corrupt records raise an error."""
    offset, buffer = 0, file.read(READ_CHUNK_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        consumed_bytes = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"The record at offset {offset} is cut short.")
            chunks.append(decompressor.decompress(buffer))
            consumed_bytes += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(READ_CHUNK_BYTES)
        fields, body = split_header(b"".join(chunks))
        block = body[: int(fields["Content-Length"])]
        if labelled_digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(
                f"The record at offset {offset} does not match its digest."
            )
        yield offset, fields, block
        offset += consumed_bytes
