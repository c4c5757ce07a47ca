"""Write web pages to sharded WARC files and read them back.

The same pages and settings produce byte-identical files, regardless of input order or partitioning: shards are ranges
of ``page_id``, files roll over by compressed size, and ids, dates and digests are deterministic.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.llm.identity import deduplicate_by_id
from basketflow.llm.shards import (
    StagingArea,
    commit_files,
    partition_into_shards,
    repartition_manifest,
    open_file,
    read_manifest,
    compute_shard_bounds,
)
from basketflow.llm.warc_format import (
    compress_record,
    digest_hex,
    format_header,
    labelled_digest,
    read_records,
    split_header,
)
from basketflow.llm.workers import BATCH_BYTES
from basketflow.operators.skew import join_dimension
from basketflow.sources.filesystem import to_absolute_uri
from basketflow.sources.scratch import materialize

HEADER_BYTES = 500
FILE_INFO = b"software: basketflow\r\nformat: WARC File Format 1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = (
    "file_name string, file_bytes bigint, sha256 string, shard bigint, records bigint, "
    "first_page_id bigint, last_page_id bigint"
)
RECORDS_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, file_name string, file_offset bigint, payload binary"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and deduplication settings for a WARC archive.

    Each shard covers about ``shard_bytes`` of input. A file rolls over before it would exceed ``file_bytes`` of
    compressed records, but always holds at least one page. Identical payloads of ``revisit_bytes`` or more are
    deduplicated. ``date`` is the capture time written to every record.
    """

    shard_bytes: int | None = None
    file_bytes: int = 128 * 2**20
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    prefix: str = "pages"
    compression_level: int = 6


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"


def _build_page_record(
    page: dict, revisit_ref: dict | None, layout: ArchiveLayout
) -> bytes:
    """Build a page's response record, or a revisit record if ``revisit_ref`` points to a page with the same payload."""
    payload = page["payload"]
    digest = labelled_digest(payload)
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if revisit_ref else "response",
        "WARC-Record-ID": _record_id(f"{page['page_id']} {layout.date} {digest}"),
        "WARC-Date": layout.date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit_ref:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                f"{revisit_ref['refers_to']} {layout.date} {digest}"
            ),
            "WARC-Refers-To-Target-URI": _target_uri(
                revisit_ref["refers_to"], revisit_ref["url"]
            ),
            "WARC-Refers-To-Date": layout.date,
            "Refers-To-Page-ID": revisit_ref["refers_to"],
        }
    return compress_record(
        fields,
        http_header if revisit_ref else http_header + payload,
        layout.compression_level,
    )


def _build_warcinfo_record(file_name: str, layout: ArchiveLayout) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {layout.date}"),
        "WARC-Date": layout.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(fields, FILE_INFO, layout.compression_level)


def _iter_shard_records(
    batches: Iterator[pa.RecordBatch], layout: ArchiveLayout
) -> Iterator[tuple[int, bytes]]:
    """Yield each page's id and record. A row with ``refers_to`` set only holds revisit metadata for the next row."""
    revisit_ref = None
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["refers_to"] is None:
            yield row["page_id"], _build_page_record(row, revisit_ref, layout)
        revisit_ref = None if row["refers_to"] is None else row


def _write_shard(
    layout: ArchiveLayout,
    staging: StagingArea,
    shard: int,
    batches: Iterator[pa.RecordBatch],
) -> list[dict]:
    records = _iter_shard_records(batches, layout)
    manifest_rows = []
    page_id, record = next(records)
    while record:
        file_name = f"{layout.prefix}-{shard:05d}-{len(manifest_rows):05d}.warc.gz"
        temporary_name, file = staging.create()
        warcinfo = _build_warcinfo_record(file_name, layout)
        first_id = page_id
        page_count = 0
        with file:
            size, checksum = file.write(warcinfo), hashlib.sha256(warcinfo)
            while record and (
                not page_count or size + len(record) <= layout.file_bytes
            ):
                size, page_count, last_id = (
                    size + file.write(record),
                    page_count + 1,
                    page_id,
                )
                checksum.update(record)
                page_id, record = next(records, (None, None))
        manifest_rows.append(
            {
                "temporary_name": temporary_name,
                "file_name": file_name,
                "file_bytes": size,
                "sha256": checksum.hexdigest(),
                "shard": shard,
                "records": page_count,
                "first_page_id": first_id,
                "last_page_id": last_id,
            }
        )
    return manifest_rows


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the id and URL of its canonical page: the largest id with the same payload."""
    candidates = digests.where(col("bytes") >= min_bytes)
    canonical_aggs = F.max("page_id").alias("refers_to"), max_by(
        "url", "page_id"
    ).alias("url")
    duplicate_groups = (
        candidates.groupBy("digest")
        .agg(*canonical_aggs, count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    members = join_dimension(
        candidates.select("page_id", "digest"),
        materialize(duplicate_groups, "shared-payloads"),
        "digest",
        "inner",
    )
    return members.where(col("page_id") != col("refers_to")).select(
        "page_id", "url", "refers_to"
    )


def write_warc(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Archive (page_id, url, html) rows in a new directory and return the manifest, with one row per file.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among duplicate payloads, the page with the
    largest id gets the response record and the others get revisit records. URL characters not allowed in a header are
    percent-encoded, and a missing URL becomes ``urn:page:<id>``. Rows with a null id are dropped, and duplicate ids
    keep the greatest ``html``. Empty input produces an empty manifest. The HTML is shuffled once.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    unique_pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select("page_id", "url", payload)
    metadata_columns = length("payload").alias("bytes"), unhex(
        sha2("payload", 256)
    ).alias("digest")
    digests = materialize(
        unique_pages.select("page_id", "url", *metadata_columns), "payload-digests"
    )
    sizes = digests.select(
        col("page_id").alias("key"), (col("bytes") + HEADER_BYTES).alias("bytes")
    )

    pages_and_refs = unique_pages.unionByName(
        _find_revisits(digests, layout.revisit_bytes), allowMissingColumns=True
    )
    shards = partition_into_shards(
        pages_and_refs,
        compute_shard_bounds(sizes, layout.shard_bytes),
        "page_id",
        asc_nulls_last("refers_to"),
    )
    return commit_files(shards, path, partial(_write_shard, layout), MANIFEST_SCHEMA)


def _read_page_rows(directory: str, file_name: str) -> Iterator[dict]:
    with open_file(directory, file_name) as file:
        for offset, fields, block in read_records(file):
            if fields["WARC-Type"] == "warcinfo":
                continue
            http_fields, payload = split_header(block)
            is_revisit = fields["WARC-Type"] == "revisit"
            yield {
                "page_id": int(fields["Page-ID"]),
                "payload_bytes": (
                    int(http_fields["Content-Length"]) if is_revisit else len(payload)
                ),
                "payload_digest": (
                    digest_hex(fields["WARC-Payload-Digest"])
                    if is_revisit
                    else hashlib.sha1(payload).hexdigest()
                ),
                "record_type": fields["WARC-Type"],
                "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
                "url": fields["WARC-Target-URI"],
                "file_name": file_name,
                "file_offset": offset,
                "payload": None if is_revisit else payload,
            }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive committed by ``write_warc`` as one row per page, verifying every block digest.

    A revisit row has the size and SHA-1 of the full payload, but its ``payload`` is null. The content is stored with
    the page identified by ``refers_to``.
    """
    directory = to_absolute_uri(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            for row in _read_page_rows(directory, name):
                rows.append(row)
                buffered_bytes += row["payload_bytes"] + HEADER_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_manifest(read_manifest(spark, path, MANIFEST_SCHEMA)).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )
