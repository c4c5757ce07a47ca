"""Tests for WARC archives and token files: round trips, determinism and safe commits."""

import gzip
import hashlib
import io
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, concat, lit, when
from tokenizers import Tokenizer

from basketflow.llm import encoding, jobs
from basketflow.llm.shards import (
    StagingArea,
    commit_files,
    partition_into_shards,
    compute_shard_bounds,
)
from basketflow.llm.token_files import (
    TokenLayout,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from basketflow.llm.warc import ArchiveLayout, read_warc, write_warc
from basketflow.llm.warc_format import compress_record, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    make_texts,
)
from tests.support import sample_dir

BPE_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SMALL_FILES_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=8_000)
FRAGMENTS = [
    *"a s 'é1.!<|日🙂 \n\t\xa0　\x85\x1c",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


def expected_records(pages):
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    return {
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    }


def create_pages_df(spark, pages):
    url = when(
        col("page_id") % 7 > 0,
        concat(lit("http://example.org/é x\r\nPage-ID: "), "page_id"),
    )
    return (
        create_documents_df(spark, pages, "page_id")
        .withColumnRenamed("text", "html")
        .withColumn("url", url)
    )


def test_archive_round_trips_and_is_independent_of_partitioning(
    spark, as_if_huge, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "é" * 500,
        "y" * 999,
        "y" * 999,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 60_000),
    ]
    pages = list(
        enumerate(
            texts + [generate_text(seed * (seed % 3 > 0), 200) for seed in range(150)],
            start=-5,
        )
    )
    pages_df = create_pages_df(
        spark, [*pages, pages[20], (pages[21][0], None), (None, "no id")]
    )
    manifest = (
        write_warc(pages_df, f"{tmp_path}/a b", SMALL_FILES_LAYOUT)
        .orderBy("file_name")
        .collect()
    )
    records = collect_by_id(read_warc(spark, f"{tmp_path}/a b"), "page_id")
    assert {row[:5] for row in records.values()} == expected_records(pages)
    for page_id, html in pages:
        assert (
            records.get(records[page_id].refers_to, records[page_id]).payload
            == (html or "").encode()
        )
    assert (records[7].url, records[8].url) == (
        "urn:page:7",
        "http://example.org/%C3%A9%20x%0D%0APage-ID:%208",
    )

    files = {path.name: path.read_bytes() for path in (tmp_path / "a b").glob("*.gz")}
    assert {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    } == {row.file_name: row.sha256 for row in manifest}
    assert len(manifest) > len({row.shard for row in manifest}) > 2
    assert all(
        row.file_bytes <= SMALL_FILES_LAYOUT.file_bytes or row.records == 1
        for row in manifest
    )
    assert all(
        entry.last_page_id < next_entry.first_page_id
        for entry, next_entry in zip(manifest, manifest[1:])
    )
    assert (
        b"Page-ID: 8\r\n"
        in gzip.decompress(files[records[8].file_name][records[8].file_offset :])[:400]
    )
    decompressed = gzip.decompress(b"".join(files.values()))
    assert (
        set()
        < set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
        < set(re.findall(rb"WARC-Record-ID: (\S+)", decompressed))
    )

    write_warc(
        create_pages_df(spark, pages[::-1]).repartition(7),
        f"{tmp_path}/again",
        SMALL_FILES_LAYOUT,
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "again").glob("*.gz")
    } == files
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/again")


def test_rejects_corrupt_records():
    # These records are intentionally corrupted.
    record = compress_record({"WARC-Type": "resource"}, b"content", 6)
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(io.BytesIO(record + record[:-9])))
    with pytest.raises(ValueError, match="digest"):
        list(
            read_records(
                io.BytesIO(
                    gzip.compress(
                        gzip.decompress(record).replace(b"content", b"altered")
                    )
                )
            )
        )


def test_archive_job_lists_every_page(spark):
    expected = expected_records(
        (row["page_id"], row["html"]) for row in read_sample_rows("sf0.01", "pages")
    )
    assert {
        row[:5] for row in jobs.archive_pages(spark, sample_dir("sf0.01")).collect()
    } == expected


@pytest.mark.parametrize("failing_attempts", [1, 9])
def test_commits_only_files_from_successful_task_attempts(
    spark, tmp_path, failing_attempts
):
    def write_shard(staging, shard, _batches):
        attempt, (temporary_name, file) = (
            TaskContext.get().attemptNumber(),
            staging.create(),
        )
        with file:
            file.write(b"%d" % attempt)
        if attempt < failing_attempts:
            raise ConnectionError("lost on purpose")
        return [
            {
                "temporary_name": temporary_name,
                "file_name": f"{shard}.txt",
                "file_bytes": 1,
            }
        ]

    shards = partition_into_shards(spark.range(10), np.array([5]), "id")
    if failing_attempts > 1:
        with pytest.raises(Exception, match="lost on purpose"):
            commit_files(
                shards,
                str(tmp_path),
                write_shard,
                "file_name string, file_bytes bigint",
            )
        with pytest.raises(FileNotFoundError, match="nothing was committed"):
            read_warc(spark, str(tmp_path))
    else:
        assert (
            commit_files(
                shards,
                str(tmp_path),
                write_shard,
                "file_name string, file_bytes bigint",
            ).count()
            == 2
        )
        assert sorted(os.listdir(tmp_path)) == ["0.txt", "1.txt", "manifest"]
        assert {path.read_text() for path in tmp_path.glob("*.txt")} == {"1"}


def test_publish_is_idempotent_and_detects_missing_file(tmp_path):
    staging = StagingArea(tmp_path.as_uri())
    name, file = staging.create()
    file.close()
    for _ in range(2):
        staging.publish(name, tmp_path.as_uri(), "final", 0)
    with pytest.raises(OSError, match="does not have"):
        staging.publish(name, tmp_path.as_uri(), "other", 0)


def test_shards_are_balanced_with_skewed_keys(spark):
    bounds = compute_shard_bounds(
        spark.range(20_000).selectExpr("id * id * id AS key", "100 AS bytes"), 200_000
    )
    sizes = np.bincount(np.searchsorted(bounds, np.arange(20_000) ** 3))
    assert 8 <= len(sizes) <= 12 and sizes.max() < 3000


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return encoding.Encoder(BPE_TOKENIZER_PATH.with_name(request.param).read_text())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_cached_encoding_matches_full_text_tokenization(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, token_counts = encoder.encode(make_texts(texts))
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(token_counts)[:-1])
    ] == expected


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_SLOTS", 64)
    monkeypatch.setattr(encoding, "CACHED_IDS", 50)
    small_cache_encoder = encoding.Encoder(BPE_TOKENIZER_PATH.read_text())
    for text in (generate_text(seed, 3 * seed) for seed in range(30)):
        assert (
            small_cache_encoder.encode(make_texts([text]))[0].tolist()
            == small_cache_encoder.tokenizer.encode(text).ids
        )


def expected_tokens(rows):
    tokenizer = Tokenizer.from_file(str(BPE_TOKENIZER_PATH))
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_token_files_round_trip_by_document_and_by_sequence(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "! ends with id zero!",
        generate_text(0, 40_000),
        *(generate_text(seed, seed) for seed in range(120)),
    ]
    rows = [
        (None, "no id"),
        (-9, "same"),
        (-9, "same"),
        (-9, "the same id"),
        *enumerate(texts),
    ]
    layout = TokenLayout(sequence_length=16, batch_sequences=5, shard_bytes=8_000)
    manifest = write_token_files(
        create_documents_df(spark, rows[::-1]),
        str(tmp_path),
        str(BPE_TOKENIZER_PATH),
        layout,
    )
    expected = list(expected_tokens(rows))
    assert (
        list(
            map(
                tuple,
                read_token_documents(spark, str(tmp_path)).orderBy("start").collect(),
            )
        )
        == expected
    )

    unpadded_ids = []
    assert manifest.count() > 2
    for entry in manifest.orderBy("shard").collect():
        baseline_bytes = pa.total_allocated_bytes()
        sequences = TokenSequences(str(tmp_path / entry.file_name))
        loaded = list(sequences)
        assert (
            pa.total_allocated_bytes() <= baseline_bytes
            and len(loaded) == entry.sequences
        )
        assert all(
            len(ids) == len(mask) == 16 and not ids.flags.owndata
            for ids, mask in loaded
        )
        assert (
            all(mask.false_count == 0 for _, mask in loaded[:-1])
            and (sequences[-1][0] == loaded[-1][0]).all()
        )
        unpadded_ids += [
            ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in loaded
        ]
    assert np.concatenate(unpadded_ids).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_token_job_matches_reference_tokenizer(spark):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows("sf0.01", "documents")
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_tokens(rows)]
    assert (
        sorted(map(tuple, jobs.export_tokens(spark, sample_dir("sf0.01")).collect()))
        == expected
    )


def test_empty_tables_produce_empty_manifests(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), f"{tmp_path}/warc").isEmpty()
    assert write_token_files(
        create_documents_df(spark, []), f"{tmp_path}/tokens", str(BPE_TOKENIZER_PATH)
    ).isEmpty()
    assert read_warc(spark, f"{tmp_path}/warc").isEmpty()
    assert read_token_documents(spark, f"{tmp_path}/tokens").isEmpty()
