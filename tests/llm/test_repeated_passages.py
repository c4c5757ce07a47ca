"""Tests for suffix sorting and repeated-passage removal against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest

from basketflow.llm import jobs
from basketflow.llm.repeated_passages import RepeatSearchConfig, remove_repeats
from basketflow.llm.suffix_sort import BlockTable, with_suffix_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    read_sample_rows,
    make_texts,
)
from tests.support import sample_dir


def compute_expected_removals(rows, min_bytes):
    """Return the size in bytes, removed spans and retained bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(content[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(content),
            spans,
            bytes(
                byte
                for byte, is_removed in zip(content, removal_mask)
                if not is_removed
            ),
        )
    return results


def collect_actual_removals(docs_df, config):
    rows = collect_by_id(remove_repeats(docs_df, config))
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in rows.items()
    }


def test_suffix_ranks_match_prefix_order_across_three_levels(spark):
    rng, depth = random.Random(1), 130
    base = bytes(rng.choices(b"ab", k=400))
    variants = [
        base[:offset] + b"c" + base[offset:] for offset in rng.sample(range(400), 12)
    ]
    texts = [
        *variants,
        b"a" * 300,
        b"ab" * 140,
        b"abc" * 90,
        b"short",
        b"",
        base[:depth],
        base[: depth - 1],
    ]
    block_symbols = [
        b"".join(text + b"\0" for text in texts[block_id::3]) for block_id in range(3)
    ]
    blocks_df = spark.createDataFrame(
        list(enumerate(block_symbols)), "block int, symbols binary"
    )
    blocks = BlockTable(blocks_df, 3, sum(map(len, block_symbols)), bucket_symbols=900)

    prefix_rank_pairs = set()
    width = blocks.rank_width
    for block_id, _, ranks in with_suffix_ranks(blocks, depth, blocks_df).collect():
        assert len(ranks) == len(block_symbols[block_id]) * width
        for position in range(len(block_symbols[block_id])):
            prefix = block_symbols[block_id][position : position + depth]
            prefix_rank_pairs.add(
                (
                    b"" if 0 in prefix else prefix,
                    bytes(ranks[position * width :][:width]),
                )
            )
    prefixes, ranks = zip(*sorted(prefix_rank_pairs))
    assert len(set(prefixes)) == len(prefixes) > 1000
    assert list(ranks) == sorted(set(ranks)) and ranks[0] == bytes(width)


@pytest.mark.parametrize("min_bytes", [1, 2, 7, 20, 33, 100])
def test_every_passage_contains_an_anchor(min_bytes):
    config = RepeatSearchConfig(min_bytes)
    texts = make_texts([generate_text(1, 900), *EDGE_CASE_TEXTS, "ab" * 200])
    positions, _ = config.anchors(texts)
    for text_start, text_end in zip(texts.offsets, texts.offsets[1:]):
        starts = np.arange(text_start, text_end - min_bytes + 1)
        assert (
            positions[np.searchsorted(positions, starts)] + config.anchor_bytes
            <= starts + min_bytes
        ).all()


def test_edge_case_texts_match_brute_force(spark, as_if_huge):
    base = generate_text("base", 300)
    passage = generate_text("passage", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        generate_text("long", 30_000) + base[500:900],
        "é" * 50 + "è",
        "ê" + "é" * 21,
    ]
    texts += [make_near_duplicate(base, seed, 6) for seed in range(25)]
    texts += [
        f"{generate_text(seed, 20)} {passage[: 38 + seed % 5]}|{generate_text(-seed - 1, 9)}"
        for seed in range(60)
    ]
    texts += [passage[:25], passage[25:50], passage[:40], passage[:39]]
    doc_ids = random.Random(2).sample(range(-(2**40), 2**40), len(texts))
    rows = list(zip(doc_ids, texts))
    config = RepeatSearchConfig(min_bytes=40, block_bytes=4000, bucket_symbols=9000)
    duplicate_or_null_id_rows = [rows[30], (None, base), (rows[31][0], "")]
    assert collect_actual_removals(
        create_documents_df(spark, rows + duplicate_or_null_id_rows), config
    ) == compute_expected_removals(rows, 40)


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_actual_removals(create_documents_df(spark, []), RepeatSearchConfig())
        == {}
    )


def test_repeated_passages_job_matches_brute_force(spark):
    expected = compute_expected_removals(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows("sf0.01", "documents")
        ],
        100,
    )
    assert {
        tuple(row)
        for row in jobs.repeated_passages(spark, sample_dir("sf0.01")).collect()
    } == {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    }
