"""Detect license statements with prioritized signature rules, using only built-in functions and no shuffle.

Each text's words are first intersected with the rule keywords. Most texts contain none and skip regex matching.
Each rule triggered by a keyword yields word intervals, and a sweep over the intervals resolves overlaps.
"""

import json
import string
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    zip_with,
)

from basketflow.llm.license_rules import NAME, RULES, LicenseRule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DETECTIONS_SCHEMA = "array<struct<start: int, end: int, priority: int, label: string>>"
# Nested chunk sizes for the detection sweep. They affect performance only, not results.
SWEEP_CHUNK_SIZES = (4096, 64)

# Phrases that are always reported, regardless of which rules match.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _find_word_positions(
    words: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the positions of the words that satisfy ``predicate(word, position)``."""
    return array_compact(
        transform(
            words, lambda word, position: when(predicate(word, position), position)
        )
    )


def _find_phrase_positions(words: Column, keywords: Column, phrase: str) -> Column:
    first_word, *_ = parts = phrase.split()
    positions = _find_word_positions(
        words,
        lambda word, i: (word == first_word)
        & (F.slice(words, i + 1, len(parts)) == lit(parts)),
    )
    return when(array_contains(keywords, first_word), positions).otherwise(array())


def _find_match_intervals(line: Column, regex: Column) -> Column:
    """Return the (start, end) word positions of regex matches, located by wrapping each match in angle brackets."""

    def extract_intervals(words: Column) -> Column:
        starts = _find_word_positions(words, lambda word, _: word.startswith("<"))
        inclusive_ends = _find_word_positions(words, lambda word, _: word.endswith(">"))
        return zip_with(
            starts,
            inclusive_ends,
            lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
        )

    def parse_marked_line(marked: Column) -> Column:
        return when(
            marked.contains("<"), _let(split(trim(marked), " "), extract_intervals)
        ).otherwise(array())

    return _let(regexp_replace(line, regex, lit(" <$1>")), parse_marked_line)


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array column from a long list using a single JSON literal."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _match_rules(
    line: Column, keywords: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return matches of the keyword-triggered rules, sorted by start, length (desc), priority (desc) and rule order."""
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords.split():
            rule_ids_by_keyword[keyword].append(rule_id)
    keyword_index = from_json(
        lit(json.dumps(rule_ids_by_keyword)), "map<string, array<int>>"
    )
    triggered_rule_ids = array_distinct(
        flatten(array_compact(transform(keywords, lambda word: keyword_index[word])))
    )
    rule_table = _array_literal(
        [
            {
                "regex": f" ({rule.regex})(?= )",
                "priority": rule.priority,
                "label": rule.label,
            }
            for rule in rules
        ],
        "struct<regex: string, priority: int, label: string>",
    )

    def match_rule(rule_id: Column) -> Column:
        rule = rule_table[rule_id]

        def with_sort_key(span: Column) -> Column:
            sort_key = array(span["start"], -span["end"], -rule["priority"], rule_id)
            detection = struct(
                span["start"], span["end"], rule["priority"], rule["label"]
            )
            return struct(sort_key.alias("order"), detection.alias("found"))

        return transform(_find_match_intervals(line, rule["regex"]), with_sort_key)

    return sort_array(flatten(transform(triggered_rule_ids, match_rule)))["found"].cast(
        DETECTIONS_SCHEMA
    )


def _merge_detection(kept: Column, found: Column) -> Column:
    """Merge the detection ``found`` into ``kept``.

    An overlapping detection replaces the last one if it ends later and has a higher priority; otherwise it is dropped.
    """
    last = try_element_at(kept, lit(-1))
    replaces_last = (found["end"] > last["end"]) & (
        found["priority"] > last["priority"]
    )
    return (
        when(
            last.isNull() | (found["start"] >= last["end"]), concat(kept, array(found))
        )
        .when(replaces_last, concat(F.slice(kept, 1, size(kept) - 1), array(found)))
        .otherwise(kept)
    )


def _sweep_detections(
    kept: Column, detections: Column, chunk_sizes: Sequence[int]
) -> Column:
    """Fold the detections into ``kept`` with ``_merge_detection``.

    Each step copies the accumulator but can modify only its last element. Each chunk is therefore folded starting from
    that element alone, so the full array is copied once per chunk rather than once per detection.
    """
    if not chunk_sizes:
        return aggregate(detections, kept, _merge_detection)
    chunk_size, *inner_sizes = chunk_sizes

    def merge_chunk(acc: Column, chunk_start: Column) -> Column:
        last_index = greatest(size(acc), lit(1))
        merged = _sweep_detections(
            F.slice(acc, last_index, 1),
            F.slice(detections, chunk_start, chunk_size),
            inner_sizes,
        )
        return concat(F.slice(acc, 1, last_index - 1), merged)

    return aggregate(
        sequence(lit(1), size(detections) + 1, lit(chunk_size)), kept, merge_chunk
    )


def _suppress_overlaps(detections: Column) -> Column:
    """Return the detections that remain after resolving overlaps."""
    return _let(
        detections,
        lambda ordered: _sweep_detections(
            array().cast(DETECTIONS_SCHEMA), ordered, SWEEP_CHUNK_SIZES
        ),
    )


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return one row of license findings per row of ``docs``, regardless of ``doc_id``. Null text is treated as empty.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are zero-based.

    - ``n_base``, ``first_word`` and ``last_word``: the count and first and last positions of ``BASE_PHRASES`` matches.
    - ``detections``: rule matches after overlap resolution, as (start, end, priority, label), with an exclusive end.
    - ``base_labels`` and ``labels``: phrase labels, and their union with detection labels; sorted and comma-separated.
    - ``score``: the highest priority divided by 100, or 0 with no match. A base phrase has a license name's priority.
    """
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    trigger_words = {word for rule in rules for word in rule.keywords.split()} | {
        phrase.split()[0] for phrase in BASE_PHRASES
    }
    words = col("words")
    keywords = col("keywords")
    phrase_positions = col("places")
    tokenized_df = docs.select(
        "doc_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    keywords_df = tokenized_df.withColumn(
        "keywords",
        array_intersect(words, _array_literal(sorted(trigger_words), "string")),
    )

    line = concat(lit(" "), array_join(words, " "), lit(" "))
    detections = _let(
        line, lambda joined: _suppress_overlaps(_match_rules(joined, keywords, rules))
    )
    matches_df = keywords_df.select(
        "doc_id",
        size(words).cast("bigint").alias("n_words"),
        array(
            *(
                _find_phrase_positions(words, keywords, phrase)
                for phrase in BASE_PHRASES
            )
        ).alias("places"),
        when(size(keywords) > 0, detections).otherwise(array()).alias("detections"),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_labels = F.filter(
        lit(list(BASE_PHRASES.values())), lambda _, i: size(phrase_positions[i]) > 0
    )
    max_priority = greatest(
        array_max("detections.priority"), when(size(base_labels) > 0, NAME).otherwise(0)
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        size(flatten(phrase_positions)).cast("bigint").alias("n_base"),
        array_min(flatten(phrase_positions)).cast("bigint").alias("first_word"),
        array_max(flatten(phrase_positions)).cast("bigint").alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(concat(base_labels, "detections.label")).alias("labels"),
        (max_priority / 100).alias("score"),
        "detections",
    )
