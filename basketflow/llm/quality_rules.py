"""Unsupervised quality rules based on repetition counts and distance from per-language reference distributions.

A language reference has two histograms: character classes and most common words. Symbol spam, all-caps text, tables
and keyword lists have a large Jensen-Shannon distance from every reference on at least one of the two.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    to_json,
    when,
)

from basketflow.llm.arrays import (
    HashIndex,
    crosstab,
    is_duplicated,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    struct_array,
)
from basketflow.llm.texts import (
    CHARACTER_CLASSES,
    BYTE_TO_CLASS,
    CONTINUATION,
    NOT_ALPHANUMERIC,
    HashLists,
    Texts,
    Words,
    make_text_udf,
    iter_text_slices,
)
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.skew import join_dimension
from basketflow.sources.scratch import materialize

CLASS_NAMES = list(CHARACTER_CLASSES)
REPEAT_WINDOW = 5
NOISE_STD_DEVS = 2
ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, nearest_language string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rule-based quality filtering.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its
    words are in repeated 5-grams. The character and word distances apply only from ``guard_characters`` characters and
    ``guard_words`` words respectively, because shorter texts give noisy histograms. ``stray_characters`` is the
    tolerance for outlier characters, such as a single address or number.

    References contain the top ``common_words`` words and are built for every language with at least ``reference_words``
    words. References for the ``max_languages`` largest languages are sent to every task; the rest are joined to
    documents by language.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.13
    max_word_distance: float = 0.21
    stray_characters: int = 50
    guard_characters: int = 150
    guard_words: int = 40
    common_words: int = 24
    reference_words: int = 1_000
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class distribution and the frequencies of its common words relative to all its words."""

    language: str
    characters: Mapping[str, float]
    words: Mapping[str, float]


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and a reference distribution."""
    frequencies = counts / np.maximum(1, counts.sum(-1, keepdims=True))

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(-1)

    return np.sqrt(
        np.clip(
            entropy((frequencies + reference) / 2)
            - (entropy(frequencies) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _count_character_classes(texts: Texts) -> np.ndarray:
    counts = crosstab(
        sizes_to_parent_indices(texts.sizes),
        texts.codes(BYTE_TO_CLASS),
        (len(texts), CONTINUATION + 1),
    )
    return counts[:, :CONTINUATION]


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = words.texts.split(b"\n")
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_hashes = HashLists(
        lines.hashes[has_words],
        np.bincount(lines.owners[has_words], minlength=len(words.texts)),
    )
    return line_hashes.sizes - line_hashes.distinct().sizes


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles = words.shingles(REPEAT_WINDOW)
    is_repeated = is_duplicated(
        shingles.hashes
        + np.repeat(mix64(np.arange(len(shingles.sizes))), shingles.sizes)
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[
        concat_ranges(words.offsets[:-1], shingles.sizes)[is_repeated, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.texts))


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _compute_language_stats(
    text_array: pa.Array, rules: QualityRules
) -> Iterator[tuple[str, Sequence[str], Sequence[int]]]:
    """Yield summed square roots of character class frequencies, per-word counts and the total word count.

    Only texts that pass the base rules are included. Averaging square roots makes the reference robust to a minority
    of low-quality texts. The roots are stored as integer millionths so that their sum is exact.
    """
    sqrt_freq_sums = np.zeros(CONTINUATION, np.int64)
    word_arrays = []
    for texts in iter_text_slices(text_array):
        words = texts.split()
        alnum_words = texts.lower().split(NOT_ALPHANUMERIC)
        is_valid = ~_fails_base_rules(words.counts, _count_repeated_words(words), rules)
        char_counts = _count_character_classes(texts)[is_valid]
        sqrt_freq_sums += (
            (
                np.sqrt(char_counts / np.maximum(1, char_counts.sum(1, keepdims=True)))
                * 1e6
            )
            .astype(np.int64)
            .sum(0)
        )
        word_strings = Texts(
            alnum_words.texts.content.translate(None, NOT_ALPHANUMERIC),
            sizes_to_offsets(alnum_words.ends - alnum_words.starts),
        )
        word_arrays.append(word_strings.to_arrow().filter(is_valid[alnum_words.owners]))
    vocabulary, counts = pc.value_counts(pa.chunked_array(word_arrays)).flatten()
    yield "character", CLASS_NAMES, sqrt_freq_sums
    yield "word", vocabulary, counts
    yield "total", [""], [sum(map(len, word_arrays))]


def _build_reference_table(
    docs: DataFrame, language_column: str, rules: QualityRules
) -> DataFrame:
    """Return one row per language with enough text: ``language``, ``total`` word count and ``counts`` as JSON."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for kind, names, counts in _compute_language_stats(texts, rules):
                    key_columns = {
                        "language": pa.repeat(language, len(names)),
                        "kind": pa.repeat(kind, len(names)),
                    }
                    yield pa.record_batch(
                        key_columns
                        | {"name": pa.array(names, pa.string()), "count": counts}
                    )

    tagged_df = docs.select(
        col(language_column).cast("string").alias("language"), "text"
    ).dropna()
    partial_counts_df = tagged_df.mapInArrow(
        compute_partial_counts,
        "language string, kind string, name string, count bigint",
    )
    counts_df = partial_counts_df.groupBy("language", "kind", "name").agg(
        F.sum("count").alias("count")
    )
    ranked_df = top_n_per_group(
        counts_df,
        ["language", "kind"],
        [desc("count"), "name"],
        max(rules.common_words, CONTINUATION),
    )
    top_counts_df = ranked_df.filter(
        (col("kind") != "word") | (col("rank") <= rules.common_words)
    )
    references_df = top_counts_df.groupBy("language").agg(
        F.max(when(col("kind") == "total", col("count"))).alias("total"),
        to_json(sort_array(collect_list(struct("kind", "name", "count")))).alias(
            "counts"
        ),
    )
    return materialize(
        references_df.filter(col("total") >= max(1, rules.reference_words)),
        "references",
    )


def _parse_reference(language: str, counts_json: str) -> LanguageReference:
    counts_by_kind = defaultdict(dict)
    for entry in json.loads(counts_json):
        counts_by_kind[entry["kind"]][entry["name"]] = (
            entry["count"] ** 2 if entry["kind"] == "character" else entry["count"]
        )
    return LanguageReference(
        language,
        {
            name: count / sum(counts_by_kind["character"].values())
            for name, count in counts_by_kind["character"].items()
        },
        {
            word: count / counts_by_kind["total"][""]
            for word, count in counts_by_kind["word"].items()
        },
    )


def _collect_top_references(
    references_df: DataFrame, rules: QualityRules
) -> list[LanguageReference]:
    rows = references_df.orderBy(desc("total"), "language").take(rules.max_languages)
    return [_parse_reference(row.language, row.counts) for row in sorted(rows)]


def learn_references(
    docs: DataFrame, language_column: str = "lang", rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Build references for the largest languages from all language-tagged documents that pass the base rules."""
    return _collect_top_references(
        _build_reference_table(docs, language_column, rules), rules
    )


def _normalize_distance(
    distances: np.ndarray,
    threshold: float,
    sample_sizes: np.ndarray,
    min_size: int,
    tolerance: float,
) -> np.ndarray:
    """Divide each squared distance by the sum of the squared threshold and a tolerance that decays with sample size."""
    return (
        (sample_sizes >= min_size)
        * distances**2
        / (threshold**2 + tolerance / np.maximum(1, sample_sizes))
    )


def _compare_to_references(
    texts: Texts,
    char_counts: np.ndarray,
    references: Sequence[LanguageReference],
    rules: QualityRules,
):
    """Yield three per-text arrays for each reference: outlier flags, character distances and word distances."""
    words = texts.lower().split(NOT_ALPHANUMERIC)
    lengths = char_counts.sum(1)
    vocabulary = Texts.of(
        pa.array(
            [word for reference in references for word in reference.words], pa.string()
        )
    )
    word_indices, vocab_indices = HashIndex(
        vocabulary.hash_spans(vocabulary.offsets[:-1], vocabulary.sizes)
    ).find(words.hashes)
    counts = crosstab(
        words.owners[word_indices], vocab_indices, (len(texts), len(vocabulary))
    )
    for reference, common_counts in zip(
        references, np.hsplit(counts, np.cumsum([len(ref.words) for ref in references]))
    ):
        frequencies = [
            *reference.words.values(),
            max(0.0, 1 - sum(reference.words.values())),
        ]
        word_distance = jensen_shannon(
            np.column_stack([common_counts, words.counts - common_counts.sum(1)]),
            np.array(frequencies),
        )
        char_distance = jensen_shannon(
            char_counts,
            np.array([reference.characters.get(name, 0.0) for name in CLASS_NAMES]),
        )
        # Each outlier character adds half its relative frequency to the squared distance. Sampling noise is chi-squared.
        char_tolerance = rules.stray_characters / 2
        dof = len(reference.words)
        noise_tolerance = (dof + NOISE_STD_DEVS * np.sqrt(2 * dof)) / (8 * np.log(2))
        char_score = _normalize_distance(
            char_distance,
            rules.max_character_distance,
            lengths,
            rules.guard_characters,
            char_tolerance,
        )
        word_score = _normalize_distance(
            word_distance,
            rules.max_word_distance,
            words.counts,
            rules.guard_words,
            noise_tolerance,
        )
        yield np.hypot(char_score, word_score) > 1, char_distance, word_distance


def _comparison_sort_key(comparisons: np.ndarray) -> np.ndarray:
    """Return a sort key for ``_compare_to_references`` results: references that accept the text first, then by distance."""
    return 2 * comparisons[:, 0] + comparisons[:, 1] + comparisons[:, 2]


def assess_texts(
    texts: Texts,
    references: Sequence[LanguageReference],
    rules: QualityRules,
    extra_references: Sequence[tuple[LanguageReference, np.ndarray]] = (),
) -> pa.Array:
    """Compute the ``assess`` fields for in-memory texts. Each extra reference applies only to its paired row indices."""
    words = texts.split()
    char_counts = _count_character_classes(texts)
    n_repeated = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.counts, n_repeated, rules)
    comparisons = np.array(
        list(_compare_to_references(texts, char_counts, references, rules))
        or np.zeros((1, 3, len(texts)))
    )
    nearest_indices = _comparison_sort_key(comparisons).argmin(0)
    has_reference = np.full(len(texts), bool(references))
    best = comparisons[nearest_indices, :, np.arange(len(texts))]
    for reference_index, (reference, rows) in enumerate(
        extra_references, len(references)
    ):
        language_texts = Texts.of(texts.to_arrow().take(rows))
        candidate = np.column_stack(
            next(
                _compare_to_references(
                    language_texts, char_counts[rows], [reference], rules
                )
            )
        )
        is_closer = ~has_reference[rows] | (
            _comparison_sort_key(candidate) < _comparison_sort_key(best[rows])
        )
        best[rows[is_closer]], nearest_indices[rows[is_closer]], has_reference[rows] = (
            candidate[is_closer],
            reference_index,
            True,
        )
    is_outlier, char_distance, word_distance = best.T
    null_mask = (words.counts == 0) | ~has_reference
    languages = pa.array(
        [ref.language for ref in references]
        + [ref.language for ref, _ in extra_references],
        pa.string(),
    )
    return struct_array(
        n_words=words.counts,
        word_chars=char_counts.sum(1)
        - char_counts[:, CLASS_NAMES.index("white space")],
        n_symbols=char_counts[:, CLASS_NAMES.index("symbol")],
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=~base_failed & (is_outlier == 0),
        nearest_language=languages.take(pa.array(nearest_indices, mask=null_mask)),
        character_distance=pa.array(char_distance, mask=null_mask),
        word_distance=pa.array(word_distance, mask=null_mask),
    )


def assess(
    text: Column | str,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct of quality metrics for the full text, with the filter decision in ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the characters
    ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words in repeated 5-grams.

    A text is kept if it passes the base rules and, for at least one reference, neither exceeds a distance threshold nor
    comes close to both. A missing or incorrect language tag therefore has no effect. Null text is treated as empty:
    it fails the base rules and has null distances. Without references, only the base rules apply.
    For a corpus with languages not covered by ``references``, use ``assess_documents``.
    """
    return make_text_udf(
        lambda texts: assess_texts(texts, references, rules), ASSESSMENT_SCHEMA
    )(text)


def assess_documents(
    docs: DataFrame, language_column: str = "lang", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``assess`` fields, using references learned from ``docs``.

    Each text is compared with the largest languages and its own, regardless of how many languages the corpus has. If
    its language has too little text for a reference, only the base rules apply. Texts without a language tag are
    compared with the largest languages only.
    """
    references_df = _build_reference_table(docs, language_column, rules)
    shared_references = _collect_top_references(references_df, rules)

    def assess_batch(
        text_array: pa.Array, languages: pa.Array, counts_json: pa.Array
    ) -> pa.Array:
        results, offset = [], 0
        for texts in iter_text_slices(text_array):
            counts_slice, rows_by_language = counts_json.slice(
                offset, len(texts)
            ), defaultdict(list)
            for row in pc.indices_nonzero(counts_slice.is_valid()).to_pylist():
                rows_by_language[languages[offset + row].as_py()].append(row)
            extra_references = [
                (
                    _parse_reference(language, counts_slice[rows[0]].as_py()),
                    np.array(rows),
                )
                for language, rows in rows_by_language.items()
            ]
            results.append(
                assess_texts(texts, shared_references, rules, extra_references)
            )
            offset += len(texts)
        return pa.concat_arrays(results)

    extra_counts = when(
        ~col("language").isin([reference.language for reference in shared_references]),
        col("counts"),
    )
    tagged_df = docs.select(
        "doc_id", "text", col(language_column).cast("string").alias("language")
    )
    joined_df = join_dimension(
        tagged_df, references_df.withColumn("counts", extra_counts), "language"
    )
    metrics = arrow_udf(assess_batch, ASSESSMENT_SCHEMA).asNondeterministic()(
        "text", "language", "counts"
    )
    is_low_resource = col("language").isNotNull() & col("total").isNull()
    assessed_df = joined_df.select(
        "doc_id", is_low_resource.alias("scarce"), metrics.alias("of")
    ).select("doc_id", "scarce", "of.*")
    return assessed_df.withColumn(
        "kept", col("kept") | (col("scarce") & ~col("base_failed"))
    ).drop("scarce")
