"""Product embeddings from catalog text, using latent semantic analysis (Deerwester et al., 1990).

The vocabulary is not pruned: signed feature hashing maps each term to a few of a fixed number of features (Weinberger
et al., 2009). Each partition computes a partial feature co-occurrence (Gram) matrix, and only their sum is decomposed
on the driver. The vocabulary and its vectors stay distributed, regardless of catalog size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode_outer,
    lit,
    log1p,
    struct,
    substring_index,
    transform,
    upper,
    xxhash64,
)

from basketflow.functions.text import distinct_words
from basketflow.operators.skew import HotKeys, join_dimension, repartition_if_small
from basketflow.session import estimate_partition_count
from basketflow.sources.scratch import materialize

DIMENSIONS = 32
FEATURES = 1024
FEATURES_PER_TERM = 4
ROWS_PER_CHUNK = 512
BANDS = 32

# Term weight per field. The type of clothing is a stronger similarity signal than any adjective.
FIELD_WEIGHTS = {
    "category": 1.0,
    "sub_category": 3.0,
    "description_en": 1.0,
    "color": 1.0,
}


def _extract_terms(products: DataFrame) -> DataFrame:
    """Extract each product's words, prefixed with their field. Upper-casing first also makes ß and SS equivalent."""

    def tokenize_field(field: str) -> Column:
        words = distinct_words(upper(coalesce(field, lit(""))))
        return transform(words, lambda word: concat(lit(f"{field}:"), word))

    return products.select(
        "product_id",
        explode_outer(concat(*map(tokenize_field, FIELD_WEIGHTS))).alias("term"),
    )


def _collect_term_values(
    products: DataFrame, term_lookup: DataFrame, value: Column | str
) -> DataFrame:
    """Join each product's terms to ``term_lookup`` and collect ``value`` into a ``values`` array per product."""
    hot_keys = HotKeys(products, "term", expand=_extract_terms)
    product_terms = join_dimension(
        _extract_terms(repartition_if_small(products, "product_id")),
        term_lookup,
        "term",
        hot=hot_keys,
    )
    grouped = product_terms.repartition(
        estimate_partition_count(products), "product_id"
    ).groupBy("product_id")
    return grouped.agg(collect_list(value).alias("values"))


def _hash_features(
    hashes: pa.Array, weights: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature indices and their signed weights, each with one row per term."""
    hash_bits = hashes.to_numpy()[:, None] >> 16 * np.arange(FEATURES_PER_TERM)
    return (hash_bits >> 1) % FEATURES, (2 * (hash_bits & 1) - 1) * weights.to_numpy()[
        :, None
    ]


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths())


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_matrix = np.zeros((FEATURES, FEATURES))
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            terms = batch["values"].slice(start, ROWS_PER_CHUNK)
            (columns, values), matrix = _hash_features(
                *terms.flatten().flatten()
            ), np.zeros((len(terms), FEATURES))
            np.add.at(matrix, (_parent_indices(terms)[:, None], columns), values)
            normalized = _normalize_rows(matrix)
            gram_matrix += normalized.T @ normalized
    yield pa.record_batch(
        {
            "band": np.arange(BANDS),
            "cells": _matrix_to_list_array(gram_matrix.reshape(BANDS, -1)),
        }
    )


def _sum_band(sums: pa.Table) -> pa.Table:
    cells = sums["cells"].combine_chunks().flatten().to_numpy().reshape(len(sums), -1)
    return pa.table(
        {
            "band": sums["band"][:1],
            "cells": _matrix_to_list_array(cells.sum(0, keepdims=True)),
        }
    )


def fit_word_vectors(products: DataFrame) -> DataFrame:
    """Fit the model and return every catalog term with its ``vector``."""
    counts = (
        _extract_terms(repartition_if_small(products, "product_id"))
        .dropna()
        .groupBy("term")
        .count()
    )
    field_weights = create_map(
        *(lit(part) for entry in FIELD_WEIGHTS.items() for part in entry)
    )
    weight = field_weights[substring_index("term", ":", 1)] * log1p(
        products.count() / col("count")
    )
    terms = materialize(
        counts.select("term", xxhash64("term").alias("hash"), weight.alias("weight")),
        "terms",
    )

    schema = "band bigint, cells array<double>"
    partial_sums = _collect_term_values(
        products, terms, struct("hash", "weight")
    ).mapInArrow(_sum_partition, schema)
    bands = partial_sums.groupBy("band").applyInArrow(_sum_band, schema).toArrow()
    gram_matrix = np.zeros((BANDS, FEATURES**2 // BANDS))
    for band, cells in zip(*bands.columns):
        gram_matrix[band.as_py()] = cells.values
    components = np.linalg.eigh(gram_matrix.reshape(FEATURES, FEATURES)).eigenvectors[
        :, ::-1
    ][:, :DIMENSIONS]

    @arrow_udf("array<double>")
    def project_terms(hashes: pa.Array, weights: pa.Array) -> pa.Array:
        columns, values = _hash_features(hashes, weights)
        # Round to multiples of 2**-30 so sums are exact in any order and identical texts always get identical vectors.
        return _matrix_to_list_array(
            np.round(np.einsum("tf,tfd->td", values, components[columns]) * 2**30)
            / 2**30
        )

    return terms.select("term", project_terms("hash", "weight").alias("vector"))


def embed(products: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Compute each product's ``embedding``: the L2-normalized sum of its term vectors, or zeros if no term is known."""

    @arrow_udf("array<float>")
    def pool_vectors(vectors: pa.Array) -> pa.Array:
        sums = np.zeros((len(vectors), DIMENSIONS))
        np.add.at(
            sums,
            _parent_indices(vectors),
            vectors.flatten().flatten().to_numpy().reshape(-1, DIMENSIONS),
        )
        return _matrix_to_list_array(_normalize_rows(sums).astype(np.float32))

    return _collect_term_values(products, word_vectors, "vector").select(
        "product_id", pool_vectors("values").alias("embedding")
    )
