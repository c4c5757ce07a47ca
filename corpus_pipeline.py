"""Convert raw documents to token files: filter by quality, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the directory of the input tables. All but the last
return a subset of their input rows unchanged, including any extra columns. Every stage reads texts without truncation,
treats null text as empty, and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm.decontamination import decontaminate
from basketflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from basketflow.llm.jobs import export_documents
from basketflow.llm.mixing import (
    MixingGoal,
    fit_domain_classifier,
    fit_mixture,
    resample,
)
from basketflow.llm.quality_model import fit_quality_model
from basketflow.llm.tables import read_corpus_table, read_documents
from basketflow.sources.scratch import resolve_output_folder
from basketflow.sources.sinks import write_table

MIN_QUALITY_SCORE = 0.5
NEAR_DUPLICATES = JaccardJoin(shingle_words=5, threshold=0.8)
# Downsample high-resource languages. Never upsample, which would undo the deduplication.
LANGUAGE_MIX = MixingGoal(flattening=0.5, max_rate=1.0)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the stored labels.

    Rows are scored on text alone, so null and duplicate ids have no effect. Without labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Texts without words are never treated as duplicates. Rows with a null id are dropped, and among rows that share an
    id, the lexicographically greatest text is kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any item from the stored benchmark.

    Rows that share an id are kept or dropped together, and rows with a null id are dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each language's expected token count matches its target.

    A row's sampling rate is derived from its text, so its ``lang`` may be null. Identical rows are kept or dropped
    together. With fewer than two languages, all rows are kept.
    """
    return resample(
        docs, fit_mixture(docs, fit_domain_classifier(docs, docs, "lang"), LANGUAGE_MIX)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum as read back from them.

    Every row is written, with null ids first and ties on id ordered by text. An empty text is encoded as just the
    end-of-text token.
    """
    return export_documents(docs, output_dir)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_languages),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the stored documents and return the final stage's result.

    Each result is written as Parquet under the stage's name in ``output_dir``, and the token files under ``tokens``.
    """
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_folder(spark, output_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return write_table(
        last_stage(spark, docs, sf_dir, output_root), f"{output_root}/{last_name}"
    )
