"""Runnable corpus jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from basketflow.llm.decontamination import ContainmentSearchConfig, find_contamination
from basketflow.llm.jaccard_join import JaccardJoin, find_duplicate_groups
from basketflow.llm.license_scan import scan_licenses
from basketflow.llm.mixing import (
    MixingGoal,
    sample_copy_count,
    fit_domain_classifier,
    fit_mixture,
)
from basketflow.llm.quality_model import QualityTrainingConfig, fit_quality_model
from basketflow.llm.quality_rules import QualityRules, assess_documents
from basketflow.llm.repeated_passages import RepeatSearchConfig, remove_repeats
from basketflow.llm.tables import read_corpus_table, read_documents
from basketflow.llm.token_files import (
    TokenLayout,
    read_token_documents,
    write_token_files,
)
from basketflow.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_to_labels
from basketflow.llm.training import in_fold
from basketflow.llm.warc import ArchiveLayout, read_warc, write_warc
from basketflow.sources.scratch import resolve_output_folder
from basketflow.sources.vocabulary import get_installed_vocabulary_uri

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    search: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """List the documents that contain a benchmark item, along with the item and the fraction of it they contain."""
    return find_contamination(
        read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        search,
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Score every document for toxicity with a model trained on confirmed toxic and unlabelled documents.

    A quarter of the documents are ``held_out``: neither their labels nor their texts are used for training. The
    remaining "not toxic" labels are used only to estimate the class prior. Near-duplicates are counted once.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_to_labels(docs.filter(~held_out), labels, training=training)
    return _predict_held_out(docs, held_out, model.score("text"), threshold)


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    domain_column: str = "lang",
    goal: MixingGoal = MixingGoal(),
) -> DataFrame:
    """Assign each document the sampling rate and copy count needed to reach the target domain weights.

    The domain classifier is trained on documents that have a value in ``domain_column``, so the domain must be
    predictable from the text.
    """
    docs = read_documents(spark, data_dir)
    mixture = fit_mixture(docs, fit_domain_classifier(docs, docs, domain_column), goal)
    assigned = docs.select("doc_id", mixture.assign("text").alias("assigned")).select(
        "doc_id", "assigned.*"
    )
    return assigned.withColumn("copies", sample_copy_count(col("rate")))


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write the pages as WARC files under ``warc``, then read the records back and return their metadata."""
    path = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_corpus_table(spark, data_dir, "pages"), path, layout)
    return read_warc(spark, path).drop("payload")


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    join: JaccardJoin = JaccardJoin(shingle_words=4, threshold=0.85),
) -> DataFrame:
    """Group documents into connected components by word-shingle similarity, labelling each with its smallest id."""
    return find_duplicate_groups(read_documents(spark, data_dir), join)


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Score every document for quality using attention over its passages. A third are ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
        training=training,
    )
    return _predict_held_out(docs, held_out, model.score("text"), threshold)


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure each document's repetition and distance from the corpus's languages, and flag whether to keep it."""
    return assess_documents(read_documents(spark, data_dir), rules=rules)


def export_documents(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Tokenize and export any DataFrame of documents. See ``export_tokens`` for the output."""
    path = f"{resolve_output_folder(docs.sparkSession, output_dir)}/tokens"
    write_token_files(
        docs,
        path,
        tokenizer_file or get_installed_vocabulary_uri(DEFAULT_TOKENIZER),
        layout,
    )
    exported = read_token_documents(docs.sparkSession, path)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    layout: TokenLayout = TokenLayout(),
) -> DataFrame:
    """Write token ids as Arrow files under ``tokens`` and return each document's offset, length and checksum.

    The result is read back from the files. The default tokenizer is ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    return export_documents(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file,
        layout,
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    search: RepeatSearchConfig = RepeatSearchConfig(),
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and summarize the removed and retained text per document."""
    cleaned = remove_repeats(read_documents(spark, data_dir), search)
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses and terms of use found in each document, with their positions."""
    return scan_licenses(read_documents(spark, data_dir))
