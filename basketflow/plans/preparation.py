"""Jobs that build customer profiles, the product catalog and instruction/response examples from purchase data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import (
    data_checks,
    dimensions,
    examples,
    profiles,
    sequences,
    summary,
)
from basketflow.operators.deliveries import DeliveryMetadata
from basketflow.operators.dimensions import (
    KIND_COLUMNS,
    LINE_COLUMNS,
    PRODUCT_DETAIL_COLUMNS,
    build_current_demographics,
    with_product_columns,
)
from basketflow.operators.skew import HotKeys
from basketflow.plans.inputs import load_inputs_with_hot_keys, load_profile_inputs
from basketflow.plans.loading import import_csv_folder
from basketflow.session import run_concurrently
from basketflow.sources.scratch import materialize, resolve_output_folder
from basketflow.sources.sinks import write_jsonl, write_table
from basketflow.sources.tables import read_retail, read_table, read_tables


def retail_data_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks before preparation, counting rows that would break or distort profiles and examples.

    Writes the id and check name of each failure to ``failed_checks``, and the counts to ``check_report``.
    """
    folder = resolve_output_folder(spark, output_dir)
    retail = read_retail(spark, data_dir)
    check_results = data_checks.run_retail_checks(
        retail, *read_tables(spark, data_dir, "stores", "employees")
    )
    failures = write_table(
        data_checks.union_failures(check_results), f"{folder}/failed_checks"
    )
    return write_table(
        data_checks.build_check_report(retail, check_results, failures),
        f"{folder}/check_report",
    )


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's age and age group as of the latest purchase in the dataset."""
    return build_current_demographics(
        *read_tables(spark, data_dir, "customers", "transaction_lines")
    )


def product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product catalog with price tiers. Writes ``product_catalog``."""
    catalog = dimensions.build_product_catalog(read_table(spark, data_dir, "products"))
    return write_table(
        catalog, f"{resolve_output_folder(spark, output_dir)}/product_catalog"
    )


def enriched_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich purchase lines with product attributes and customer demographics, keeping unmatched lines."""
    return dimensions.enrich_lines(read_retail(spark, data_dir))


def customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one profile per buyer with totals, purchase frequency, favourites and demographics.

    Writes ``customer_profiles``.
    """
    profiles_df = profiles.build_customer_profiles(
        *load_inputs_with_hot_keys(spark, data_dir)
    )
    return write_table(
        profiles_df, f"{resolve_output_folder(spark, output_dir)}/customer_profiles"
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, date range, gender distribution, purchase behaviour, top categories and example counts."""
    return summary.compute_summary_statistics(
        read_retail(spark, data_dir), read_table(spark, data_dir, "stores")
    )


def history_target_split(
    spark: SparkSession, data_dir: str, history_percent: int = sequences.HISTORY_PERCENT
) -> DataFrame:
    """Number each customer's lines chronologically and hold out the latest (20% by default) as the target."""
    lines = read_table(spark, data_dir, "transaction_lines").select(
        sequences.SEQUENCE_COLUMNS
    )
    split = sequences.split_history(lines, history_percent=history_percent)
    return split.select("line_id", "customer_id", "seq_no", "line_count", "side")


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last five history lines, which appear in their training prompt."""
    lines, products = read_tables(spark, data_dir, "transaction_lines", "products")
    split = sequences.split_history(lines.select(LINE_COLUMNS))
    product_columns = [*KIND_COLUMNS, "description_en", "color"]
    recent_lines = with_product_columns(
        sequences.get_recent_history(split),
        products,
        *product_columns,
        hot=HotKeys(lines, "product_id"),
    )
    return recent_lines.select(
        "customer_id",
        "rank",
        "line_id",
        "product_id",
        *product_columns,
        "size",
        "unit_price",
    )


def next_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first five held-out lines, the ground truth for recommendations."""
    lines, products = read_tables(spark, data_dir, "transaction_lines", "products")
    split = sequences.split_history(lines.select(LINE_COLUMNS))
    targets = with_product_columns(
        sequences.get_next_targets(split),
        products,
        *PRODUCT_DETAIL_COLUMNS,
        hot=HotKeys(lines, "product_id"),
    )
    return targets.select(
        "customer_id",
        "rank",
        "line_id",
        "product_id",
        *PRODUCT_DETAIL_COLUMNS,
        "unit_price",
    )


def instruction_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each customer's profile and recent history as the instruction of their training example."""
    return examples.build_training_examples(
        *load_inputs_with_hot_keys(spark, data_dir)
    ).select("customer_id", "instruction")


def response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each customer's held-out purchases as the response of their training example."""
    return examples.render_responses(
        *read_tables(spark, data_dir, "transaction_lines", "products")
    )


def training_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one instruction/response example per customer with at least two lines.

    Exports the examples to ``training_data`` as JSON Lines and returns a DataFrame read from the export.
    """
    examples_df = examples.build_training_examples(
        *load_inputs_with_hot_keys(spark, data_dir)
    )
    return write_jsonl(
        examples_df, f"{resolve_output_folder(spark, output_dir)}/training_data"
    )


def first_profile_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customers: int = 1000,
) -> DataFrame:
    """Build a small training set from the buyers with the lowest ids. Exports ``first_examples`` as JSON Lines.

    Buyers with a single line count towards the ``customers`` limit but produce no example.
    """
    lines, products, customers_df = load_profile_inputs(spark, data_dir)
    examples_df = examples.build_training_examples(
        sequences.filter_first_customers(lines, customers), products, customers_df
    )
    return write_jsonl(
        examples_df, f"{resolve_output_folder(spark, output_dir)}/first_examples"
    )


def leak_free_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build evaluation examples whose profiles exclude held-out purchases, to prevent target leakage."""
    return examples.build_training_examples(
        *load_inputs_with_hot_keys(spark, data_dir), leak_free=True
    )


def multilingual_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] = examples.LANGUAGES,
    compression: str | None = "gzip",
) -> DataFrame:
    """Build examples for each description language. Exports ``multilingual_examples/lang=<code>`` as JSON Lines.

    The output is much larger than the purchase data, so part files are gzipped; ``compression=None`` disables this.
    """
    examples_df = examples.build_translated_examples(
        *load_inputs_with_hot_keys(spark, data_dir), languages
    )
    return write_jsonl(
        examples_df,
        f"{resolve_output_folder(spark, output_dir)}/multilingual_examples",
        ["lang"],
        compression,
    )


def serving_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each buyer's serving prompt from their full purchase history."""
    return examples.build_serving_prompts(*load_profile_inputs(spark, data_dir))


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_bad_cells: bool = False,
    delivery: DeliveryMetadata = DeliveryMetadata(),
) -> DataFrame:
    """Run the full preparation pipeline on a folder containing the six CSV files and return the exported examples.

    Writes ``tables`` (see ``import_csv_folder``), ``customer_profiles``, ``training_data``, ``product_catalog`` and
    ``summary_statistics``. A rerun overwrites them.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables_dir = f"{folder}/tables"
    import_csv_folder(spark, data_dir, tables_dir, allow_bad_cells, delivery)
    lines, products, customers, hot_keys = load_inputs_with_hot_keys(spark, tables_dir)
    totals = materialize(
        profiles.purchase_totals(dimensions.filter_lines_with_customer(lines)),
        "purchase-totals",
    )
    report = summary.compute_summary_statistics(
        read_retail(spark, tables_dir), read_table(spark, tables_dir, "stores"), totals
    )

    def export_examples() -> DataFrame:
        profiles_df = profiles.build_customer_profiles(
            lines, products, customers, hot_keys, totals
        )
        stored_profiles = write_table(profiles_df, f"{folder}/customer_profiles")
        examples_df = examples.render_examples(
            sequences.split_history(lines.select(LINE_COLUMNS)),
            products,
            stored_profiles,
        )
        return write_jsonl(
            examples_df.select(examples.EXAMPLE_COLUMNS), f"{folder}/training_data"
        )

    exported_examples, *_ = run_concurrently(
        spark,
        export_examples,
        partial(product_catalog, spark, tables_dir, folder),
        partial(write_table, report, f"{folder}/summary_statistics"),
    )
    return exported_examples
