"""Build instruction/response examples and serving prompts.

Lines are filtered to those that will be rendered before descriptions are joined, so text is shuffled for at most
ten lines per customer.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from basketflow.functions import prompts
from basketflow.operators.dimensions import (
    KIND_COLUMNS,
    LINE_COLUMNS,
    PRODUCT_DETAIL_COLUMNS,
    LineKeys,
    filter_lines_with_customer,
    with_product_columns,
)
from basketflow.operators.ordering import collect_in_order
from basketflow.operators.profiles import build_customer_profiles
from basketflow.operators.sequences import (
    select_around_split,
    filter_history,
    get_latest_lines,
    split_history,
)
from basketflow.sources.scratch import materialize_if_large

LANGUAGES = ("en", "de", "es", "zh")
EXAMPLE_COLUMNS = ["instruction", "response", "customer_id"]
RENDER_COLUMNS = ["customer_id", "product_id", "size", "unit_price"]


def _with_localized_descriptions(
    lines: DataFrame, products: DataFrame, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Explode each line to one row per ``lang`` with a localized product ``description``, falling back to English."""
    translations = [
        struct(
            lit(lang).alias("lang"),
            coalesce(f"description_{lang}", "description_en").alias("description"),
        )
        for lang in languages
    ]
    description_cols = sorted({f"description_{lang}" for lang in ("en", *languages)})
    lines_to_render = materialize_if_large(lines, "printed-lines")
    enriched_lines = with_product_columns(
        lines_to_render, products, *KIND_COLUMNS, "color", "sizes", *description_cols
    )
    return enriched_lines.repartition("customer_id").select(
        "*", inline(array(*translations))
    )


def _render_bullets_and_response(
    split: DataFrame, products: DataFrame, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Render the instruction's purchase ``bullets`` and the full ``response`` per customer and language."""

    def collect_side_text(side: str, text: Column) -> Column:
        return collect_in_order(when(col("side") == side, text), "rank")

    return (
        _with_localized_descriptions(
            select_around_split(split).select(*RENDER_COLUMNS, "side", "rank"),
            products,
            languages,
        )
        .groupBy("customer_id", "lang")
        .agg(
            collect_side_text("history", prompts.format_purchase_bullet()).alias(
                "bullets"
            ),
            prompts.format_response(
                collect_side_text(
                    "target", prompts.format_recommendation_block(col("rank"))
                )
            ).alias("response"),
        )
    )


def render_responses(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Render each customer's first held-out purchases as the target recommendation response."""
    return _render_bullets_and_response(
        split_history(lines.select(LINE_COLUMNS)), products
    ).select("customer_id", "response")


def render_examples(
    split: DataFrame,
    products: DataFrame,
    profiles: DataFrame,
    languages: Sequence[str] = ("en",),
) -> DataFrame:
    """Render an instruction and response per language for each customer in ``split``, using their profile."""
    rendered = _render_bullets_and_response(split, products, languages).join(
        profiles, "customer_id"
    )
    return rendered.select(
        "customer_id",
        "lang",
        prompts.format_instruction(col("bullets")).alias("instruction"),
        "response",
    )


def build_translated_examples(
    lines: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    hot_keys: LineKeys | None = None,
    languages: Sequence[str] = LANGUAGES,
    leak_free: bool = False,
) -> DataFrame:
    """Build one example per language for each customer with at least two lines. Only descriptions are translated.

    By default the rendered profile covers all of a customer's lines, which causes target leakage. With
    ``leak_free`` it covers only the history split, as required for unbiased evaluation.
    """
    hot_keys = hot_keys or LineKeys.of(lines)
    split_dfs = []
    profile_dfs = []
    for subset, hot_customers in hot_keys.customers.separate(
        filter_lines_with_customer(lines).select(LINE_COLUMNS)
    ):
        split = split_history(subset, hot_customers)
        split_dfs.append(
            materialize_if_large(split, "history-split") if leak_free else split
        )
        profile_lines = filter_history(split_dfs[-1]) if leak_free else subset
        profile_dfs.append(
            build_customer_profiles(
                profile_lines,
                products,
                demographics,
                LineKeys(hot_customers, hot_keys.products),
            )
        )
    split, profiles = (
        reduce(DataFrame.unionByName, dfs) for dfs in (split_dfs, profile_dfs)
    )
    return render_examples(split, products, profiles, languages)


def build_training_examples(
    lines: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    hot_keys: LineKeys | None = None,
    leak_free: bool = False,
) -> DataFrame:
    """Build one English example for each customer with at least two lines."""
    return build_translated_examples(
        lines, products, demographics, hot_keys, ["en"], leak_free
    ).select(EXAMPLE_COLUMNS)


def render_purchase_bullets(enriched_lines: DataFrame) -> DataFrame:
    """Render each product-enriched line as a ``bullet``, keeping its customer id and chronological sort keys."""
    english_lines = enriched_lines.withColumn("description", col("description_en"))
    return english_lines.select(
        "customer_id", "ts", "line_id", prompts.format_purchase_bullet().alias("bullet")
    )


def with_prompt(profiles: DataFrame, bullets: DataFrame) -> DataFrame:
    """Add to each profile a ``recent`` array of the customer's latest bullets and the ``prompt`` built from them."""
    ordered_bullets = collect_in_order(struct("ts", "line_id", "bullet"), -col("rank"))
    recent_bullets = (
        get_latest_lines(bullets)
        .groupBy("customer_id")
        .agg(ordered_bullets.alias("recent"))
    )
    prompt = prompts.prompt(prompts.format_instruction(col("recent.bullet")))
    return profiles.join(recent_bullets, "customer_id").withColumn("prompt", prompt)


def build_serving_prompts(
    lines: DataFrame, products: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Build the current prompt for every customer with purchases, using their full purchase history."""
    hot_keys = LineKeys.of(lines)
    enriched_lines = with_product_columns(
        get_latest_lines(lines),
        products,
        *PRODUCT_DETAIL_COLUMNS,
        hot=hot_keys.products,
    )
    profiles = build_customer_profiles(lines, products, demographics, hot_keys)
    return with_prompt(profiles, render_purchase_bullets(enriched_lines)).select(
        "customer_id", "prompt"
    )
