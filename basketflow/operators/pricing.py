"""Customer price sensitivity: typical price level and reliance on discount campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from basketflow.functions.metrics import safe_divide
from basketflow.operators.dimensions import (
    filter_lines_with_customer,
    with_product_columns,
)
from basketflow.operators.ordering import number_rows
from basketflow.operators.sequences import SEQUENCE_COLUMNS
from basketflow.operators.skew import HotKeys, join_dimension


def with_campaign_flag(
    lines: DataFrame, products: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Add ``in_campaign``: whether a campaign for the line's category, or for all categories, was active on its date.

    Campaigns are aggregated into one calendar per category, with at most one entry per start date. This avoids a range
    join and does not duplicate lines when campaigns overlap.
    """
    latest_end_date = F.max(coalesce("end_date", lit("9999-12-31").cast("date"))).alias(
        "end_date"
    )
    periods = (
        discounts.filter(isnotnull("start_date"))
        .groupBy("category", "start_date")
        .agg(latest_end_date)
    )
    calendars = periods.groupBy("category").agg(
        collect_list(struct("start_date", "end_date")).alias("calendar")
    )
    general_calendar = calendars.filter(isnull("category")).select("calendar").scalar()
    enriched_lines = join_dimension(
        with_product_columns(lines, products, "category"), calendars, "category"
    ).withColumns({"day": to_date("ts"), "general_calendar": general_calendar})

    def has_active_campaign(calendar_column: str) -> Column:
        return exists(
            calendar_column,
            lambda period: col("day").between(period.start_date, period.end_date),
        )

    in_campaign = coalesce(
        has_active_campaign("general_calendar") | has_active_campaign("calendar"),
        lit(False),
    )
    return enriched_lines.select(*lines.columns, in_campaign.alias("in_campaign"))


def compute_price_sensitivity(
    lines: DataFrame, products: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Compute each customer's exact median price, share of list price paid and campaign share, excluding returns."""
    is_sale = (col("quantity") > 0) & (col("unit_price") > 0) & isnotnull("line_total")
    amount_columns = ["quantity", "unit_price", "line_total"]
    sales = (
        filter_lines_with_customer(lines)
        .filter(is_sale)
        .select(*SEQUENCE_COLUMNS, "product_id", *amount_columns)
    )
    flagged = with_campaign_flag(sales, products, discounts)
    ranked_by_price = number_rows(
        flagged,
        ["customer_id"],
        ["unit_price", "line_id"],
        HotKeys(lines, "customer_id"),
    )
    is_median_row = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    return ranked_by_price.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        avg(when(is_median_row, col("unit_price")))
        .cast("double")
        .alias("median_price"),
        safe_divide(
            F.sum("line_total"), F.sum(col("unit_price") * col("quantity"))
        ).alias("paid_share"),
        safe_divide(count_if("in_campaign"), count("*")).alias("campaign_share"),
    )
