"""Summary statistics for a prepared dataset, as rows of (metric, label, count_value, real_value, time_value)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, desc, inline, lit, struct

from basketflow.functions.metrics import safe_divide
from basketflow.operators.dimensions import filter_lines_with_customer
from basketflow.operators.profiles import purchase_totals, with_order_rates
from basketflow.sources.tables import RetailTables

VALUE_TYPES = {
    "count_value": "bigint",
    "real_value": "double",
    "time_value": "timestamp_ntz",
}


def _build_metric_struct(
    name: str, label: Column | str = "", **values: Column
) -> Column:
    value_fields = [
        lit(values.get(column)).cast(dtype).alias(column)
        for column, dtype in VALUE_TYPES.items()
    ]
    return struct(lit(name).alias("metric"), lit(label).alias("label"), *value_fields)


def _compute_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    """Compute all metrics in a single aggregation of ``df`` and return one row per metric."""
    return df.agg(array(*metrics).alias("metrics")).select(inline("metrics"))


def compute_dataset_overview(retail: RetailTables, stores: DataFrame) -> DataFrame:
    """Compute the row count of each table and the date range of the purchases."""
    purchase_metrics = _compute_metrics(
        retail.lines,
        _build_metric_struct("transactions", count_value=F.count("*")),
        _build_metric_struct("first_date", time_value=F.min("ts")),
        _build_metric_struct("last_date", time_value=F.max("ts")),
    )
    tables = {
        "customers": retail.customers,
        "products": retail.products,
        "stores": stores,
    }
    row_counts = [
        _compute_metrics(table, _build_metric_struct(name, count_value=F.count("*")))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, row_counts, purchase_metrics)


def compute_gender_distribution(customers: DataFrame) -> DataFrame:
    """Compute the customer count and percentage per gender. The denominator includes customers with a null gender."""
    percent = 100 * safe_divide("count", customers.agg(F.count("*")).scalar())
    counts = customers.filter(col("gender").isNotNull()).groupBy("gender").count()
    metric = _build_metric_struct(
        "gender", col("gender"), count_value=col("count"), real_value=percent
    )
    return counts.select(metric.alias("row")).select("row.*")


def get_top_categories(products: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` categories with the most products."""
    counts = products.filter(col("category").isNotNull()).groupBy("category").count()
    metric = _build_metric_struct(
        "top_category", col("category"), count_value=col("count")
    )
    return (
        counts.orderBy(desc("count"), "category")
        .limit(count)
        .select(metric.alias("row"))
        .select("row.*")
    )


def summarize_purchase_behavior(
    lines: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Compute average orders, spending and order value across buyers, and count those who yield a training example."""
    eligible_count = count_if(col("line_count") >= 2)
    return _compute_metrics(
        with_order_rates(
            purchase_totals(filter_lines_with_customer(lines))
            if totals is None
            else totals
        ),
        _build_metric_struct("avg_orders", real_value=avg("total_orders")),
        _build_metric_struct(
            "avg_spending",
            real_value=safe_divide(F.sum("total_spending"), F.count("*")),
        ),
        _build_metric_struct("avg_order_value", real_value=avg("avg_order_value")),
        _build_metric_struct("training_samples", count_value=eligible_count),
        _build_metric_struct("training_customers", count_value=eligible_count),
    )


def compute_summary_statistics(
    retail: RetailTables, stores: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Union all report sections into one table. Pass precomputed ``purchase_totals`` as ``totals`` if available."""
    sections = [
        compute_dataset_overview(retail, stores),
        compute_gender_distribution(retail.customers),
        summarize_purchase_behavior(retail.lines, totals),
        get_top_categories(retail.products),
    ]
    return reduce(DataFrame.unionByName, sections)
