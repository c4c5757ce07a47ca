"""Build the customer demographics and product catalog dimensions and join them to purchase lines."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from basketflow.functions.bins import age_group, age_on, price_tier
from basketflow.operators.skew import HotKeys, join_dimension
from basketflow.sources.scratch import materialize, materialize_if_large
from basketflow.sources.tables import RetailTables

KIND_COLUMNS = ["category", "sub_category"]
SEGMENT_COLUMNS = ["country", "age_group"]
DEMOGRAPHIC_COLUMNS = ["gender", "age", "age_group", "city", "country"]
PRODUCT_DETAIL_COLUMNS = [*KIND_COLUMNS, "description_en", "color", "sizes"]
LINE_COLUMNS = [
    "line_id",
    "invoice_id",
    "customer_id",
    "product_id",
    "ts",
    "size",
    "quantity",
    "unit_price",
    "line_total",
]


def get_as_of_date(lines: DataFrame) -> date | None:
    """Return the latest purchase date, used in place of the current date to keep results reproducible."""
    return lines.agg(F.max("ts").cast("date")).first()[0]


class LineKeys(NamedTuple):
    """Hot customer and product keys for a set of purchase lines."""

    customers: HotKeys
    products: HotKeys

    @classmethod
    def of(cls, lines: DataFrame) -> "LineKeys":
        """Create an instance that detects hot keys lazily on first use."""
        return cls(
            HotKeys(filter_lines_with_customer(lines), "customer_id"),
            HotKeys(lines, "product_id"),
        )


def collect_line_stats(lines: DataFrame) -> tuple[date | None, LineKeys]:
    """Compute the as-of date and hot keys in a single pass over the lines."""
    as_of, hot_keys = HotKeys.with_maximum(
        lines, to_date("ts"), "customer_id", "product_id"
    )
    return as_of, LineKeys(*hot_keys)


def with_age(customers: DataFrame, as_of: date | None) -> DataFrame:
    """Add each customer's ``age`` and ``age_group`` on the ``as_of`` date."""
    customers_with_age = customers.withColumn(
        "age", age_on(lit(as_of).cast("date"), col("date_of_birth"))
    )
    return customers_with_age.withColumn("age_group", age_group(col("age")))


def build_demographics(customers: DataFrame, as_of: date | None) -> DataFrame:
    """Build customer demographics on the ``as_of`` date for use in profiles and segments."""
    return with_age(customers, as_of).select("customer_id", *DEMOGRAPHIC_COLUMNS)


def build_current_demographics(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build customer demographics as of the latest purchase in ``lines``."""
    return build_demographics(customers, get_as_of_date(lines))


def with_price_tier(products: DataFrame) -> DataFrame:
    """Add each product's ``price_tier``."""
    return products.withColumn("price_tier", price_tier(col("production_cost")))


def build_product_catalog(products: DataFrame) -> DataFrame:
    """Build the catalog used for recommendations. Its ``price`` is the production cost, not a selling price."""
    return with_price_tier(products).select(
        "product_id",
        "category",
        col("sub_category").alias("subcategory"),
        col("description_en").alias("description"),
        "color",
        "sizes",
        col("production_cost").alias("price"),
        "price_tier",
    )


def get_product_kinds(products: DataFrame) -> DataFrame:
    """Return each product's kind (category and sub-category), dropping rows with nulls."""
    return products.select("product_id", *KIND_COLUMNS).dropna()


def assign_kind_ids(products: DataFrame) -> DataFrame:
    """Map each product with a known kind to a compact surrogate key, ``kind``: the lowest product id of that kind."""
    product_kinds = get_product_kinds(products)
    kind_ids = materialize_if_large(
        product_kinds.groupBy(KIND_COLUMNS).agg(F.min("product_id").alias("kind")),
        "kinds",
    )
    return materialize(
        join_dimension(product_kinds, kind_ids, KIND_COLUMNS).select(
            "product_id", "kind"
        ),
        "product-kinds",
    )


def with_product_columns(
    lines: DataFrame, products: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add the named product columns to each line; they are null where the product is null or unknown."""
    return join_dimension(
        lines, products.select("product_id", *columns), "product_id", hot=hot
    )


def filter_lines_with_customer(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null ``customer_id``, whether or not it exists in the customer table."""
    return lines.filter(col("customer_id").isNotNull())


def enrich_lines(retail: RetailTables) -> DataFrame:
    """Enrich every purchase line with product attributes and customer demographics."""
    product_cols = [*PRODUCT_DETAIL_COLUMNS, "production_cost", "price_tier"]
    lines, products, customers = retail
    # Join customers first to avoid shuffling the long product descriptions a second time.
    with_demographics = join_dimension(
        lines.select(LINE_COLUMNS),
        build_current_demographics(customers, lines),
        "customer_id",
    )
    enriched = with_product_columns(
        with_demographics,
        with_price_tier(products),
        *product_cols,
        hot=HotKeys(lines, "product_id")
    )
    return enriched.select(*LINE_COLUMNS, *product_cols, *DEMOGRAPHIC_COLUMNS)
