"""Data quality checks for rows that would break or distort profiles and examples."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, struct, when

from basketflow.operators.dimensions import get_as_of_date, with_age, with_price_tier
from basketflow.operators.skew import join_dimension
from basketflow.sources.scratch import materialize
from basketflow.sources.tables import RetailTables


class CheckResults(NamedTuple):
    """The names of the checks run on one table, with a (check_name, row_id) row for each failure."""

    table_name: str
    check_names: Sequence[str]
    failures: DataFrame


def _run_row_checks(
    table_name: str, df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> CheckResults:
    """Evaluate multiple row-level failure conditions in a single scan."""
    failed_check = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    failed_rows = df.filter(
        reduce(lambda left, right: left | right, conditions.values())
    )
    failures = failed_rows.select(
        failed_check.alias("check_name"), col(key).alias("row_id")
    ).dropna(subset="check_name")
    return CheckResults(table_name, list(conditions), failures)


def _build_line_check_results(check_name: str, failed_lines: DataFrame) -> CheckResults:
    failures = failed_lines.select(
        lit(check_name).alias("check_name"), col("line_id").alias("row_id")
    )
    return CheckResults("transaction_lines", [check_name], failures)


def find_orphan_lines(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return lines whose non-null foreign key ``key`` has no match in ``dimension``."""
    return join_dimension(
        lines.select("line_id", key).dropna(), dimension.select(key), key, "left_anti"
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines that duplicate a line with a lower id, comparing all columns except the id and load date."""
    content_cols = [
        column for column in lines.columns if column not in ("line_id", "loaded_on")
    ]
    content_counts = lines.groupBy(content_cols).agg(
        F.min("line_id").alias("first_id"), count("*").alias("copies")
    )
    duplicate_groups = content_counts.filter(col("copies") > 1).select(
        struct(*content_cols).alias("content"), "first_id"
    )
    keyed_lines = lines.select("line_id", struct(*content_cols).alias("content"))
    matched = join_dimension(
        keyed_lines, materialize(duplicate_groups, "repeated-lines"), "content", "inner"
    )
    return matched.filter(col("line_id") != col("first_id"))


def run_retail_checks(
    retail: RetailTables, stores: DataFrame, employees: DataFrame
) -> list[CheckResults]:
    """Run all data quality checks on the retail tables."""
    lines, products, customers = retail
    customer_checks = {
        "no_birth_date": isnull("date_of_birth"),
        "no_age_group": isnull("age_group"),
    }
    product_checks = {
        "no_category": isnull("category"),
        "no_description": isnull("description_en"),
        "no_price_tier": isnull("price_tier"),
    }
    line_checks = {
        "no_customer": isnull("customer_id"),
        "no_product": isnull("product_id"),
        "no_invoice": isnull("invoice_id"),
        "no_time": isnull("ts"),
        "negative_total": col("line_total") < 0,
    }
    return [
        _run_row_checks(
            "customers",
            with_age(customers, get_as_of_date(lines)),
            "customer_id",
            customer_checks,
        ),
        _run_row_checks(
            "products", with_price_tier(products), "product_id", product_checks
        ),
        _run_row_checks("transaction_lines", lines, "line_id", line_checks),
        _build_line_check_results(
            "unknown_customer", find_orphan_lines(lines, customers, "customer_id")
        ),
        _build_line_check_results(
            "unknown_product", find_orphan_lines(lines, products, "product_id")
        ),
        _build_line_check_results(
            "unknown_store", find_orphan_lines(lines, stores, "store_id")
        ),
        _build_line_check_results(
            "unknown_employee", find_orphan_lines(lines, employees, "employee_id")
        ),
        _build_line_check_results("repeated_line", find_duplicate_lines(lines)),
    ]


def union_failures(results: Sequence[CheckResults]) -> DataFrame:
    """Union the check results into one (check_name, row_id, table_name) row per failure."""
    failure_dfs = [
        result.failures.withColumn("table_name", lit(result.table_name))
        for result in results
    ]
    return reduce(DataFrame.unionByName, failure_dfs)


def build_check_report(
    retail: RetailTables, results: Sequence[CheckResults], failures: DataFrame
) -> DataFrame:
    """Report checked and failed row counts for every check, including checks with no failures."""
    tables = {
        "customers": retail.customers,
        "products": retail.products,
        "transaction_lines": retail.lines,
    }

    def count_checked_rows(table_name: str) -> DataFrame:
        check_names = [
            name
            for result in results
            if result.table_name == table_name
            for name in result.check_names
        ]
        row_count_df = tables[table_name].agg(
            lit(table_name).alias("table_name"), count("*").alias("rows_checked")
        )
        return row_count_df.select(explode(lit(check_names)).alias("check_name"), "*")

    failure_counts = failures.groupBy("check_name").agg(count("*").alias("rows_failed"))
    checked_counts = reduce(DataFrame.unionByName, map(count_checked_rows, tables))
    return checked_counts.join(failure_counts, "check_name", "left").fillna(
        {"rows_failed": 0}
    )
