from decimal import Decimal

import pytest

from basketflow.plans.preparation_sql import HISTORY_TARGET_SPLIT
from basketflow.session import build_local_session
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import LARGE_TABLE_CONF, run_sql, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_conf = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Some tests aggregate over a job's stages. Past this limit Spark evicts skipped stages first, however recent.
        "spark.ui.retainedStages": "100000",
        # On tables this small the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_local_session(4, test_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates, orphaned foreign keys and one hot customer key."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def other_targets_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case tables with the product, size and price replaced on every held-out line."""
    target_line_ids = {
        row["line_id"]
        for row in run_sql(
            f"FROM ({HISTORY_TARGET_SPLIT}) WHERE side = 'target'", awkward_dir
        )
    }
    tables = generate_edge_case_tables()
    product_id = next(
        product["product_id"] for product in tables["products"] if product["category"]
    )
    for line in tables["transaction_lines"]:
        if line["line_id"] in target_line_ids:
            line.update(
                product_id=product_id,
                size="XXL",
                unit_price=None,
                line_total=Decimal(5),
            )
    return write_tables(tmp_path_factory.mktemp("other-targets"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield
