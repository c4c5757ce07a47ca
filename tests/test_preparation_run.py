"""End-to-end preparation tests, from CSV files to exported examples, on a dataset small enough to verify by hand."""

import csv
import json
from datetime import datetime
from decimal import Decimal

import pytest

from basketflow.plans import evaluation, preparation, serving
from basketflow.sources.csv_files import read_csv_table
from basketflow.sources.layouts import LAYOUTS
from basketflow.sources.tables import InputError, read_table
from tests.support import assert_same_rows, collect_rows, settings, stages_run

# Synthetic retail data for these tests.
FILES = {
    "customers": """Customer ID,Gender,Date Of Birth,City,Country
1,F,1992-03-15,Évora,Portugal
2,M,1969-06-01,München,Germany
3,F,2010-01-01,上海,China
4,,1920-01-01,Lyon,France
5,D,2024-01-01,Leeds,United Kingdom
""",
    "products": '''Product ID,Category,Sub Category,Description EN,Color,Sizes,Production Cost
10,Feminine,Dresses,linen wrap dress,Black,S | M | L,20.00
11,Feminine,Skirts,"pleated skirt, ""midi""",Navy,S | M,20.01
12,Masculine,Coats,wool coat,Grey,M | L,100.00
13,Children,Accessories,sun hat,N/A,,0.00
14,Masculine,Suits,dinner suit,Black,L,1000.00
''',
    "transactions": """Invoice ID,Customer ID,Product ID,Date,Size,Quantity,Unit Price,Line Total
A,1,10,2024-01-01 23:00:00,M,1,50.00,50.00
A,1,11,2024-01-01 23:00:00,S,2,30.00,60.00
B,1,10,2024-03-01 10:00:00,M,1,45.00,45.00
C,1,12,2024-05-01 01:00:00,L,1,180.00,180.00
C,1,13,2024-05-01 01:00:00,,1,10.00,10.00
D,2,12,2024-02-01 09:00:00,L,1,180.25,180.25
E,2,99,2024-02-11 09:00:00.25,M,1,20.00,20.00
F,3,13,2024-06-30 12:00:00,,1,10.00,10.00
""",
    "stores": "Shop,Floor\nEast,1\n",
    "discounts": "Note\nspring\n",
    "employees": "Employee ID\n",
}
FIRST_INSTRUCTION = """Customer Profile:
- Gender: F
- Age: 32 years (26-35)
- Location: Évora, Portugal
- Total Orders: 3
- Total Spending: $345.00
- Average Order Value: $115.00
- Favorite Category: Feminine
- Preferred Subcategories: Dresses, Accessories, Coats
- Favorite Colors: Black, Grey, Navy
- Preferred Sizes: M, L

Recent Purchase History:
- Feminine > Dresses: linen wrap dress (Black, Size: M) - $50.00
- Feminine > Skirts: pleated skirt, "midi" (Navy, Size: S) - $30.00
- Feminine > Dresses: linen wrap dress (Black, Size: M) - $45.00
- Masculine > Coats: wool coat (Grey, Size: L) - $180.00

Based on this customer's profile and shopping history, suggest 5 personalized product recommendations:"""
FIRST_RESPONSE = """Recommended Products:

1. Children - Accessories
   Description: sun hat
   Color: N/A, Available Sizes: N/A
   Price: $10.00
   Why: Matches your preference for Children items"""


def write_shop_files(directory, files):
    for name, text in files.items():
        path = directory / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return directory


@pytest.fixture
def shop(tmp_path):
    return write_shop_files(tmp_path / "delivered files", FILES)


def read_exported_lines(directory):
    return sorted(
        line
        for part in directory.glob("part-*")
        for line in part.read_text(encoding="utf-8").splitlines()
    )


def test_pipeline_matches_expected_output_and_reruns_with_reversed_columns(
    spark, shop, tmp_path
):
    out_dir = tmp_path / "out"
    examples = {
        r["customer_id"]: r
        for r in collect_rows(preparation.prepare_training_data(spark, shop, out_dir))
    }
    assert examples.keys() == {1, 2}
    assert examples[1] == {
        "instruction": FIRST_INSTRUCTION,
        "response": FIRST_RESPONSE,
        "customer_id": 1,
    }
    assert "Average Order Value: $100.13\n" in examples[2]["instruction"]

    profile = (
        spark.read.parquet(f"{out_dir}/customer_profiles")
        .filter("customer_id = 1")
        .first()
    )
    assert (profile.total_spending, profile.purchase_frequency_days) == (
        Decimal("345.00"),
        40.0,
    )
    catalog = (
        spark.read.parquet(f"{out_dir}/product_catalog").orderBy("product_id").collect()
    )
    assert [row.price_tier for row in catalog] == [
        "Budget",
        "Mid-Range",
        "Luxury",
        None,
        "Ultra-Luxury",
    ]
    summary = {
        (row.metric, row.label): row
        for row in spark.read.parquet(f"{out_dir}/summary_statistics").collect()
    }
    assert (summary["gender", "F"].real_value, summary["stores", ""].count_value) == (
        40.0,
        1,
    )
    assert summary["last_date", ""].time_value == datetime(2024, 6, 30, 12)

    first_export = read_exported_lines(out_dir / "training_data")
    assert json.loads(first_export[0]) == examples[1] and "Évora" in first_export[0]
    for name, text in FILES.items():
        with (shop / f"{name}.csv").open("w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file).writerows(
                row[::-1] for row in csv.reader(text.splitlines())
            )
    preparation.prepare_training_data(spark, shop, out_dir)
    assert read_exported_lines(out_dir / "training_data") == first_export


def test_single_multiline_csv_is_parsed_in_parallel(spark, tmp_path):
    names = [
        "plain",
        'say "hi",\n"there"',
        "\n\n",
        "Store ID,Store Name\n" * 120,
        "a\r\nb",
        '""',
    ]
    rows = [(i, names[i * i % 11 % 6]) for i in range(400)]
    with (tmp_path / "stores.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("Store ID", "Store Name"), *rows])
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, small_split_conf), stages_run(spark) as stages:
        actual = read_csv_table(
            spark, f"{tmp_path}/stores.csv", LAYOUTS["stores"]
        ).collect()
    assert sorted((row.store_id, row.store_name, row.bad_cells) for row in actual) == [
        (*row, None) for row in rows
    ]
    assert min(task_count for rows_read, task_count in stages if rows_read) > 1


def test_model_responses_are_evaluated_end_to_end_from_csv(spark, tmp_path):
    # Customer 3 repurchases the sun hat, which the stub model predicts. It misses for the other two customers.
    files = FILES | {
        "transactions": FILES["transactions"] + "G,3,13,2024-07-01,,1,10.00,10.00\n"
    }
    preparation.prepare_training_data(
        spark, write_shop_files(tmp_path / "in", files), tmp_path
    )
    data_dir = f"{tmp_path}/tables"
    inputs = evaluation.EvaluationInputs(
        f"{tmp_path}/model_outputs", f"{tmp_path}/training_data"
    )
    scores = serving.evaluate_model(
        spark, data_dir, tmp_path, model_name="mine", examples_path=inputs.examples_path
    )
    assert sorted((row.recommended, row.ndcg) for row in scores.collect()) == [
        (1, 0.0),
        (1, 1.0),
        (4, 0.0),
    ]
    assert evaluation.hit_rate_at_k(spark, data_dir, inputs).filter(
        "k = 1"
    ).collect() == [("mine", 1, 3, 1, 1 / 3)]
    assert evaluation.ndcg_at_k(spark, data_dir, inputs).filter("k = 5").collect() == [
        ("mine", 5, 3, 1 / 3)
    ]
    assert evaluation.category_accuracy(spark, data_dir, inputs).collect() == [
        ("mine", 6, 1, 1 / 6)
    ]


def test_csv_reader_rejects_unclosed_quote_but_accepts_inch_mark(spark, shop):
    # These rows are intentionally malformed.
    write_shop_files(
        shop, {"stores": 'Store Name,City\nThe 5" Heel,Lyon\nEast,Porto\n'}
    )
    names = (
        read_csv_table(spark, f"{shop}/stores.csv", LAYOUTS["stores"])
        .select("store_name")
        .collect()
    )
    assert names == [('The 5" Heel',), ("East",)]
    write_shop_files(shop, {"stores": 'Store Name,City\nWest,"Lyon\nEast,Porto\n'})
    with pytest.raises(InputError, match="stores.csv has a quote that is never closed"):
        read_csv_table(spark, f"{shop}/stores.csv", LAYOUTS["stores"])


def test_leak_free_instructions_do_not_depend_on_target_lines(
    spark, awkward_dir, other_targets_dir
):
    before, after = (
        preparation.leak_free_examples(spark, data_dir)
        for data_dir in (awkward_dir, other_targets_dir)
    )
    assert_same_rows(before.drop("response"), after.drop("response"))
