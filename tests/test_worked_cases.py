"""Check metrics and recommendations against small hand-computed cases, so our SQL is not the only test oracle."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import sqrt

from pytest import approx

from basketflow.plans import evaluation, feedback, insights, recommending
from tests.made_up import write_tables

NOON = datetime(2024, 5, 1, 12)
DAY = timedelta(hours=24)
INSTANT = timedelta(microseconds=1)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def answer(*items):
    """Build a response with one recommendation block per item, each given as "category description"."""
    template = "1. {} - Any\nDescription: {}\nColor: Ink, Available Sizes: M\nPrice: $1\nWhy: fits\n"
    return "".join(template.format(*item.split()) for item in items)


def make_events(*rows):
    event_rows = ((event_id, NOON, *row) for event_id, row in enumerate(rows, start=1))
    return table(
        "event_id received_at kind customer_id product_id ts amount", *event_rows
    )


def test_ranking_metrics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        tuning_examples=table(
            "example_id response",
            (1, answer("Hats cap", "Shoes boot")),
            (2, answer("Bags tote")),
        ),
        model_outputs=table(
            "output_id example_id model_name decoded",
            (1, 1, "m", answer("Hats cap")),
            (
                2,
                1,
                "m",
                answer(
                    "Hats beret", "Shoes boot", "Shoes boot", "Hats cap", "Bags tote"
                ),
            ),
            (3, 2, "m", answer(*["Hats cap"] * 5, "Bags tote")),
        ),
    )
    # Example 1 is scored on its retry: hits at ranks 2 and 4, ideal DCG 1 + 0.630930. Example 2's hit is beyond k=5.
    hit_rates = [
        row.hit_rate
        for row in sorted(evaluation.hit_rate_at_k(spark, data_dir).collect())
    ]
    assert hit_rates == [0, 0.5, 0.5, 0.5, 0.5]
    ndcg = [row.ndcg for row in sorted(evaluation.ndcg_at_k(spark, data_dir).collect())]
    assert ndcg == approx([0, 0.193426, 0.193426, 0.325460, 0.325460], abs=1e-6)
    assert evaluation.category_accuracy(spark, data_dir).collect() == [
        ("m", 10, 4, 0.4)
    ]


def test_attribution_window_boundaries(spark, tmp_path):
    events = make_events(
        ("impression", 1, 7, NOON),
        ("click", 1, 7, NOON - INSTANT),
        ("click", 1, 7, NOON),
        ("purchase", 1, 7, NOON + DAY, Decimal(30)),
        ("purchase", 1, 7, NOON + DAY + INSTANT, Decimal(500)),
        ("impression", 2, 7, NOON),
        ("impression", 2, 7, NOON + DAY / 2),
        ("impression", 2, 7, NOON + DAY / 2),
        ("click", 2, 7, NOON + DAY / 2),
        ("click", 2, 8, NOON + DAY / 2),
    )
    attributed_df = feedback.feedback_attribution(
        spark, write_tables(tmp_path, feedback_events=events + events[2:4])
    )
    actual = sorted(
        attributed_df.select(
            "event_id", "click_count", "purchase_count", "revenue"
        ).collect()
    )
    assert actual == [(1, 1, 1, 30), (6, 0, 0, 0), (7, 0, 0, 0), (8, 1, 0, 0)]


def test_click_through_rate_lift_confidence_interval(spark, tmp_path):
    # customer_id -> (variant, impression count, click count)
    customers = {
        1: ("control", 4, 1),
        2: ("control", 6, 1),
        3: ("model", 2, 2),
        4: ("model", 3, 2),
    }
    impressions = [
        ("impression", customer_id, product_id, NOON)
        for customer_id, (_, count, _) in customers.items()
        for product_id in range(count)
    ]
    clicks = [
        ("click", customer_id, product_id, NOON)
        for customer_id, (_, _, count) in customers.items()
        for product_id in range(count)
    ]
    assignments = table(
        "customer_id variant_name",
        *((customer_id, record[0]) for customer_id, record in customers.items())
    )
    data_dir = write_tables(
        tmp_path,
        feedback_events=make_events(*impressions, *clicks),
        ab_assignments=assignments,
    )
    stats_by_metric = {
        row.metric: row[2:]
        for row in feedback.ab_significance(spark, data_dir).collect()
    }
    # The click-through rates are 0.2 and 0.8, giving per-customer residuals of +/-0.2 and +/-0.4.
    standard_error = sqrt(0.08 / 100 + 0.32 / 25)
    assert stats_by_metric["click_through_rate"] == (
        approx(0.6),
        approx(standard_error),
        approx(0.371427),
        approx(0.828573),
        True,
    )
    assert stats_by_metric["conversion_rate"] == (0, 0, 0, 0, False)


def test_cold_start_falls_back_from_segment_to_country_to_global(spark, tmp_path):
    younger_dob = date(1994, 1, 1)
    older_dob = date(1960, 1, 1)
    customers = [
        (1, "Chile", younger_dob),
        (2, "Chile", older_dob),
        (3, "Peru", younger_dob),
        (8, "Chile", younger_dob),
        (9, None, younger_dob),
    ]
    purchases = {
        1: [11],
        2: [11, 12, 12, 13],
        3: [14, 14, 14, 15],
        None: [16, 16, 99, 99, 99, 99],
    }
    lines = [
        (customer_id, product_id, NOON)
        for customer_id, product_ids in purchases.items()
        for product_id in product_ids
    ]
    data_dir = write_tables(
        tmp_path,
        customers=table("customer_id country date_of_birth", *customers),
        products=table("product_id", *zip(range(11, 17))),
        transaction_lines=table("customer_id product_id ts", *lines),
    )
    rows = sorted(recommending.cold_start(spark, data_dir).collect())
    assert rows[:5] == [
        (8, 1, 11, "segment", 1),
        (8, 2, 12, "country", 2),
        (8, 3, 13, "country", 1),
        (8, 4, 14, "global", 3),
        (8, 5, 16, "global", 2),
    ]
    assert [(row.customer_id, row.product_id) for row in rows[5:]] == [
        (9, 14),
        (9, 11),
        (9, 12),
        (9, 16),
        (9, 13),
    ]


def test_price_sensitivity_reports_price_level_and_campaign_share(spark, tmp_path):
    # (product_id, ts, quantity, unit_price, line_total). The extra line with a negative quantity is a return.
    sales = [
        (1, NOON, 2, 10, 15),
        (2, NOON, 1, 30, 30),
        (2, NOON + 9 * DAY, 1, 20, 10),
        (1, NOON + DAY, 1, 130, 95),
    ]
    lines = [
        (1, *line[:3], *map(Decimal, line[3:]))
        for line in [*sales, (1, NOON, -1, 10, -10)]
    ]
    campaigns = [
        (date(2024, 4, 1), NOON.date(), "Hats"),
        (NOON.date(), NOON.date(), "Hats"),
        (date(2024, 5, 10),),
    ]
    data_dir = write_tables(
        tmp_path,
        products=table("product_id category", (1, "Hats"), (2, "Shoes")),
        discounts=table("start_date end_date category", *campaigns),
        transaction_lines=table(
            "customer_id product_id ts quantity unit_price line_total", *lines
        ),
    )
    assert insights.price_sensitivity(spark, data_dir).collect() == [
        (1, 4, 25.0, 0.75, 0.5)
    ]
