"""Synthetic input tables for tests. Malformed text values are intentional."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.sources.tables import SCHEMAS

WALK_IN_CUSTOMER_ID = 1
START_TIME = datetime(2024, 1, 1, 23)
CUSTOMER_IDS = [-7, *range(1, 41), 9_000_000_001]
PRODUCT_IDS = [*range(100, 130), 9_000_000_002]
CATEGORIES = ["Menswear", "Menswear", "Womenswear", "MENSWEAR", "Überzieher", "", None]
SUB_CATEGORIES = [
    "Shirts",
    "Shirts",
    "Baby - First Year",
    "Hats, Caps",
    "\N{WOMANS HAT}",
    "\N{FULLWIDTH TILDE}",
    None,
]
DESCRIPTIONS = [
    "linen shirt",
    "wool coat",
    'cap, 2" brim in\\out',
    "two\nlines",
    "a\r\nb",
    " padded ",
    "",
    None,
]
COLORS = [
    "Ink",
    "Ink ",
    "ink",
    "Red, Striped",
    "N/A",
    "None",
    "",
    "Moss\N{IDEOGRAPHIC SPACE}",
    None,
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _to_decimals(*amounts: str | None) -> list[Decimal | None]:
    return [amount and Decimal(amount) for amount in amounts]


def _generate_random_rows(
    rng: random.Random, key: str, ids, **choices: list
) -> list[dict]:
    return [
        {key: row_id}
        | {column: rng.choice(values) for column, values in choices.items()}
        for row_id in ids
    ]


def _generate_transaction_lines(rng: random.Random) -> list[dict]:
    lines = _generate_random_rows(
        rng,
        "line_id",
        rng.sample(range(-50, 5000), 500),
        invoice_id=[*(f"I{i}" for i in range(60)), *["BULK"] * 20, "", None],
        customer_id=[
            *[WALK_IN_CUSTOMER_ID] * 14,
            *CUSTOMER_IDS[:24],
            CUSTOMER_IDS[-1],
            777,
            None,
            None,
            None,
            None,
        ],
        product_id=[*[100] * 8, *PRODUCT_IDS[:24], PRODUCT_IDS[-1], 999, None],
        ts=[
            *[START_TIME] * 10,
            *(START_TIME + timedelta(days=17 * step, hours=step) for step in range(20)),
            None,
            None,
        ],
        size=["M", "M ", "m", "L", "N/A", "", None],
        quantity=[1, 1, 2, 3, 0, -1, None],
        unit_price=_to_decimals(
            "10.00", "10.00", "19.99", "0.05", "1234.50", "0", "-3.00", None
        ),
        line_total=_to_decimals(
            "10.00", "0.01", "-0.01", "19.99", "2469.00", "-45.50", None
        ),
        store_id=[1, 2, 3, 9, None],
        employee_id=[1, 2, 9, None],
        loaded_on=[
            date(2024, 12, 31) - timedelta(days=days)
            for days in (0, 1, 3, 6, 7, 30, 100, 200, 300)
        ],
    )
    duplicate_lines = [
        line | {"line_id": 6000 + i}
        for i, line in enumerate(lines[:12] + lines[:1] * 50)
    ]
    recent_ts = START_TIME + timedelta(days=320)
    new_customer_lines = [
        line | {"line_id": 7000 + i, "customer_id": 24 + i // 2, "ts": recent_ts}
        for i, line in enumerate(lines[:11])
    ]
    sparse_lines = [
        {"line_id": 8000 + i, "customer_id": 31, "loaded_on": date(2024, 12, 30)}
        for i in range(3)
    ]
    rounding_lines = [
        {
            "line_id": 9000 + i,
            "customer_id": customer_id,
            "invoice_id": f"H{i}",
            "loaded_on": date(2024, 6, 1),
        }
        | {"line_total": Decimal(amount)}
        for i, (customer_id, amount) in enumerate(
            [(32, "-0.01"), (32, "0"), (33, "-0.01"), (33, "0"), (33, "0")]
        )
    ]
    return lines + duplicate_lines + new_customer_lines + sparse_lines + rounding_lines


def _answer(rng: random.Random, products: list[dict]) -> str:
    lines = ["Recommended Products:"]
    for product in rng.choices(products[:12], k=rng.choice([0, 1, 3, 5, 5, 8])):
        indent = rng.choice(["   ", "   ", "", "\N{NO-BREAK SPACE}\t"])
        product_lines = [
            f"{rng.choice(['1', '07', '3', '3', '3', '٣'])}. {product['category']} - {product['sub_category']}",
            f"{indent}Description: {product['description_en']}",
            f"{indent}Color: {rng.choice([product['color'], 'Ink'])}, Available Sizes: S, Available Sizes: M",
            f"{indent}Price: ${rng.choice(['9.95', '1,299', '5.5', '5.555', '-1.00', '', 'free', '9' * 17])}",
            f"{indent}Why: suits you{rng.choice(['', '', ' \N{LINE SEPARATOR} truly', '\x85'])}",
        ]
        lines += ["", *product_lines[: rng.choice([5] * 9 + [3])]]
    return rng.choice(["\n", "\n", "\r\n"]).join(lines)


def _generate_model_logs(
    rng: random.Random, products: list[dict]
) -> tuple[list[dict], list[dict]]:
    answers = [_answer(rng, products) for _ in range(60)]
    examples = _generate_random_rows(
        rng,
        "example_id",
        range(1, 61),
        customer_id=[*[WALK_IN_CUSTOMER_ID] * 5, *CUSTOMER_IDS[:10], 777, None],
        instruction=[
            "- Menswear > Shirts: linen shirt (Ink, Size: M) - $10.00\n- A > B: c (N/A, Size: L) - $N/A\nSuggest:",
            ' "quoted", back\\slash\r\n岚洲 \N{DRESS} ',
            "before ### Response: after <|endoftext|>",
            "岚" * 700,
            "",
            None,
        ],
        response=[*answers[:20], "", None],
    )
    templated_answers = [
        f"### Instruction:\nask\n\n### Response:\N{IDEOGRAPHIC SPACE}\n{answer}\n"
        for answer in answers[10:]
    ]
    outputs = _generate_random_rows(
        rng,
        "output_id",
        range(240),
        example_id=[*[1] * 20, *range(1, 64)],
        model_name=["tuned", "Tuned", "untuned"],
        decoded=[
            *templated_answers,
            *answers[:5],
            f"{templated_answers[0]}### Response:{answers[1]}",
            "### Response:",
            " prose ",
            "",
            None,
        ],
    )
    return examples, outputs


def _generate_feedback_events(rng: random.Random) -> list[dict]:
    timestamps = [
        START_TIME + timedelta(hours=12 * step, microseconds=offset)
        for step in range(14)
        for offset in (0, 0, 1)
    ]
    events = _generate_random_rows(
        rng,
        "event_id",
        rng.sample(range(10_000), 600),
        ts=[*timestamps, None],
        customer_id=[*[WALK_IN_CUSTOMER_ID] * 6, *range(2, 12), None],
        product_id=[100, 100, 100, 101, 102, 999, None],
        kind=[
            *["impression"] * 5,
            "click",
            "click",
            "purchase",
            "purchase",
            "rating",
            "rating",
            "Click",
            None,
        ],
        slot=[1, 2, 5, 9, None],
        amount=_to_decimals("20.00", "0.01", "-5.00", None),
        rating=[0, 1, 3, 4, 5, 6, None],
    )
    delays = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 50, 72, 200, -30)]
    delays.append(timedelta(hours=72, microseconds=1))
    received_events = [
        event | {"received_at": (event["ts"] or START_TIME) + rng.choice(delays)}
        for event in events
    ]
    return received_events + received_events[:30] + received_events[:1] * 60


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table except ``file_records``, using low-cardinality values to force frequent ties."""
    rng = random.Random(seed)
    products = _generate_random_rows(
        rng,
        "product_id",
        PRODUCT_IDS,
        category=CATEGORIES,
        sub_category=SUB_CATEGORIES,
        description_en=DESCRIPTIONS[:3] * 2 + DESCRIPTIONS,
        description_de=["Hemd", "", None],
        description_zh=["衬衫", None],
        color=COLORS,
        sizes=["S | M", "S|M", "", None],
        production_cost=_to_decimals(
            *["5.00"] * 6,
            "20.00",
            "20.01",
            "100.00",
            "1000.00",
            "1000.01",
            "0",
            "-1.00",
            None,
        ),
    )
    birth_dates = [date(1990, 5, 5)] * 6 + [date(1969, 6, 1)] * 3
    birth_dates += [date(1901, 1, 1), date(2024, 6, 1), date(2030, 1, 1), None]
    examples, outputs = _generate_model_logs(rng, products)
    return {
        "products": products,
        "customers": _generate_random_rows(
            rng,
            "customer_id",
            CUSTOMER_IDS,
            gender=["F", "M", "f ", "", None],
            date_of_birth=birth_dates,
            city=["Évora", 'Saint "Q", Upper', None],
            country=["Norvane", "Norvane", "norvane", "岚洲", None],
        ),
        "transaction_lines": _generate_transaction_lines(rng),
        "stores": _generate_random_rows(
            rng,
            "store_id",
            [1, 2, 3],
            store_name=['The "Arcade", East'],
            country=["Norvane", None],
        ),
        "employees": _generate_random_rows(
            rng, "employee_id", [1, 2], store_id=[1, None]
        ),
        "discounts": _generate_random_rows(
            rng,
            "discount_id",
            range(10),
            start_date=[
                date(2024, 1, 1),
                date(2024, 3, 1),
                date(2024, 9, 1),
                date(2024, 11, 1),
                None,
            ],
            end_date=[
                date(2024, 1, 1),
                date(2024, 1, 1),
                date(2024, 4, 1),
                date(2024, 9, 30),
                None,
            ],
            category=CATEGORIES,
        ),
        "tuning_examples": examples,
        "model_outputs": outputs,
        "feedback_events": _generate_feedback_events(rng),
        "ab_assignments": _generate_random_rows(
            rng,
            "customer_id",
            [*range(1, 16), 2, 3, 4],
            variant_name=["control", "control", "model", "model", None],
        )
        + [{"customer_id": 40, "variant_name": "unseen"}],
    }
