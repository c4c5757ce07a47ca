"""Tests for exactly-once ingestion into the live tables of purchases delivered without line IDs or load dates."""

from datetime import date

import pytest

from basketflow.operators.deliveries import DeliveryMetadata
from basketflow.plans import live
from basketflow.sources.tables import InputError, read_table
from tests.made_up import write_tables
from tests.support import settings
from tests.test_preparation_run import FILES

HEADER = FILES["transactions"].splitlines()[0]
# Two identical lines that match a stored line and extend its invoice, plus a new buyer who advances the as-of date by a year.
LATER_DELIVERY_LINES = ["B,1,10,2024-03-01 10:00:00,M,1,45.00,45.00"] * 2 + [
    "H,4,14,01.07.2025,L,1,900.00,900.00"
]
CUSTOM_DATE_DELIVERY = DeliveryMetadata(date_formats=("dd.MM.yyyy", "yyyy-MM-dd HH:mm"))


@pytest.mark.parametrize(
    "job", [live.streaming_profiles, live.profile_upsert, live.import_deliveries]
)
@pytest.mark.parametrize("line", [{"line_id": 1}, {"loaded_on": date(2024, 1, 1)}])
def test_live_jobs_reject_lines_missing_id_or_load_date(spark, tmp_path, job, line):
    with pytest.raises(InputError, match="lack line_id or loaded_on"):
        job(
            spark, write_tables(tmp_path, transaction_lines=[line | {"customer_id": 1}])
        )
