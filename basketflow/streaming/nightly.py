"""Update the live profiles with a scheduled batch job instead of a stream."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from basketflow.operators.dimensions import filter_lines_with_customer
from basketflow.session import fits_broadcast
from basketflow.sources.batch_table import BatchTable, CheckedKeys
from basketflow.sources.scratch import materialize, new_scratch_path
from basketflow.sources.sinks import write_table
from basketflow.streaming.purchases import LiveProfiles, get_arrival_and_id_bounds
from basketflow.streaming.upserts import MAX_RANGES

# Estimated cost of writing a Parquet row relative to reading it.
WRITE_COST_FACTOR = 5


def _get_last_load_date(history: BatchTable) -> date | None:
    """Return the latest load date in the most recent non-empty batch."""
    batches = (
        history.read_batch(batch_id)
        for batch_id in reversed(range(history.next_batch()))
    )
    return next(
        filter(None, (lines.agg(F.max("loaded_on")).first()[0] for lines in batches)),
        None,
    )


def _filter_to_buyers_if_cheaper(
    live_profiles: LiveProfiles, lines: DataFrame, buyer_count: int, wide_days: int
) -> LiveProfiles:
    """Filter the profiles to the buyers in ``lines`` if that is cheaper than ``wide_days`` full scans of the summaries."""
    if wide_days < 2 or buyer_count * (
        WRITE_COST_FACTOR + wide_days
    ) > live_profiles.people.count() * (wide_days - 1):
        return live_profiles
    buyers = materialize(
        filter_lines_with_customer(lines).select("customer_id").distinct(), "buyers"
    )
    # As long as one day's share of the buyers can be broadcast, daily scans cost no more than one full shuffle.
    adds_shuffle = not fits_broadcast(buyers) and fits_broadcast(
        buyers.sample(1 / wide_days)
    )
    return live_profiles if adds_shuffle else live_profiles.narrowed_to(lines, buyers)


def _reuse_check_if_no_duplicates(checked: CheckedKeys) -> CheckedKeys | None:
    """Return ``checked`` for reuse on subsets of its lines if it found no duplicates. Otherwise each needs its own."""
    return checked if checked.all_new else None


def merge_recent_days(live_profiles: LiveProfiles, lines: DataFrame, days: int) -> None:
    """Merge the last ``days`` load dates one at a time. They are read once, and dates without new lines are skipped.

    Older lines missing from the history, on the first run or after a long pause, are backfilled first as one batch.
    """
    (_, end_date, row_count), id_bounds = get_arrival_and_id_bounds(lines)
    if not row_count:
        return
    start_date = end_date - timedelta(days=days - 1)
    last_load_date = _get_last_load_date(live_profiles.history.lines)
    loaded_on, checked = col("loaded_on"), None
    if last_load_date is None:
        checked = _reuse_check_if_no_duplicates(
            live_profiles.history.check(lines, id_bounds)
        )
        live_profiles.merge(lines.filter(loaded_on < start_date), checked)
    elif last_load_date < start_date:
        live_profiles.merge(
            lines.filter((loaded_on >= last_load_date) & (loaded_on < start_date))
        )
    new_lines = live_profiles.history.unseen(
        lines.filter(loaded_on >= start_date), checked
    )
    new_lines = write_table(
        new_lines, new_scratch_path(lines.sparkSession, "new-lines"), ["loaded_on"]
    )
    buyer_counts_by_date = dict(
        new_lines.rollup("loaded_on").agg(count_distinct("customer_id")).collect()
    )
    buyer_count = buyer_counts_by_date.pop(None, 0)
    # Days with few buyers benefit from Parquet page skipping. Other days scan nearly all stored summaries.
    wide_days = sum(count > MAX_RANGES for count in buyer_counts_by_date.values())
    merge_target = _filter_to_buyers_if_cheaper(
        live_profiles, new_lines, buyer_count, wide_days
    )
    if checked is None and len(buyer_counts_by_date) > 1:
        checked = _reuse_check_if_no_duplicates(live_profiles.history.check(new_lines))
    for load_date in sorted(buyer_counts_by_date):
        merge_target.merge(new_lines.filter(loaded_on == load_date), checked)
    live_profiles.refresh()


def get_profile_changes_since_first_batch(live_profiles: LiveProfiles) -> DataFrame:
    """Return the current profiles with ``new_lines`` and ``change_type`` (inserted, updated or unchanged)."""
    first_batch = live_profiles.versions.read(
        before=min(live_profiles.versions.next_batch(), 1)
    )
    baseline = first_batch.select("customer_id", col("line_count").alias("old_lines"))
    old_lines = col("old_lines")
    change_type = (
        when(col("batch") == 0, "unchanged")
        .when(old_lines.isNull(), "inserted")
        .otherwise("updated")
    )
    change_columns = {
        "change_type": change_type,
        "new_lines": col("line_count") - coalesce(old_lines, lit(0)),
    }
    return (
        live_profiles.current()
        .join(baseline, "customer_id", "left")
        .withColumns(change_columns)
        .drop("old_lines")
    )
