"""Incrementally maintain attributed impressions and daily experiment metrics from duplicated, out-of-order feedback.

A later event can reassign credit from one impression to another, which a stream-stream join cannot retract. Instead,
events are logged, and each batch recomputes attribution for its customer and product pairs, within a day of its event
time range. The allowed lateness bounds that range however long the stream has run, and files outside it are skipped
using their Parquet footer statistics.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from basketflow.operators.attribution import (
    ATTRIBUTION_WINDOW,
    OUTCOME_COLUMNS,
    ATTRIBUTION_KEYS,
    filter_attributable_events,
    attribute,
    outcome_rollup_exprs,
    with_rates,
)
from basketflow.operators.experiments import compute_daily_totals
from basketflow.operators.skew import HotKeys
from basketflow.session import run_concurrently
from basketflow.sources.batch_table import BatchTable, keep_all
from basketflow.sources.tables import SCHEMAS
from basketflow.streaming.upserts import UpsertTable, filter_by_batch_keys

ALLOWED_LATENESS = timedelta(hours=72)
IMPRESSIONS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, customer_id bigint, product_id bigint, slot int, click_count bigint, "
    "purchase_count bigint, revenue decimal(28,2)"
)
METRICS_SCHEMA = (
    "variant_name string, shown_on date, impressions bigint, clicked bigint, converted bigint, revenue decimal(28,2), "
    "click_through_rate double, conversion_rate double, revenue_per_recommendation double"
)


def _get_time_bounds(df: DataFrame) -> list[Column]:
    """Return the minimum and maximum ``ts`` as literals for predicate pushdown."""
    bounds = df.agg(F.min("ts").cast("string"), F.max("ts").cast("string")).first()
    return [lit(bound).cast("timestamp_ntz") for bound in bounds]


class StreamingAttribution(UpsertTable):
    """Maintains attributed ``impressions`` from an ``event_log``. Events past ``lateness`` go to ``late_events``."""

    def __init__(
        self, spark: SparkSession, base_dir: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(
            spark, f"{base_dir}/impressions", IMPRESSIONS_SCHEMA, ["event_id"]
        )
        self.spark = spark
        self.folder = base_dir
        self.lateness = lateness
        self.log = BatchTable(
            spark, f"{base_dir}/event_log", SCHEMAS["feedback_events"], keep_all
        )
        self.late = BatchTable(
            spark, f"{base_dir}/late_events", SCHEMAS["feedback_events"], keep_all
        )

    def merge(self, events: DataFrame) -> None:
        """Log one batch of events and upsert the impressions that it can affect."""

        def append_new_events(table: BatchTable, df: DataFrame) -> None:
            table.append(table.unseen(df, "event_id"))

        is_late = col("received_at") > col("ts") + lit(self.lateness)
        on_time = filter_attributable_events(events).filter(~is_late)
        late = events.filter(is_late)
        run_concurrently(
            self.spark,
            partial(append_new_events, self.log, on_time),
            partial(append_new_events, self.late, late),
        )
        self.follow(self.log, self._refreshed)

    def _refreshed(self, batch_id: int) -> DataFrame:
        new_events = self.log.read_batch(batch_id)
        (min_ts, max_ts), window = _get_time_bounds(new_events), lit(ATTRIBUTION_WINDOW)
        window_events = self.log.read(before=batch_id + 1).filter(
            col("ts").between(min_ts - window, max_ts + window)
        )
        # Impressions after the batch's last event cannot have changed, and the window may miss their clicks or purchases.
        return attribute(
            filter_by_batch_keys(window_events, new_events, ATTRIBUTION_KEYS),
            hot=HotKeys(window_events, *ATTRIBUTION_KEYS),
        ).filter(col("ts") <= max_ts)


class StreamingExperiment(UpsertTable):
    """Maintains ``daily_metrics`` per variant from a ``StreamingAttribution``. ``variants`` maps customers to variants."""

    def __init__(self, attribution: StreamingAttribution, variants: DataFrame):
        path = f"{attribution.folder}/daily_metrics"
        super().__init__(
            attribution.spark, path, METRICS_SCHEMA, ["variant_name", "shown_on"]
        )
        self.attribution = attribution
        self.variants = variants

    def merge(self, events: DataFrame) -> None:
        """Ingest one batch of events and upsert the metrics for the affected dates."""
        self.attribution.merge(events)
        self.follow(self.attribution.versions, self._refreshed)

    def _refreshed(self, batch_id: int) -> DataFrame:
        """Add the updated impressions to the stored totals and retract their previously counted versions."""
        impressions = self.attribution.versions
        updated = impressions.read_batch(batch_id)
        candidates = impressions.read(before=batch_id).filter(
            col("ts").between(*_get_time_bounds(updated))
        )
        superseded = self.attribution.newest(
            filter_by_batch_keys(candidates, updated, ["event_id"])
        )
        added = compute_daily_totals(updated, self.variants)
        removed = compute_daily_totals(superseded, self.variants)
        retractions = removed.withColumns(
            {outcome: -col(outcome) for outcome in OUTCOME_COLUMNS}
        )
        affected_dates = updated.select(to_date("ts").alias("shown_on"))
        stored = self.newest(
            filter_by_batch_keys(
                self.versions.read(before=batch_id), affected_dates, ["shown_on"]
            )
        ).select(added.columns)
        return with_rates(
            stored.union(added)
            .union(retractions)
            .groupBy(*self.keys)
            .agg(*outcome_rollup_exprs())
        )
