"""The live purchase history, and the profiles, prompts and recommendations derived from it.

The same tables serve both streaming and nightly merges. Each batch aggregates only its own lines and merges the results
into its customers' stored summaries; past purchases are never reaggregated, and the history is never scanned. The
summaries are clustered by customer, so a small batch reads only the Parquet pages that contain its customers.
"""

from functools import lru_cache, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, isnull, lit

from basketflow.operators import profiles
from basketflow.operators.dimensions import (
    PRODUCT_DETAIL_COLUMNS,
    filter_lines_with_customer,
    with_product_columns,
)
from basketflow.operators.examples import render_purchase_bullets, with_prompt
from basketflow.operators.generation import TextGenerator, generate
from basketflow.operators.model_lists import backfill_recommendations
from basketflow.operators.popularity import BestSellers
from basketflow.operators.sequences import get_latest_lines
from basketflow.operators.skew import (
    HotKeys,
    SingleRouteKeys,
    aggregate_per_key,
    join_dimension,
)
from basketflow.session import (
    fits_broadcast,
    estimate_partition_count,
    run_concurrently,
)
from basketflow.sources.batch_table import (
    BatchTable,
    CheckedKeys,
    TableSnapshot,
    check_keys,
    keep_all,
)
from basketflow.sources.scratch import materialize
from basketflow.sources.tables import SCHEMAS
from basketflow.streaming.feeds import get_arrival_stats
from basketflow.streaming.upserts import (
    IdRanges,
    UpsertTable,
    catch_up,
    filter_by_batch_keys,
)

CUSTOMER_KEY = ["customer_id"]
INVOICE_KEY = ["customer_id", "invoice_id"]

LINES_SCHEMA = SCHEMAS["transaction_lines"]
HISTORY_SCHEMA = ", ".join(
    [LINES_SCHEMA, *(f"{column} string" for column in PRODUCT_DETAIL_COLUMNS)]
)
INVOICES_SCHEMA = "customer_id bigint, invoice_id string"
PREFERENCES_SCHEMA = "customer_id bigint, attribute string, value string, lines bigint"
PROFILES_SCHEMA = (
    "customer_id bigint, total_orders bigint, total_items bigint, total_spending decimal(28,2), "
    "first_purchase timestamp_ntz, last_purchase timestamp_ntz, line_items bigint, avg_order_value double, "
    "purchase_frequency_days double, favorite_category string, top_subcategories string, favorite_colors string, "
    "favorite_sizes string, gender string, age int, age_group string, city string, country string, line_count bigint"
)
PROMPTS_SCHEMA = (
    "customer_id bigint, line_count bigint, prompt string, "
    "recent array<struct<ts:timestamp_ntz,line_id:bigint,bullet:string>>"
)
RECOMMENDATIONS_SCHEMA = "customer_id bigint, picks array<struct<product_id:bigint,level:string,line_count:bigint>>, finished boolean"


def get_arrival_and_id_bounds(lines: DataFrame) -> tuple[tuple, tuple]:
    """Validate ``lines`` with ``get_arrival_stats`` and return those stats with the minimum and maximum line id."""
    # Every pass over a micro-batch decodes all its columns, so collect the id bounds during the validation pass.
    observation = Observation()
    observed = lines.observe(
        observation, F.min("line_id").alias("least"), F.max("line_id").alias("greatest")
    )
    return get_arrival_stats(observed, "transaction_lines"), (
        observation.get["least"],
        observation.get["greatest"],
    )


class PurchaseHistory:
    """Stores each purchase line exactly once: in ``history`` with its product details, or in ``unassigned_lines``."""

    def __init__(self, base_dir: str, products: DataFrame):
        self.spark = products.sparkSession
        self.folder = base_dir
        self.products = products
        self.lines = BatchTable(
            self.spark, f"{base_dir}/history", HISTORY_SCHEMA, keep_all
        )
        self.unassigned = BatchTable(
            self.spark, f"{base_dir}/unassigned_lines", LINES_SCHEMA, keep_all
        )

    def has_begun(self) -> bool:
        """Return whether the first batch has been written to both tables."""
        return self.lines.next_batch() > 0 and self.unassigned.next_batch() > 0

    def check(self, lines: DataFrame, id_bounds: tuple | None = None) -> CheckedKeys:
        """Check for duplicate ids within ``lines`` and against the stored lines. Pass ``id_bounds`` if known."""
        return check_keys(lines, "line_id", [self.lines, self.unassigned], id_bounds)

    def _unseen_parts(self, lines: DataFrame, checked: CheckedKeys) -> list[DataFrame]:
        lines_by_table = {
            self.lines: filter_lines_with_customer(lines),
            self.unassigned: lines.filter(isnull("customer_id")),
        }
        dedup_tasks = (
            partial(table.unseen, df, "line_id", repeats_are_rare=True, checked=checked)
            for table, df in lines_by_table.items()
        )
        return run_concurrently(self.spark, *dedup_tasks)

    def unseen(self, lines: DataFrame, checked: CheckedKeys | None = None) -> DataFrame:
        """Return the distinct lines whose id is not stored yet. See ``merge`` for ``checked``."""
        return DataFrame.unionByName(
            *self._unseen_parts(lines, checked or self.check(lines))
        )

    def merge(self, lines: DataFrame, checked: CheckedKeys | None = None) -> None:
        """Append one batch, dropping duplicates within it and lines whose id is already stored.

        The whole batch is rejected if any line has a null id or load date.

        Validated lines that are merged in several batches need only one ``check``; pass its result with each batch.
        """
        if checked is None:
            _, id_bounds = get_arrival_and_id_bounds(lines)
            checked = self.check(lines, id_bounds)
        assigned, unassigned = self._unseen_parts(lines, checked)
        enriched = with_product_columns(
            assigned,
            self.products,
            *PRODUCT_DETAIL_COLUMNS,
            hot=HotKeys(lines, "product_id"),
        )
        run_concurrently(
            self.spark,
            partial(self.lines.append, enriched),
            partial(self.unassigned.append, unassigned),
        )


class CustomerTable(UpsertTable):
    """A table with one row per customer, stored alongside the history it is derived from."""

    def __init__(
        self, history: PurchaseHistory, name: str, schema: str, clustered: bool = True
    ):
        super().__init__(
            history.spark, f"{history.folder}/{name}", schema, CUSTOMER_KEY, clustered
        )
        self.history = history
        self.excerpts: dict[str, TableSnapshot] = {}

    def _stored(self, table: BatchTable, before: int) -> DataFrame:
        return self.excerpts.get(table.path, table).read(before=before)

    def before(self, batch_id: int, buyers: IdRanges, num_partitions: int) -> DataFrame:
        """Return each buyer's latest row prior to ``batch_id``."""
        return self.newest(
            buyers.gather(self._stored(self.versions, batch_id), num_partitions)
        )


class LiveProfiles(CustomerTable):
    """Maintains lifetime ``profiles``. Ages are fixed by ``demographics``, so one purchase cannot change every row."""

    def __init__(self, history: PurchaseHistory, demographics: DataFrame):
        super().__init__(history, "profiles", PROFILES_SCHEMA)
        spark = history.spark
        base_dir = history.folder
        self.people = demographics
        self.tastes = BatchTable(
            spark,
            f"{base_dir}/taste_counts",
            PREFERENCES_SCHEMA,
            profiles.add_taste_counts,
            CUSTOMER_KEY,
        )
        self.invoices = BatchTable(
            spark,
            f"{base_dir}/invoices",
            INVOICES_SCHEMA,
            DataFrame.distinct,
            INVOICE_KEY,
        )
        # Stored batches are immutable, so downstream tables share one lookup of a batch's buyers and hot keys.
        self.buyers = lru_cache(maxsize=1)(self.buyers)
        self.hot_buyers = lru_cache(maxsize=1)(self.hot_buyers)
        self._new_totals = lru_cache(maxsize=1)(self._new_totals)

    def merge(self, lines: DataFrame, checked: CheckedKeys | None = None) -> None:
        """Add lines to the history and refresh the profiles of their customers."""
        self.history.merge(lines, checked)
        self.refresh()

    def refresh(self) -> None:
        """Apply pending history batches to the profiles, which can lag behind after an interrupted run."""
        source = self.history.lines
        # Totals materialized by a failed attempt were deleted with its scratch directory.
        self._new_totals.cache_clear()
        self.buyers.cache_clear()
        run_concurrently(
            self.history.spark,
            partial(catch_up, self.tastes, source, self._new_tastes, gathered=True),
            partial(catch_up, self.invoices, source, self._new_invoices, gathered=True),
        )
        self.follow(source, self._refreshed)

    def narrowed_to(self, lines: DataFrame, customers: DataFrame) -> "LiveProfiles":
        """Return a filtered view of these tables for merging only ``lines``, in several batches.

        ``customers`` must list each buyer once. Their stored rows are extracted in one pass, and each batch then reads
        only that snapshot.
        """
        self.refresh()
        ranges = IdRanges(lines, "customer_id")
        # A sort-merge join would sort all stored rows, most of which are dropped.
        customer_ids = (
            customers if fits_broadcast(customers) else customers.hint("shuffle_hash")
        )

        def filter_to_buyers(
            stored: DataFrame, *extra_columns: str, clustered: bool = True
        ) -> DataFrame:
            return join_dimension(
                ranges.narrow(stored, *extra_columns, clustered=clustered),
                customer_ids,
                CUSTOMER_KEY,
                "left_semi",
            )

        filtered_profiles = LiveProfiles(
            self.history,
            materialize(filter_to_buyers(self.people, clustered=False), "people"),
        )
        filtered_profiles.excerpts = {
            self.versions.path: TableSnapshot(self.versions, filter_to_buyers),
            self.tastes.path: TableSnapshot(self.tastes, filter_to_buyers),
            self.invoices.path: TableSnapshot(
                self.invoices, lambda stored: filter_to_buyers(stored, "invoice_id")
            ),
        }
        return filtered_profiles

    def buyers(self, batch_id: int) -> IdRanges:
        """Return the customer id ranges of a batch, backed by its invoices."""
        invoices = self.invoices.read_batch(batch_id)
        # Snapshots have few pages to skip, so they are filtered only to reduce shuffle size.
        use_filters = not (self.excerpts and fits_broadcast(invoices))
        return IdRanges(
            invoices,
            "customer_id",
            use_filters,
            self._new_totals(batch_id) if self._is_large(batch_id) else None,
        )

    def hot_buyers(self, batch_id: int) -> HotKeys:
        """Return the customers who account for a large share of a batch's lines."""
        return HotKeys(self.history.lines.read_batch(batch_id), "customer_id")

    def _new_tastes(self, batch_id: int) -> DataFrame:
        lines = self.history.lines.read_batch(batch_id)

        def count_range_partitioned(non_skewed: DataFrame) -> DataFrame:
            return profiles.taste_counts(
                non_skewed.repartitionByRange(
                    estimate_partition_count(lines), "customer_id"
                )
            )

        return self.hot_buyers(batch_id).route(
            lines, count_range_partitioned, profiles.taste_counts
        )

    def _new_invoices(self, batch_id: int) -> DataFrame:
        lines = self.history.lines.read_batch(batch_id)
        return (
            lines.select(INVOICE_KEY)
            .repartitionByRange(estimate_partition_count(lines), *INVOICE_KEY)
            .distinct()
        )

    def _is_large(self, batch_id: int) -> bool:
        return not fits_broadcast(self.history.lines.read_batch(batch_id))

    def _new_totals(self, batch_id: int) -> DataFrame:
        """Aggregate one batch per customer. A large batch's totals are materialized and reused as its buyer list."""
        lines = self.history.lines.read_batch(batch_id)
        totals = aggregate_per_key(
            lines, self.hot_buyers(batch_id), profiles.purchase_totals
        )
        return materialize(totals, "totals") if self._is_large(batch_id) else totals

    def _totals(self, batch_id: int, lines: DataFrame, buyers: IdRanges) -> DataFrame:
        batch_totals = self._new_totals(batch_id)
        stored = self.before(batch_id, buyers, estimate_partition_count(lines)).select(
            batch_totals.columns
        )
        invoices = buyers.narrow(self._stored(self.invoices, batch_id), "invoice_id")
        # Each batch stores an invoice once regardless of its line count, so hot key detection is unnecessary.
        no_hot_keys = SingleRouteKeys(HotKeys(invoices, *INVOICE_KEY), is_hot=False)
        # An invoice that began in an earlier batch would be double-counted, so subtract one order.
        overlapping_invoices = filter_by_batch_keys(
            invoices, buyers.batch, INVOICE_KEY, no_hot_keys
        )
        retractions = overlapping_invoices.distinct().select(
            "customer_id", lit(-1).alias("total_orders")
        )
        return profiles.merge_totals(
            stored.union(batch_totals).unionByName(
                retractions, allowMissingColumns=True
            )
        )

    def _refreshed(self, batch_id: int) -> DataFrame:
        lines = self.history.lines.read_batch(batch_id)
        buyers = self.buyers(batch_id)
        # Stored counts are pre-aggregated per batch, so even the most active customer has few rows.
        preferences = buyers.gather(
            self._stored(self.tastes, batch_id + 1), estimate_partition_count(lines)
        )
        favorites = profiles.compute_favorites(profiles.add_taste_counts(preferences))
        summaries = self._totals(batch_id, lines, buyers).join(
            favorites, "customer_id", "left"
        )
        return profiles.assemble_profiles(
            summaries,
            buyers.gather(
                self.people, estimate_partition_count(lines), clustered=False
            ),
        )


class LivePrompts(CustomerTable):
    """Maintains ``prompts``. Each batch directory contains only the updated prompts, ready for inference."""

    def __init__(self, live_profiles: LiveProfiles):
        super().__init__(live_profiles.history, "prompts", PROMPTS_SCHEMA)
        self.profiles = live_profiles

    def merge(self, lines: DataFrame) -> None:
        """Add lines to the history and refresh the profiles and prompts of their customers."""
        self.profiles.merge(lines)
        self.follow(self.profiles.versions, self._refreshed, gathered=True)

    def _refreshed(self, batch_id: int) -> DataFrame:
        lines = self.history.lines.read_batch(batch_id)
        hot_keys = self.profiles.hot_buyers(batch_id)
        new_lines = hot_keys.route(
            lines, keep_all, lambda skewed: get_latest_lines(skewed).drop("rank")
        )
        # A customer's latest five lines are among their previous five and the new lines, even with late-arriving data.
        previous_prompts = self.before(
            batch_id, self.profiles.buyers(batch_id), estimate_partition_count(lines)
        )
        bullets = previous_prompts.select("customer_id", inline("recent")).union(
            hot_keys.gather(render_purchase_bullets(new_lines))
        )
        prompts = with_prompt(self.profiles.versions.read_batch(batch_id), bullets)
        return prompts.select("customer_id", "line_count", "prompt", "recent")


class LiveRecommendations(CustomerTable):
    """Maintains ``recommendations``, padding short lists with best sellers. ``finished`` is false for truncated output."""

    def __init__(
        self,
        live_prompts: LivePrompts,
        generator: TextGenerator,
        best_sellers: BestSellers,
    ):
        super().__init__(
            live_prompts.history,
            "recommendations",
            RECOMMENDATIONS_SCHEMA,
            clustered=False,
        )
        self.prompts = live_prompts
        self.generator = generator
        self.best = best_sellers

    def merge(self, lines: DataFrame) -> None:
        """Add lines to the history and regenerate recommendations for their customers."""
        self.prompts.merge(lines)
        self.follow(self.prompts.versions, self._refreshed)

    def _refreshed(self, batch_id: int) -> DataFrame:
        prompts = self.prompts.versions.read_batch(batch_id).select(
            "customer_id", "prompt"
        )
        responses = materialize(
            generate(prompts, "customer_id", self.generator).drop("prompt"), "answers"
        )
        customers = self.prompts.profiles.versions.read_batch(batch_id)
        recommendations = backfill_recommendations(
            customers, responses, self.history.products, self.best
        )
        return recommendations.join(
            responses.select("customer_id", "finished"), "customer_id"
        )
