"""Best-seller lists per segment, updated incrementally from the purchase stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketflow.operators.dimensions import SEGMENT_COLUMNS
from basketflow.operators.ordering import top_n_per_group
from basketflow.operators.popularity import count_lines_per_segment, best_seller_order
from basketflow.operators.sequences import LIST_LENGTH
from basketflow.operators.skew import HotKeys
from basketflow.sources.batch_table import BatchTable

BEST_SELLERS_SCHEMA = (
    "country string, age_group string, rank int, product_id bigint, line_count bigint"
)


class StreamingBestSellers:
    """Writes a full snapshot of the best-seller lists to ``best_sellers`` after every micro-batch.

    Running counts are kept in Spark's state store. They only increase, so each new list can be computed from the
    previous list and the updated counts: batch cost does not grow with the stream's age, and replays are idempotent.
    ``hot`` identifies the skewed customer keys, which cannot be detected from the stream itself.
    """

    def __init__(
        self, folder: str, products: DataFrame, customers: DataFrame, hot: HotKeys
    ):
        self.products = products
        self.people = customers
        self.hot = hot
        self.editions = BatchTable(
            products.sparkSession, f"{folder}/best_sellers", BEST_SELLERS_SCHEMA
        )

    def current(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.editions.read(start=max(self.editions.next_batch() - 1, 0))

    def sink(self, lines: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the lists from incoming purchase lines."""
        counts = count_lines_per_segment(lines, self.people, self.hot).dropna()
        return counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._publish(batch_df)
        )

    def _publish(self, updated_counts: DataFrame) -> None:
        in_catalog = updated_counts.join(self.products, "product_id", "left_semi")
        candidates = in_catalog.unionByName(self.current().drop("rank")).groupBy(
            *SEGMENT_COLUMNS, "product_id"
        )
        counts = candidates.agg(F.max("line_count").alias("line_count"))
        self.editions.append(
            top_n_per_group(counts, SEGMENT_COLUMNS, best_seller_order(), LIST_LENGTH)
        )
