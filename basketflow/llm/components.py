"""Connected components of a graph of links between documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from basketflow.llm.steps import stored
from basketflow.operators.skew import join_dimension
from basketflow.sources.scratch import materialize


@stored
def _shortcut(links: DataFrame) -> DataFrame:
    """Run one round: make each node's smallest neighbor its parent, then rewire each edge to its endpoints' parents."""
    parents_df = materialize(
        links.groupBy("larger").agg(F.min("smaller").alias("parent")), "parents"
    )
    joined_df = join_dimension(
        join_dimension(links, parents_df, "larger"),
        parents_df.toDF("smaller", "other_parent"),
        "smaller",
    )
    src = when(col("parent") == col("smaller"), col("larger")).otherwise(col("parent"))
    dst = coalesce("other_parent", "smaller")
    changed = (src != col("larger")) | (dst != col("smaller"))
    edges_df = joined_df.select(greatest(src, dst), least(src, dst), changed).toDF(
        "larger", "smaller", "moved"
    )
    return edges_df.groupBy("larger", "smaller").agg(F.max("moved").alias("moved"))


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for every linked document except the root of each component.

    The root is the document with the smallest id, which is also the component id. ``links`` is a materialized table of
    (larger, smaller) ids. Hooking and pointer jumping (Liu and Tarjan, 2019) repeat until every component is a star.
    The number of rounds is roughly logarithmic in the length of the longest path.
    """
    while True:
        contracted_df = _shortcut(links)
        links = contracted_df.filter(col("larger") != col("smaller")).select(
            "larger", "smaller"
        )
        if not contracted_df.filter("moved").count():
            return links.toDF("doc_id", "component_id")
