"""Connected components for graphs that may have long paths and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Uses the connect, shortcut and alter steps from Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019). Each iteration halves the paths to the roots and
    never adds an edge, so the number of iterations is logarithmic in the path length.
    Each iteration is materialized to shared storage, and its joins salt high-degree nodes.
    """
    links = (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .withColumn("moved", lit(True))
    )
    while True:
        links = materialize(links, "links")
        if links.filter("moved").isEmpty():
            return links.select(col("high").alias("node"), col("low").alias("root"))
        links = _move_towards_roots(links)


def _move_towards_roots(links: DataFrame) -> DataFrame:
    """Run one iteration. A node's parent is its smallest neighbour, or itself if all are larger.

    The edge from a node to its parent is shortcut to the grandparent. Any other edge is replaced
    by an edge between the parents of its endpoints.
    """
    parents = links.groupBy("high").agg(F.min("low"))
    with_parents = lookup(
        links, parents.toDF("high", "high_parent"), "high", spread_by="low"
    )
    with_parents = lookup(
        with_parents,
        parents.toDF("low", "low_parent"),
        "low",
        spread_by="high",
        sample_from=links,
    )

    is_parent_edge = col("low") == col("high_parent")
    new_src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    new_dst = coalesce("low_parent", "low")
    return (
        with_parents.filter(new_src != new_dst)
        .select(
            greatest(new_src, new_dst).alias("high"),
            least(new_src, new_dst).alias("low"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
