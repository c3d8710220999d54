"""Connected components of an edge list, computed with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerlift.operators.joins import lookup_join
from ledgerlift.runtime import materialize, scratch_scope


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable id.

    The root (smallest id) of each component is omitted. Each iteration makes every node's smallest
    neighbour its parent, shortcuts to the grandparent, and rewires the remaining edges to their
    endpoints' parents (Liu and Tarjan, 2019). Paths shrink geometrically and the edge list never
    grows.
    """
    with scratch_scope() as persist_result:
        oriented_df = materialize(
            _orient_edges(edges_df.toDF("a", "b").withColumn("moved", lit(True)))
        )
        while True:
            min_neighbours_df = oriented_df.groupBy("node").agg(
                F.min("lower").alias("component")
            )
            if oriented_df.filter("moved").isEmpty():
                return persist_result(min_neighbours_df)
            parents_df = materialize(min_neighbours_df)
            joined_df = lookup_join(
                oriented_df, parents_df.toDF("node", "parent"), ["node"], "inner"
            )
            joined_df = lookup_join(
                joined_df, parents_df.toDF("lower", "above"), ["lower"], "left"
            )
            rewired_df = joined_df.selectExpr(
                "IF(lower = parent, node, parent) AS a",
                "coalesce(above, lower) AS b",
                "lower != parent OR above IS NOT NULL AS moved",
            )
            oriented_df = materialize(_orient_edges(rewired_df))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_exprs = "greatest(a, b) AS node", "least(a, b) AS lower"
    return edges_df.filter("a != b").selectExpr(*endpoint_exprs, "moved")
