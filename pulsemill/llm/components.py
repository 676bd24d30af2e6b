"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, least

from pulsemill.operators.combine import measure, salted_join
from pulsemill.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked non-root `node` to its `root`, the smallest node id in its component.

    `links` has two columns of numeric node ids. Edges point from the larger id to the smaller and
    are rewired towards the roots until convergence. The edge count never grows, and no step
    collects all of a node's neighbours in one task.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "parent"
    )
    edges, can_broadcast = measure(
        links.select(*endpoints).filter("node != parent").distinct()
    )

    def join_min_parent(df: DataFrame, join_key: str, salt_column: str) -> DataFrame:
        min_parents = df.groupBy("node").agg(F.min("parent")).toDF(join_key, "least")
        if can_broadcast:
            return df.join(broadcast(min_parents), join_key, "left")
        return salted_join(df, min_parents, [join_key], salt_column, "left")

    while True:
        # Small star: keep each node's minimum parent and link its other parents to that minimum.
        small_star = join_min_parent(edges, "node", "parent").selectExpr(
            "if(parent = least, node, parent) AS node",
            "least AS parent",
            "parent != least AS moved",
        )
        # Large star: link each node to its parent's minimum parent.
        large_star = join_min_parent(
            materialize(small_star), "parent", "node"
        ).selectExpr(
            "node",
            "coalesce(least, parent) AS parent",
            "moved OR least IS NOT NULL AS moved",
        )
        edges = materialize(
            large_star.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.selectExpr("node", "parent AS root")
