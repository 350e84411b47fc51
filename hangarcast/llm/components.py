"""Connected components via large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from hangarcast.llm.frames import join_lookup, stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, the smallest connected id. Roots are omitted.

    The result can be passed back in with new edges. No step increases the row count, each iteration is
    checkpointed, and neighbours are only aggregated with `min`, so high-degree nodes cost no more than others.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("component"),
    )
    edges = edges.filter("node != component")
    while True:
        edges = stored(_large_star(_small_star(edges)).distinct(), "components")
        if _is_star_forest(edges):
            return edges


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. Nodes missing from `components` default to their own id."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges), "node")
    return edges_with_min.selectExpr(
        "IF(component = least, node, component) AS node", "least AS component"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "component"),
        "component",
        "left",
    )
    return edges_with_min.selectExpr("node", "coalesce(least, component) AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (id, as_child, as_parent)"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("sum(as_child) + max(as_parent) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
