"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.llm.lookups import salted_left_join
from basketwave.sources.folders import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its connected component.

    Root nodes have no row of their own. Each step is materialized, so an executor failure recomputes at most one step.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    links = materialize(oriented_df.filter("node != root").distinct(), "links")
    steps = cycle([_large_star, _small_star])
    while not _has_converged(links):
        links = materialize(next(steps)(links).distinct(), "links")
    return links


def _get_min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = salted_left_join(
        links,
        _get_min_neighbors(links).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined_df = salted_left_join(links, _get_min_neighbors(links), ["node"], "root")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return True if every node that points to a root appears in exactly one edge."""
    endpoints_df = links.selectExpr(
        "inline(array(struct(node AS node, true AS points), struct(root AS node, false AS points)))"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1").alias("open"))
        .filter("open")
        .count()
        == 0
    )
