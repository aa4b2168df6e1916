"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from shelfpulse.llm.joins import with_hash_join_hint
from shelfpulse.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Roots get no row of their own.

    ``edges`` has two columns of the same orderable type. Self-loops, duplicate edges and edges
    with a null endpoint are ignored. The number of iterations is logarithmic in the size of the
    largest component. Each step aggregates a minimum and joins it back, so no task has to collect
    the neighbours of a high-degree node.
    """
    src, dst = map(col, edges.columns)
    links = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        links = stage(links.distinct(), "links")
        n_nodes, n_unconverged = _count_nodes(links)
        if not n_unconverged:
            return links
        links = _small_star(_large_star(links, n_nodes), n_nodes)


def _count_nodes(links: DataFrame) -> tuple[int, int]:
    """Return the total node count and the number of nodes that have not converged.

    A node has not converged if it has a root and another link, since a star's leaves have only one.
    """
    endpoints = links.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_leaf") == 1) & (count("*") > 1)).alias("open")
    )
    return nodes.agg(count("*"), count_if("open")).first()


def _large_star(links: DataFrame, n_nodes: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = links.join(with_hash_join_hint(min_neighbours, n_nodes), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame, n_nodes: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        links.join(with_hash_join_hint(min_neighbours, n_nodes), "node")
        .select(relinked_node, "least")
        .toDF("node", "root")
    )
