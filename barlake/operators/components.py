"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and a node's
neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from barlake.operators.joins import null_safe_join
from barlake.sources.workspace import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Root nodes have no row of their own in the output.
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    graph = graph.filter(col("node") != col("root")).distinct()
    while True:
        graph = pin(_small_star(_large_star(graph)))
        if _has_converged(graph):
            return graph


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: a node pointing to a root has no other edge."""
    undirected = edges.unionByName(edges.toDF("root", "node"))
    nodes = undirected.groupBy("node").agg(
        count("*").alias("links"), F.min("root").alias("least")
    )
    return not nodes.filter((col("least") < col("node")) & (col("links") > 1)).count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(edges, of="root")
    return with_min.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    endpoints = explode(array("node", "root")).alias("node")
    relinked = _with_min_neighbour(edges, of="node").select(
        endpoints, col("least").alias("root")
    )
    return relinked.filter(col("node") != col("root")).distinct()


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    """Add the minimum neighbour of each edge's ``of`` endpoint, or null if none is smaller.

    The null-safe join reshuffles the aggregate, which lets AQE split the skewed partitions of
    high-degree nodes.
    """
    min_neighbours = edges.groupBy(col("node").alias(of)).agg(
        F.min("root").alias("least")
    )
    return null_safe_join(edges, min_neighbours, [of], "left")
