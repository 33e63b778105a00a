"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

_EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` has two integer columns, is undirected and may contain duplicates. The edge count never grows, the
    number of iterations is roughly logarithmic in the longest path, and no task collects a node's adjacency list.
    """
    node, root = F.col("node"), F.col("root")
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = materialize(directed_edges.filter(node != root).distinct())
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / _EDGES_PER_TASK),
    )
    edges = edges.coalesce(n_partitions)

    def aggregate_neighbours(df: DataFrame) -> DataFrame:
        stats = df.groupBy("node").agg(
            F.min("root").alias("least"), F.count("*").alias("degree")
        )
        return materialize(stats.coalesce(n_partitions))

    while True:
        node_stats = aggregate_neighbours(edges.union(edges.select("root", "node")))
        if node_stats.filter((F.col("least") < node) & (F.col("degree") > 1)).isEmpty():
            return edges

        # Link each node's larger neighbours to its neighbourhood minimum (large-star), then the smaller (small-star).
        joined = lookup_join(
            edges,
            node_stats.withColumnRenamed("node", "root"),
            "root",
            row_counts="degree",
        )
        large_star = joined.select("node", F.least("root", "least").alias("root"))
        star_stats = aggregate_neighbours(large_star)
        relinked_edges = lookup_join(
            large_star, star_stats, "node", row_counts="degree"
        ).select("root", "least")
        small_star = star_stats.select("node", F.col("least").alias("root")).union(
            relinked_edges
        )
        edges = materialize(
            small_star.filter(node != root).distinct().coalesce(n_partitions)
        )
