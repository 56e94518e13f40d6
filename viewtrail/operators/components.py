"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, whereas label propagation needs one iteration per hop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.operators.relational import join_aggregate
from viewtrail.session import checkpointed


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``input_edges`` has two columns of node IDs; edge direction and duplicates are ignored.
    """
    endpoints = input_edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = checkpointed(
        endpoints.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_aggregate(edges, min_neighbors, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_aggregate(edges, min_neighbors, ["node"])
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
