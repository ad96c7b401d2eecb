"""Connected components of an edge list, computed by star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.keyed import aggregate_for_skew_join
from tradeloom.session import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node reachable from it, as ``component``.

    ``pairs`` has two columns of node IDs. The smallest node of each component gets no output row.

    Large-star and small-star steps alternate until every component is a star, which takes a number
    of rounds polylogarithmic in the size of the largest component. Each step computes a minimum
    with map-side aggregation and joins it back, so Spark's skew join handles high-degree nodes.
    """
    edges = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns)).toDF(
        "node", "lower"
    )
    edges = checkpoint(edges.where(F.col("node") != F.col("lower")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(edges, "node", least=F.min("lower")).toDF(
        "lower", "least"
    )
    joined = edges.join(min_neighbours, "lower", "left")
    return joined.select("node", F.coalesce("least", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = aggregate_for_skew_join(edges, "node", least=F.min("lower"))
    source = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    return edges.join(min_neighbours, "node").select(
        source.alias("node"), F.col("least").alias("lower")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_greater", "end")
    )
    is_internal = (F.max("is_greater") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_internal.alias("is_inner"))
        .where("is_inner")
        .count()
        == 0
    )
