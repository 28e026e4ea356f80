"""Connected components by star contraction (Kiveris et al., Connected Components in MapReduce)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from matinee.execution import materialize
from matinee.operators.joins import join_summary, spread_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each edge must point from a ``node`` to a smaller ``root``. The smallest node of a component has
    no output row. The number of iterations is at most polylogarithmic, the edge count never grows,
    and no iteration collects all neighbours of a high-degree node in one task.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    unconverged_flags = endpoints.groupBy("end").agg(
        ((F.max("has_root") == 1) & (count("*") > 1)).alias("is")
    )
    return unconverged_flags.filter(col("is")).isEmpty()


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parent_roots = _min_roots(edges).withColumnRenamed("node", "root")
    return spread_join(edges, parent_roots, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, _min_roots(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
