"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from doorstep.llm.corpus import store
from doorstep.operators.joins import join_null_safe


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node of its `component`.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. Each step is a per-node minimum with partial aggregation, plus a join whose skewed
    partitions Spark can split, so node degree is unbounded. Nodes with only self-loops are omitted.
    """
    edges_df = store(_orient_edges(edges_df, *edges_df.columns).distinct())
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        large_star_df = _with_min_neighbour(symmetric_df).filter("other > node")
        small_star_df = _with_min_neighbour(
            _orient_edges(large_star_df, "other", "least")
        )
        relinked_df = small_star_df.select(
            explode(array("node", "other")).alias("end"), "least"
        )
        edges_df = store(_orient_edges(relinked_df, "end", "least").distinct())
    roots_df = edges_df.select(col("other").alias("node"), "other").distinct()
    return edges_df.union(roots_df).toDF("node", "component")


def _orient_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("other"),
    ]
    return edges_df.filter(col(src_col) != col(dst_col)).select(endpoints)


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return join_null_safe(edges_df, min_neighbour_df, ["node"], "inner")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "other")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 AND degree > 1").isEmpty()
