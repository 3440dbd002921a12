"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import shared_folder


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked vertex once, as (vertex, root): the smallest vertex it reaches.

    Links are rewired in rounds: every vertex first hands its larger neighbours,
    then its smaller ones, to the smallest vertex it knows, until each component
    is a star.  Rounds grow with the logarithm of a component's size.  Minima are
    combined before each shuffle, and a vertex with very many links is joined as
    a plain inner join, which Spark splits at run time.

    NULL ends, links of a vertex to itself and repeated links have no effect;
    no links give no rows.
    """
    spark = links.sparkSession
    shared_folder(spark)
    low, high = F.least(a, b), F.greatest(a, b)
    edges = (
        links.where(F.col(a) != F.col(b)).select(high.alias("v"), low.alias("u")).distinct().checkpoint()
    )
    state = _fingerprint(edges)
    while True:
        edges = _towards_smaller(_towards_larger(edges)).distinct().checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("v").alias("vertex"), F.col("u").alias("root")).union(
                edges.select("u", "u").distinct()
            )


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes; equal for equal edge sets."""
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
    )


def _towards_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex next to it."""
    both = edges.select("v", "u").union(edges.select("u", "v"))
    smallest = both.groupBy("v").agg(F.min("u").alias("m"))
    return (
        both.join(smallest, "v")
        .where(F.col("u") > F.col("v"))
        .select(F.col("u").alias("v"), F.least("m", "v").alias("u"))
    )


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("v").agg(F.min("u").alias("m"))
    moved = edges.join(smallest, "v").where(F.col("u") != F.col("m")).select(F.col("u").alias("v"), F.col("m").alias("u"))
    return moved.union(smallest)
