"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewire.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of comparable nodes; direction, repeats and loops
    do not matter, and rows with a null are left out.  Returns ``node, root``
    for each node that has a link to another one, the root itself included.

    Alternating star contraction: each node first hands its larger neighbours,
    then its smaller ones, to the smallest neighbour it knows.  The number of
    links never grows and the rounds needed grow with the logarithm of the
    longest path.
    """
    a, b = links.columns
    stars = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    before = None
    while (state := _state(stars)) != before:
        before = state
        stars = saved(_hand_smaller(_hand_larger(stars)))
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def _hand_larger(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
        .distinct()
    )


def _hand_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = (
        stars.join(least, "node")
        .where(F.col("root") != F.col("least"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
    )
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()
