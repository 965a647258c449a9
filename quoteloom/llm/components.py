"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.rows import written


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node (only the larger, or only the smaller ones) to its smallest one.

    The smallest ones are written first: Spark splits the links of a node that
    has very many only if no aggregation runs in the same stage as the join.
    """
    if larger:
        both = links.unionByName(links.select(F.col("right").alias("left"), F.col("left").alias("right")))
        smallest = written(both.groupBy("left").agg(F.least(F.min("right"), F.col("left")).alias("root")), "components")
        hooked = both.where("right > left").join(smallest, "left").select(F.col("right"), F.col("root").alias("left"))
    else:
        smallest = written(links.groupBy("right").agg(F.min("left").alias("root")), "components")
        joined = links.join(smallest, "right")
        hooked = (joined.select(F.col("left").alias("right"), F.col("root").alias("left"))
                  .unionByName(joined.select("right", F.col("root").alias("left"))))
    return hooked.where("left < right").select("left", "right")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is either only a center (``left``) or tied to exactly one."""
    ends = links.select(F.col("right").alias("node"), F.lit(1).alias("tied")).unionByName(
        links.select(F.col("left").alias("node"), F.lit(0).alias("tied")))
    nodes = ends.groupBy("node").agg(F.sum("tied").alias("ties"), F.min("tied").alias("least"))
    return nodes.agg(F.count_if(F.col("ties") > F.col("least"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component: columns ``node`` and ``component``, the smallest node in it.

    ``links`` has columns ``left`` and ``right`` of type long; it is read more
    than once, so it should be a written table.  Links are re-tied to ever
    smaller nodes until each component is a star; the number of steps grows with
    the logarithm of the longest chain, and only a count reaches the driver.
    """
    links = links.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).where("left < right")
    while True:
        links = written(_hook(links, True).distinct(), "components")
        links = written(_hook(links, False).distinct(), "components")
        if _are_stars(links):
            return links.select(F.col("right").alias("node"), F.col("left").alias("component")).unionByName(
                links.select(F.col("left").alias("node"), F.col("left").alias("component")).distinct())
