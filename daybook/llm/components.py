"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a``, ``b``); a component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are.  The number
    of links never grows, and no node's neighbours are gathered in one place.
    """
    checkpoint_dir(links.sparkSession)
    links = (
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            links.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.*").where("a != b").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
