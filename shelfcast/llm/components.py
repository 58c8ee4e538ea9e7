"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links ``node > root``, each node's neighbours led to the smallest of them.

    Both joins sort and merge on the executors.  Broadcasts would pass through the driver, which
    holds those of all passes until it collects garbage.
    """
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    larger = (both.where("root > node").join(least.hint("merge"), "node")
              .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
    least = larger.groupBy("node").agg(F.min("root").alias("least"))
    smaller = larger.join(least.hint("merge"), "node")
    return (smaller.select("node", F.col("least").alias("root"))
            .union(smaller.where("root > least").select("root", "least")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots, the smallest of their components.

    ``links`` has two columns of one type.  Each pass first leads a node's larger neighbours,
    then its smaller ones, to the smallest neighbour, which halves distances, until nothing
    changes.  Each pass is stored, so a lost executor costs at most the present one.
    """
    a, b = links.columns
    links = cut_lineage(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = F.struct(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    before = links.select(state).first()[0]
    while before[0]:
        links = cut_lineage(_towards_smallest(links))
        after = links.select(state).first()[0]
        if after == before:
            break
        before = after
    return links
