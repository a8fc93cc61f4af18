"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.session import store


def _nearest(links: DataFrame) -> DataFrame:
    """``links`` (src, dst) with the smallest id among each src and its neighbours as ``low``.

    The minima are written first, so that the join reads two plain shuffles and Spark can split the
    partition of a src with very many links.
    """
    lows = store(links.groupBy("src").agg(F.least("src", F.min("dst")).alias("low")), "components/lows")
    return links.join(lows, "src")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id that occurs in ``links`` (columns a and b; either order, repeats allowed).

    Returns ``id`` and ``component_id``, the smallest id that can be reached.  Every round moves links
    towards smaller ids and is written out; it ends when a round changes nothing, after a number of
    rounds that grows with the logarithm of the longest chain.
    """
    links = store(links.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
                  .where("src != dst").distinct(), "components/links")
    before = None
    while True:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _nearest(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        near = _nearest(large.where("src != dst").distinct())
        small = near.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(near.select("src", F.col("low").alias("dst")))
        links = store(small.where("src != dst").distinct(), "components/links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("dst").alias("id"), F.col("dst").alias("component_id")).distinct()
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component_id")).union(roots)
