"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored


def _stars(links: DataFrame, smaller: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    With `smaller`, a node hands over itself and its smaller neighbours, else
    its larger ones. No pair of neighbours is ever formed.
    """
    if smaller:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = ends.join(least, "a")
    if smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node with a link: the root is the smallest node that it reaches.

    `links` has two long columns `a` and `b`. Alternating stars over larger and
    smaller neighbours shorten all paths until every node is linked to its root
    alone, in about as many rounds as the logarithm of the number of nodes.
    """
    state, links = None, stored(links.filter("a != b").distinct())
    while True:
        links = stored(_stars(_stars(links, smaller=False), smaller=True))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
