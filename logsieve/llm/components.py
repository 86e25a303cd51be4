"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.tables import written


def _pull_up(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one (itself included)."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _pull_in(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, root``.

    ``links`` has two columns of one ordered type; direction, repeats and loops
    do not matter, and links with a null are left out.  Nodes without a link to
    another node are not in the result.  The graph is rewritten until every node
    hangs on the root of its component, which takes a number of rounds that
    follows the logarithm of the longest path.  Each round is written to the
    shared folder.
    """
    a, b = links.columns
    links = written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = after
        links = written(_pull_in(_pull_up(links)), "links")


def named_components(first: DataFrame, roots: DataFrame) -> DataFrame:
    """The smallest ``first`` of each fingerprint's component, as ``fingerprint, component_id``.

    ``first`` has ``fingerprint, first`` and ``roots`` has ``fingerprint, root`` for
    those that are linked.  Both sides of the last join are written tables, so
    Spark can split a component that holds most of the fingerprints.
    """
    rooted = written(first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    names = written(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    return rooted.join(names, "root").select("fingerprint", "component_id")
