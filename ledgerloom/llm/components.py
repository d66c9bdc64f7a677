"""Connected components of a large graph by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it is connected to) for every linked node.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with
    any repeats.  Each round every node takes the smallest label among its
    neighbours and then that label's own label, so long chains shorten by
    half and the number of rounds grows with the logarithm of the longest
    path.  Minimums are combined before the shuffle; no neighbourhood is ever
    gathered.  Labels only fall, so an unchanged sum ends the search.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    own = links.select("a", F.col("a").alias("b")).union(links.select("b", "b"))
    pairs = saved(both.union(own).distinct(), "component-links")
    labels = saved(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), "component-labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        near = (
            pairs.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        heads = labels.select(F.col("node").alias("head"), F.col("label").alias("further"))
        labels = saved(
            near.join(heads, F.col("near") == F.col("head")).select(F.col("a").alias("node"), F.col("further").alias("label")),
            "component-labels",
        )
