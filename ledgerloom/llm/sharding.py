"""Proportional stratified interleaving of rows into training shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.ranks import with_positions
from ledgerloom.llm.saved import saved

HASHABLE = ("tinyint", "smallint", "int", "bigint", "string", "double", "float", "boolean", "date", "timestamp", "binary")


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def interleave_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards that all match the mixture of sources.

    Rows are put in a seeded random order within their source and get their
    fractional rank there, (rank + 1/2) / rows of the source.  Sorted by that
    fraction the sources interleave in proportion, and the sequence is cut
    into runs whose lengths differ by one row at most.  A shard's share of a
    source therefore differs from the source's share of all rows by about one
    row.

    Returns the columns of ``rows`` with ``shard`` and ``slot`` (the place in
    the shard, gapless from 0), which replace columns of the same names.
    Every row is placed once: rows without a source form a source of their
    own, repeated rows and null keys are rows like any other.  An empty table
    gives an empty result.  Pass only the columns that the result needs: they
    are shuffled twice.
    """
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    hashable = [F.col(c) for c, kind in rows.dtypes if c in keep and kind in HASHABLE]
    narrow = saved(
        rows.select(
            F.struct(*keep).alias("row"),
            F.col(source).alias("stratum"),
            unit_interval(F.xxhash64(F.lit(seed), F.col(key))).alias("draw"),
            F.xxhash64(F.lit(seed), *hashable).alias("tie"),
        ),
        "shards-drawn",
    )
    total = narrow.count()
    ranked = saved(
        with_positions(narrow, "draw", ["tie"], total, by="stratum").select(
            "row",
            "tie",
            ((F.col("position") * 2 + 1) / (F.col("group_rows") * 2)).alias("fraction"),
            F.xxhash64(F.lit(seed), F.col("stratum")).alias("stratum_order"),
        ),
        "shards-ranked",
    )
    placed = with_positions(ranked, "fraction", ["stratum_order", "tie"], total)
    # Shard s starts at position ceil(s * total / shards).
    shard = F.expr(f"position * {shards} div group_rows")
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*",
        "shard",
        (F.col("position") - F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")).alias("slot"),
    )
