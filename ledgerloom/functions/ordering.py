"""Order-dependent helpers that hold up under skewed keys.

``keep_last`` picks one row per key as a two-phase group limit (partial
before the shuffle, final after it), so every map task collapses its copies
of a key before the shuffle and a key holding a third of all rows never
lands whole in one task.  ``number_rows`` numbers rows in a
total order (optionally restarting per key) from a range-partitioned sort:
range partitioning splits a hot key across tasks, and the only data that
meets in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import col
from ledgerloom.session import run_folder


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``key``: the row whose ``order`` values are greatest.

    ``order`` is compared left to right with nulls lowest; the remaining
    columns break any tie, so the choice is deterministic and exact copies
    count as one row.  Unlike ``dropDuplicates`` it never keeps an arbitrary
    row.

    Planned as ``row_number() = 1``, which Spark runs as a partial group
    limit before the shuffle and a final one after it: every map task keeps
    only its best row per key, so a key holding a large share of the rows
    never arrives whole in one task.  ``extra`` maps names to aggregates
    over the whole group (such as a version count); with it the choice is a
    hash-partitioned aggregate of ``max(struct(order, row))`` instead, which
    also combines map-side.
    """
    if extra:
        ranked = F.struct(
            *[col(o).alias(f"_o{i}") for i, o in enumerate(order)],
            F.struct(*[F.col(c) for c in df.columns]).alias("_row"),
        )
        out = df.groupBy(*key).agg(
            F.max(ranked).alias("_best"), *[agg.alias(name) for name, agg in extra.items()]
        )
        return out.select("_best._row.*", *extra)
    ties = [F.col(f.name).desc_nulls_last() for f in df.schema.fields if f.name not in key and _orderable(f.dataType)]
    w = Window.partitionBy(*key).orderBy(*[col(o).desc_nulls_last() for o in order], *ties)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter(F.col("_keep_rank") == 1).drop("_keep_rank")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "row_number",
    start: int = 0,
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` within its ``by`` group.

    Positions run ``start, start + 1, ...`` without gaps.  ``order`` must be
    a total order (end it with a unique column) for the numbering to be
    repeatable.  Plan: one range shuffle on ``by + order`` with a fixed
    partition count, a per-partition count broadcast back (its size is the
    partition count), and for grouped numbering one aggregate of each group's
    first position, joined on (group, partition) so a hot group stays spread.
    """
    n = _partitions(df)
    sort_cols = [F.col(c) for c in by] + [col(o) for o in order]
    part = F.spark_partition_id()
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    placed_rows = ranged.withColumn("_part", part).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    # The counts and the numbered rows must come from one sort, and nothing
    # may outlive the call in the session's cache: write the rows once.
    path = run_folder(df.sparkSession, "numbered")
    placed_rows.write.parquet(path)
    tagged = df.sparkSession.read.schema(placed_rows.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    placed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_offset") + F.col("_local")
    )
    if not by:
        return placed.withColumn(name, F.col("_pos") + F.lit(start)).drop(
            "_part", "_local", "_offset", "_pos"
        )
    keys = [f"_k{i}" for i in range(len(by))]
    firsts = (
        placed.groupBy(*by, "_part")
        .agg(F.min("_pos").alias("_pfirst"))
        .withColumn("_first", F.min("_pfirst").over(Window.partitionBy(*by)))
        .select(*[F.col(b).alias(k) for b, k in zip(by, keys)], F.col("_part").alias("_fpart"), "_first")
    )
    cond = [F.col("_part") == F.col("_fpart")] + [
        F.col(b).eqNullSafe(F.col(k)) for b, k in zip(by, keys)
    ]
    out = placed.join(firsts, cond).withColumn(
        name, F.col("_pos") - F.col("_first") + F.lit(start)
    )
    return out.drop("_part", "_local", "_offset", "_pos", "_first", "_fpart", *keys)
