"""Exact positions in a total order without sorting a hot group in one task.

Rows carry a value that is spread evenly over [0, 1).  The interval is cut
into equal cells; rows are numbered inside their cell, and the counts of the
earlier cells are added.  Cells hold about the same number of rows whatever
group they belong to, so a group with a third of all rows is spread as well
as the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 512
MAX_CELLS = 1 << 16  # offsets of one group are summed in one task


def with_positions(
    df: DataFrame, spread: str, order: Sequence[str], total: int, by: str | None = None
) -> DataFrame:
    """Add ``position`` (from 0, gapless) and ``group_rows`` within each ``by`` group.

    ``spread`` names the evenly spread value, ``order`` the columns that
    decide between equal values, ``total`` the number of rows of ``df``.
    ``df`` is read twice and should be a saved table.  Null groups count as
    one group.
    """
    cells = max(1, min(MAX_CELLS, total // ROWS_PER_CELL))
    group = [F.col(by)] if by else [F.lit(0)]
    placed = df.withColumn("_cell", F.least(F.floor(F.col(spread) * cells), F.lit(cells - 1)).cast("int")).withColumn(
        "_group", group[0]
    )
    earlier = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(F.col("_group").alias("_of"), F.col("_cell").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("group_rows", F.sum("_n").over(Window.partitionBy("_of")))
    )
    inside = Window.partitionBy("_group", "_cell").orderBy(spread, *order)
    return (
        placed.withColumn("_local", F.row_number().over(inside) - 1)
        .join(offsets, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_cell") == F.col("_at")))
        .withColumn("position", F.col("_before") + F.col("_local"))
        .drop("_cell", "_group", "_of", "_at", "_n", "_before", "_local")
    )
