"""How fresh the pipeline's tables are, and what went wrong on their latest day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARDS = 6


def freshness(rows: DataFrame, source: str, day: Column, as_of: dt.date | str, problems: Column | None = None, without: int = 0) -> DataFrame:
    """One row: the number of ``rows``, their latest ``day`` up to ``as_of`` and that day's ``problems``.

    ``problems`` is an aggregate over the rows of a day, and ``without`` what
    it is if there is no such day; both are 0 by default.  The table is read
    once, for the columns named, and grouped by day, so little is shuffled.  An
    empty table has its row too.
    """
    until = F.lit(str(as_of)).cast("date")
    days = rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), (problems if problems is not None else F.lit(0)).cast("bigint").alias("problems"))
    current = F.when(F.col("day") <= until, F.col("day"))
    return days.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.max(current).alias("latest"), F.max_by("problems", current).alias("problems")
    ).select(
        F.lit(source).alias("source"),
        "n_rows",
        "latest",
        F.datediff(until, "latest").alias("age_days"),
        F.when(F.col("latest").isNull(), F.lit(without)).otherwise(F.col("problems")).cast("bigint").alias("problems"),
    )


def missing_shards(shard: str = "shard") -> Column:
    """How many of the shards 0 to 5 have no row."""
    seen = F.bit_or(F.when(F.col(shard).between(0, SHARDS - 1), F.expr(f"shiftleft(1, {shard})")).otherwise(0))
    return SHARDS - F.bit_count(seen)


def with_staleness(report: DataFrame, max_age: int) -> DataFrame:
    """Mark tables whose latest day is more than ``max_age`` days old or missing."""
    stale = F.col("latest").isNull() | (F.col("age_days") > max_age)
    return report.select("source", "n_rows", "latest", "age_days", stale.alias("stale"), "problems")
