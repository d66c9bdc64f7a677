"""Daily price tables: the incremental window, upserts and the merge of shard outputs.

Upserts on plain Parquet append rows and keep the last one per key; the
choice of row is a hash aggregate, so copies of a key combine map-side and
no key is gathered whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import keep_last

PRICE_KEY = ["security_id", "trade_date"]


def load_order() -> list:
    """Among rows of one key: the latest load wins, then a present close, then the greater close."""
    return [F.col("loaded_at"), F.col("close").isNotNull(), F.col("close")]


def current_prices(rows: DataFrame) -> DataFrame:
    """One row per (security, day): the latest load, ties to a non-null then greater close."""
    return keep_last(rows, PRICE_KEY, load_order())


def latest_date(prior: DataFrame) -> dt.date | None:
    """The latest trade date of a prior output (one value brought to the driver)."""
    return prior.agg(F.max("trade_date")).first()[0]


def incremental_window(
    source: DataFrame,
    prior: DataFrame | None,
    as_of: dt.date | str,
    overlap_days: int = 5,
    force: bool = False,
) -> DataFrame:
    """Source rows an incremental run must recompute.

    From the prior output's latest date less ``overlap_days`` calendar days
    up to ``as_of``; everything up to ``as_of`` when forced or when there is
    no prior output.  The bounds are literals, so the filter reaches the
    Parquet scan as pushed predicates.
    """
    upper = F.col("trade_date") <= F.lit(str(as_of)).cast("date")
    last = None if (force or prior is None) else latest_date(prior)
    if last is None:
        return source.filter(upper)
    lower = last - dt.timedelta(days=overlap_days)
    return source.filter((F.col("trade_date") >= F.lit(lower.isoformat()).cast("date")) & upper)


def upsert(prior: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Append fresh rows to the prior output and keep one row per (security, day).

    Fresh rows beat prior rows; among rows of one side the load order
    decides.  Rerunning with the same fresh rows changes nothing.
    """
    cols = fresh.columns
    tagged = fresh.withColumn("_fresh", F.lit(True))
    if prior is not None:
        tagged = tagged.unionByName(prior.select(*cols).withColumn("_fresh", F.lit(False)))
    return keep_last(tagged, PRICE_KEY, [F.col("_fresh"), *load_order()]).drop("_fresh")


def merge_shards(shards: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Merge shard outputs with the prior canonical table at lowest precedence.

    Keys found only in the prior keep their prior row, so a missing shard
    leaves its slice stale rather than empty.  ``from_prior`` says which rows
    came from the prior table.
    """
    cols = [c for c in shards.columns if c != "shard"]
    tagged = shards.select(*cols).withColumn("from_prior", F.lit(False))
    if prior is not None:
        tagged = tagged.unionByName(prior.select(*cols).withColumn("from_prior", F.lit(True)))
    return keep_last(tagged, PRICE_KEY, [~F.col("from_prior"), *load_order()])
