"""Market-data jobs: prices, returns, indices, spreads, links, fundamentals and factors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators import factors, linking, market, prices
from ledgerloom.plans.audit import panels
from ledgerloom.plans.planning import companies
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versions import current_parts, publish, publish_parts, read_parts

PRICE_COLUMNS = [
    "security_id", "trade_date", "ticker", "high", "low", "close", "volume", "shares_out", "loaded_at",
]


def current_prices(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The price table as an upsert of every load would leave it: one row per (security, day).

    ``columns`` prunes the scan to what a job needs (the key, load time and
    close are always kept, since they decide which load wins).
    """
    rows = read_table(spark, root, "daily_prices")
    if columns:
        keep = ["security_id", "trade_date", "loaded_at", "close"]
        rows = rows.select(*keep, *[c for c in columns if c not in keep])
    return prices.current_prices(rows)


def daily(spark: SparkSession, root: str) -> DataFrame:
    return market.security_returns_daily(current_prices(spark, root, ["shares_out"]))


def monthly(spark: SparkSession, root: str) -> DataFrame:
    return market.security_returns_monthly(daily(spark, root))


def security_returns_daily_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return daily(spark, root)


def security_returns_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return monthly(spark, root)


def market_returns_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily and monthly market returns, written as two tables and returned together."""
    prepare(spark)
    folder = folder or run_folder(spark, "market_returns")
    d = daily(spark, root).cache()
    out = market.market_returns(d, market.security_returns_monthly(d))
    paths = [publish(out.filter(F.col("freq") == freq), f"{folder}/{freq}") for freq in ("daily", "monthly")]
    d.unpersist()
    return spark.read.parquet(paths[0]).unionByName(spark.read.parquet(paths[1]))


def high_low_spread_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Recompute the monthly spread table in full, write it and return it."""
    prepare(spark)
    folder = folder or run_folder(spark, "high_low_spread")
    return spark.read.parquet(publish(market.high_low_spread(current_prices(spark, root, ["high", "low"])), folder))


def size_breakpoints_approx_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return market.size_breakpoints_approx(monthly(spark, root), read_table(spark, root, "securities"))


def security_crosswalk_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Recompute the crosswalk in full (the first job of a nightly chain), write and return it."""
    prepare(spark)
    folder = folder or run_folder(spark, "security_crosswalk")
    crosswalk = linking.security_crosswalk(read_table(spark, root, "securities"), companies(spark, root))
    return spark.read.parquet(publish(crosswalk, folder))


def link_estimates_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    prepare(spark)
    folder = folder or run_folder(spark, "link_estimates")
    links = linking.link_estimates(read_table(spark, root, "estimates"), read_table(spark, root, "securities"))
    return spark.read.parquet(publish(links, folder))


def annual_panel(spark: SparkSession, root: str) -> DataFrame:
    return panels(spark, root).filter(F.col("family") == "annual")


def fundamentals(spark: SparkSession, root: str, **params) -> DataFrame:
    return linking.monthly_fundamentals(annual_panel(spark, root), **params)


def monthly_fundamentals_job(spark: SparkSession, root: str, **params) -> DataFrame:
    prepare(spark)
    return fundamentals(spark, root, **params)


def signal_master_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build the daily master table, write it and return it."""
    prepare(spark)
    folder = folder or run_folder(spark, "signal_master")
    master = linking.signal_master(daily(spark, root), read_table(spark, root, "securities"), fundamentals(spark, root))
    return spark.read.parquet(publish(master, folder))


def size_value_factors_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return factors.size_value_factors(monthly(spark, root), read_table(spark, root, "securities"), annual_panel(spark, root))


def q_factors_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return factors.q_factors(monthly(spark, root), read_table(spark, root, "securities"), annual_panel(spark, root))


def read_output(spark: SparkSession, path: str) -> DataFrame | None:
    """A job's own prior output, or None on its first run."""
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def price_upsert_run(
    spark: SparkSession,
    source: DataFrame,
    output: str,
    as_of: dt.date | str,
    overlap_days: int = 5,
    force: bool = False,
) -> list[str]:
    """One incremental run of the daily-price job; returns the months it wrote.

    Reads the latest date of the job's own prior output, selects the source
    window to recompute, and upserts it into the months that the window
    touches.  Only those are read and written anew; older months stay where
    they are.  The prior output stays in force until the new months are
    complete, so a failed run leaves the table as it was.
    """
    prepare(spark)
    months = current_parts(spark, output)
    newest = read_parts(spark, output, [max(months)]) if months else None
    fresh = prices.incremental_window(source, newest, as_of, overlap_days, force).select(*PRICE_COLUMNS)
    touched = [r[0] for r in fresh.select(month_of("trade_date")).distinct().collect()]
    prior = None if force else read_parts(spark, output, touched)
    return publish_parts(prices.upsert(prior, fresh).withColumn("month", month_of("trade_date")), output, "month")


def month_of(day: str) -> Column:
    return F.date_format(day, "yyyy-MM")


def price_table(spark: SparkSession, output: str) -> DataFrame | None:
    """The current price table of the daily-price job."""
    return read_parts(spark, output)


def read_shards(spark: SparkSession, pattern: str) -> DataFrame | None:
    """Shard outputs matching a path pattern; shards that are absent are simply not matched."""
    return read_output(spark, pattern)


def merge_price_shards_run(spark: SparkSession, shard_pattern: str, prior: str | None, output: str) -> DataFrame:
    """Merge shard outputs into the canonical price table and write it to ``output``.

    Shards are read by pattern, so a missing shard is tolerated: its keys
    keep the prior canonical rows.  Returns the written table.
    """
    prepare(spark)
    shards = read_shards(spark, shard_pattern)
    prior_df = read_output(spark, prior) if prior else None
    if shards is None:
        raise FileNotFoundError(f"no shard output matches {shard_pattern}")
    merged = prices.merge_shards(shards, prior_df)
    return spark.read.parquet(publish(merged, output))
