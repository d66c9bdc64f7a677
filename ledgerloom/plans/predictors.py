"""Predictor, consensus and monitoring jobs of the nightly chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import accounting, consensus, linking, market, monitoring, predictors, prices, queue, store
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versions import publish


def monthly_returns(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Daily returns with volumes, and monthly returns, of the listed market; both written once."""
    current = prices.current_prices(read_table(spark, root, "listed_prices").select("security_id", "trade_date", "loaded_at", "close", "volume", "shares_out"))
    daily = spark.read.parquet(publish(market.security_returns_daily(current, ["volume"]), f"{folder}/daily"))
    return daily, spark.read.parquet(publish(market.security_returns_monthly(daily), f"{folder}/monthly"))


def panel_and_returns(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    daily, monthly = monthly_returns(spark, root, folder)
    index = market.market_returns(daily, monthly).filter("freq = 'monthly'").select(F.col("period").alias("month"), "vw")
    filings = accounting.derive_fields(store.current_store(read_table(spark, root, "listed_filings")))
    fundamentals = linking.monthly_fundamentals(store.build_panels(filings).filter("family = 'annual'"))
    panel = predictors.predictor_panel(daily, monthly, index, read_table(spark, root, "listed_securities"), fundamentals)
    return spark.read.parquet(publish(panel, f"{folder}/panel")), monthly


def predictor_panel(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the monthly predictor table of the listed market and return it."""
    return panel_and_returns(prepare(spark), root, folder or run_folder(spark, "predictors"))[0]


def predictor_portfolios(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Next month's returns of the lowest and highest fifth of stocks by every predictor."""
    return predictors.predictor_portfolios(*panel_and_returns(prepare(spark), root, folder or run_folder(spark, "predictors")))


def estimate_consensus(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the monthly consensus of all linked analyst estimates and return it."""
    estimates = read_table(prepare(spark), root, "estimates")
    links = linking.link_estimates(estimates, read_table(spark, root, "securities"))
    return spark.read.parquet(publish(consensus.estimate_consensus(estimates, links), folder or run_folder(spark, "consensus")))


def overnight_report(spark: SparkSession, root: str, as_of: dt.date | str = dt.date(2026, 12, 31), max_age: int = 3) -> DataFrame:
    """One row per table: how fresh it is, and how many shards, messages or filings failed."""
    prepare(spark)

    def table(name: str, day: str, problems=None, without: int = 0) -> DataFrame:
        return monitoring.freshness(read_table(spark, root, name), name, F.expr(day), as_of, problems, without)

    dead = queue.delivery_history(read_table(spark, root, "messages")).agg(F.count_if("dead").alias("dead"))
    messages = table("messages", "to_date(sent_at)").withColumn("problems", dead.scalar())
    report = table("daily_prices", "trade_date", monitoring.missing_shards(), monitoring.SHARDS)
    for part in (
        table("estimates", "announce_date"),
        table("filing_index", "date_filed"),
        table("stored_filings", "to_date(written_at)"),
        messages,
        table("progress_log", "cast(try_cast(ts as timestamp_ntz) as date)", F.count_if(~F.col("status").isin("ok", "skipped"))),
    ):
        report = report.unionByName(part)
    return monitoring.with_staleness(report, max_age)
