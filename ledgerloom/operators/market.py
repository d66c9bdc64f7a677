"""Market data: returns, capitalisation, market indices, spreads and breakpoints.

Per-security time-series steps (previous day, previous month) use windows
partitioned by security and ordered by date.  The input has one row per
(security, day), so a security's partition holds at most one row per trading
day of history: the window's group size is bounded by the calendar, not by
the data volume.  Cross-sectional steps (per day or month) are aggregates
with map-side combining, or sketches for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_end

COMMON_SHARES = (10, 11)


def security_returns_daily(prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily simple return and capitalisation per security.

    The price is the absolute close (a negative close is a bid-ask
    midpoint).  The return compares with the security's previous row,
    whatever the gap; it is null on the first row, when either close is null
    or the previous price is 0.  Capitalisation is price times shares
    outstanding (thousands).  ``keep`` names further columns of the result.
    """
    w = Window.partitionBy("security_id").orderBy("trade_date")
    price = F.abs("close")
    with_prev = prices.select(
        "security_id", "trade_date", "close", "shares_out", price.alias("price"), *keep
    ).withColumn("_prev", F.lag("price").over(w))
    ret = F.when(F.col("_prev") != 0, F.col("price") / F.col("_prev") - 1)
    return with_prev.select(
        "security_id",
        "trade_date",
        "price",
        ret.alias("ret"),
        (F.col("price") * F.col("shares_out")).alias("cap"),
        *keep,
    )


def security_returns_monthly(daily: DataFrame) -> DataFrame:
    """Monthly compounded return, day count and month-end price and capitalisation."""
    last = F.max(F.when(F.col("price").isNotNull(), F.struct("trade_date", "price", "cap")))
    grouped = daily.groupBy("security_id", month_end("trade_date").alias("month")).agg(
        F.product(F.lit(1.0) + F.col("ret")).alias("_growth"),
        F.count("ret").alias("_n_ret"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        last.alias("_last"),
    )
    return grouped.select(
        "security_id",
        "month",
        F.when(F.col("_n_ret") > 0, F.col("_growth") - 1).alias("ret"),
        "n_days",
        F.col("_last.price").alias("price"),
        F.col("_last.cap").alias("cap"),
    )


def _index(rows: DataFrame, period: str, freq: str) -> DataFrame:
    w = Window.partitionBy("security_id").orderBy(period)
    weighted = rows.withColumn("_w", F.lag("cap").over(w))
    usable = F.col("ret").isNotNull() & (F.col("_w") > 0)
    return weighted.groupBy(F.col(period).alias("period")).agg(
        F.avg("ret").alias("ew"),
        F.try_divide(
            F.sum(F.when(usable, F.col("_w") * F.col("ret"))), F.sum(F.when(usable, F.col("_w")))
        ).alias("vw"),
        F.count("ret").alias("n"),
    ).select(F.lit(freq).alias("freq"), "period", "ew", "vw", "n")


def market_returns(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Equal- and value-weighted market returns per day and per month.

    The value weight is the security's capitalisation on its previous row
    (day or month); securities without a positive weight are left out of
    the value-weighted mean only.
    """
    return _index(daily, "trade_date", "daily").unionByName(_index(monthly, "month", "monthly"))


def high_low_spread(prices: DataFrame) -> DataFrame:
    """Monthly Corwin-Schultz (2012) bid-ask spread from two-day highs and lows.

    Uses consecutive rows of a security with positive high and low (the
    larger of the two is the high); negative estimates are set to 0 and there
    is no overnight adjustment.  The monthly value is the mean over pairs
    whose second day falls in the month.
    """
    valid = prices.filter((F.col("high") > 0) & (F.col("low") > 0)).select(
        "security_id",
        "trade_date",
        F.greatest("high", "low").alias("h"),
        F.least("high", "low").alias("l"),
    )
    w = Window.partitionBy("security_id").orderBy("trade_date")
    paired = valid.withColumn("h0", F.lag("h").over(w)).withColumn("l0", F.lag("l").over(w)).filter(
        F.col("h0").isNotNull()
    )
    k = 3 - 2 * 2**0.5
    beta = F.pow(F.log(F.col("h") / F.col("l")), 2) + F.pow(F.log(F.col("h0") / F.col("l0")), 2)
    gamma = F.pow(F.log(F.greatest("h", "h0") / F.least("l", "l0")), 2)
    alpha = (F.sqrt(2 * beta) - F.sqrt(beta)) / k - F.sqrt(gamma / k)
    s = 2 * (F.exp(alpha) - 1) / (1 + F.exp(alpha))
    spreads = paired.select(
        "security_id", month_end("trade_date").alias("month"), F.greatest(s, F.lit(0.0)).alias("s")
    )
    return spreads.groupBy("security_id", "month").agg(
        F.avg("s").alias("spread"), F.count(F.lit(1)).cast("int").alias("n_pairs")
    )


def common_share_ids(securities: DataFrame) -> DataFrame:
    """Securities that are common shares (share code 10 or 11) on any of their rows."""
    return securities.filter(F.col("share_code").isin(*COMMON_SHARES)).select("security_id").distinct()


def size_breakpoints_approx(monthly: DataFrame, securities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate decile breakpoints of market capitalisation per month.

    ``percentile_approx`` is a mergeable sketch: each task summarises its
    rows and only the summaries meet, so a month's values are never gathered
    in one place.  The rank error is about n/accuracy.
    """
    common = monthly.join(common_share_ids(securities), "security_id", "left_semi").filter(
        F.col("cap") > 0
    )
    deciles = [d / 10 for d in range(1, 10)]
    per_month = common.groupBy("month").agg(
        F.percentile_approx("cap", deciles, accuracy).alias("_bp"), F.count(F.lit(1)).alias("n")
    )
    return per_month.select("month", F.posexplode("_bp").alias("_i", "breakpoint"), "n").select(
        "month", (F.col("_i") + 1).cast("int").alias("decile"), "breakpoint", "n"
    )


def valid_on(day: Column) -> Column:
    """A securities row's validity contains ``day`` (open-ended when ``valid_to`` is null)."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
