"""Identifier links between securities, the company universe, estimates and fundamentals.

Validity periods are inclusive and open-ended when ``valid_to`` is null.
Interval matches are equi-joins on an identifier followed by a date test, so
each fact row meets only the few periods of its own identifier; overlap
tests between periods run as one sorted sweep per ticker, never as pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_end, strip_ws
from ledgerloom.functions.ordering import keep_last
from ledgerloom.operators.market import valid_on

# Stand-in for an open end of a validity period.
OPEN_END = dt.date(9999, 12, 31)


def _ticker_key(c: str = "ticker"):
    return F.upper(strip_ws(c))


def _conflict_segments(periods: DataFrame) -> DataFrame:
    """Per ticker, the date ranges where two or more different securities are valid.

    Each security's own periods are merged first, so one security never
    counts twice; then +1/-1 events are summed in date order.
    """
    w_own = Window.partitionBy("tk", "security_id").orderBy("s", "e").rowsBetween(
        Window.unboundedPreceding, -1
    )
    islands = periods.withColumn("_prev_end", F.max("e").over(w_own)).withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("s") > F.col("_prev_end")), 1).otherwise(0)
    ).withColumn(
        "_island",
        F.sum("_new").over(
            Window.partitionBy("tk", "security_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    merged = islands.groupBy("tk", "security_id", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    events = merged.select("tk", F.col("s").alias("d"), F.lit(1).alias("delta")).unionByName(
        merged.filter(F.col("e") < F.lit(OPEN_END))
        .select("tk", F.date_add("e", 1).alias("d"), F.lit(-1).alias("delta"))
    )
    per_day = events.groupBy("tk", "d").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("tk").orderBy("d")
    active = per_day.withColumn("active", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    active = active.withColumn("_next", F.lead("d").over(w))
    return active.filter(F.col("active") >= 2).select(
        "tk", F.col("d").alias("s"), F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("e")
    )


def overlapping_periods(securities: DataFrame) -> DataFrame:
    """Flag securities rows whose ticker is valid for another security at an overlapping time."""
    periods = securities.select(
        "security_id",
        "valid_from",
        _ticker_key().alias("tk"),
        F.col("valid_from").alias("s"),
        F.coalesce("valid_to", F.lit(OPEN_END)).alias("e"),
    )
    segments = _conflict_segments(periods)
    stream = periods.select(
        "tk", "s", F.lit(1).alias("kind"), "security_id", "valid_from", F.col("e").alias("row_e"),
        F.lit(None).cast("date").alias("seg_s"), F.lit(None).cast("date").alias("seg_e"),
    ).unionByName(
        segments.select(
            "tk", "s", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("security_id"),
            F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("row_e"),
            F.col("s").alias("seg_s"), F.col("e").alias("seg_e"),
        )
    )
    w = Window.partitionBy("tk").orderBy("s", "kind", "security_id", "valid_from")
    swept = stream.withColumn(
        "_before", F.last("seg_e", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_after", F.first("seg_s", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    )
    return swept.filter(F.col("kind") == 1).select(
        "security_id",
        "valid_from",
        (
            F.coalesce(F.col("_before") >= F.col("s"), F.lit(False))
            | F.coalesce(F.col("_after") <= F.col("row_e"), F.lit(False))
        ).alias("overlap"),
    )


def security_crosswalk(securities: DataFrame, companies: DataFrame) -> DataFrame:
    """Link each securities row's ticker to universe CIKs, flagging ambiguous links.

    A row is ambiguous when its ticker matches several universe CIKs, when
    its own CIK disagrees with the single match, or when another security
    holds the same ticker over an overlapping period.
    """
    matches = (
        companies.filter(F.length("ticker") > 0)
        .select(_ticker_key().alias("tk"), "cik")
        .distinct()
        .groupBy("tk")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("cik").alias("_cik"))
    )
    rows = securities.select(
        "security_id", "valid_from", "valid_to", "ticker", "cik", _ticker_key().alias("tk")
    )
    linked = rows.join(matches, "tk", "left").join(
        overlapping_periods(securities), ["security_id", "valid_from"], "left"
    )
    n = F.coalesce("_n", F.lit(0)).cast("int")
    universe_cik = F.when(n == 1, F.col("_cik"))
    conflict = F.col("cik").isNotNull() & universe_cik.isNotNull() & (F.col("cik") != universe_cik)
    return linked.select(
        "security_id",
        "valid_from",
        "valid_to",
        "ticker",
        "cik",
        universe_cik.alias("universe_cik"),
        n.alias("n_matches"),
        ((n > 1) | F.coalesce(conflict, F.lit(False)) | F.coalesce("overlap", F.lit(False))).alias("ambiguous"),
    )


def link_estimates(estimates: DataFrame, securities: DataFrame) -> DataFrame:
    """Link each estimate to the security whose CUSIP matched on its announcement date.

    Candidates share the estimate's 8-character CUSIP and are valid on the
    announcement date; the smallest candidate wins and several make the link
    ambiguous.
    """
    periods = securities.select(
        F.substring("cusip", 1, 8).alias("cusip8"), "security_id", "valid_from", "valid_to"
    ).distinct()
    est = estimates.select("estimate_id", "est_ticker", "cusip", "announce_date")
    joined = est.join(
        periods,
        (est["cusip"] == periods["cusip8"]) & valid_on(est["announce_date"]),
        "left",
    )
    grouped = joined.groupBy("estimate_id", "est_ticker").agg(
        F.countDistinct("security_id").cast("int").alias("n_candidates"),
        F.min("security_id").alias("security_id"),
    )
    return grouped.select(
        "estimate_id", "est_ticker", "security_id", "n_candidates", (F.col("n_candidates") > 1).alias("ambiguous")
    )


FUNDAMENTAL_FIELDS = ["at", "ceq", "seq", "sale", "ib", "ni"]


def monthly_fundamentals(
    annual: DataFrame,
    lag_months: int = 6,
    max_age: int = 18,
    end: dt.date | str = dt.date(2026, 12, 31),
    fields=FUNDAMENTAL_FIELDS,
) -> DataFrame:
    """Carry annual fundamentals forward to each month in which they were available.

    A row becomes available at the month-end ``lag_months`` after its data
    date's month-end and lasts ``max_age`` months after that month-end, or
    until the month before the company's next data date becomes available.
    Rows are never used before they were available.  The expansion per row
    is bounded by ``max_age`` months.
    """
    base = annual.filter(F.col("datadate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).withColumn(
        "_dd", F.to_date("datadate")
    ).filter(F.col("_dd").isNotNull())
    anchor = month_end("_dd")
    base = base.withColumn("_start", F.last_day(F.add_months(anchor, lag_months))).withColumn(
        "_stale", F.last_day(F.add_months(anchor, max_age))
    )
    w = Window.partitionBy("cik").orderBy("_dd")
    base = base.withColumn("_next_start", F.lead("_start").over(w))
    stop = F.least(
        "_stale",
        F.coalesce(F.last_day(F.add_months("_next_start", -1)), F.col("_stale")),
        F.lit(str(end)).cast("date"),
    )
    base = base.withColumn("_stop", stop).filter(F.col("_stop") >= F.col("_start"))
    months = F.sequence(F.lit(0), F.months_between("_stop", "_start").cast("int"))
    out = base.select("cik", "datadate", "_start", *fields, F.explode(months).alias("_i"))
    return out.select(
        "cik", F.last_day(F.add_months("_start", F.col("_i"))).alias("month"), "datadate", *fields
    )


def security_on(days: DataFrame, securities: DataFrame, day: str = "trade_date") -> DataFrame:
    """The securities row valid on each row's day (latest ``valid_from`` if several), left-joined."""
    periods = securities.select(
        "security_id",
        F.col("ticker").alias("_ticker"),
        F.col("cik").alias("_cik"),
        "valid_from",
        "valid_to",
        "exchange",
        "share_code",
    )
    joined = days.join(
        periods, (days["security_id"] == periods["security_id"]) & valid_on(days[day]), "left"
    ).drop(periods["security_id"])
    return keep_last(joined, ["security_id", day], ["valid_from"])


def signal_master(daily: DataFrame, securities: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """One row per security and day: identifiers, return, capitalisation and available fundamentals.

    Fundamentals are those in force at the previous calendar month-end, so
    nothing is used before it was available.
    """
    located = security_on(daily, securities)
    prev = located.withColumn("month", F.last_day(F.add_months("trade_date", -1)))
    fund = fundamentals.select(F.col("cik").alias("_cik"), "month", "datadate", "at", "ceq", "ni")
    joined = prev.join(fund, ["_cik", "month"], "left")
    return joined.select(
        "security_id",
        "trade_date",
        F.col("_ticker").alias("ticker"),
        F.col("_cik").alias("cik"),
        "ret",
        "cap",
        "datadate",
        "at",
        "ceq",
        "ni",
    )
