"""Factor portfolios: Fama-French (1993) size and value, Hou-Xue-Zhang (2015) q-factors.

Portfolios are formed each June from June-end capitalisation and annual
fundamentals of the previous fiscal year, held from July to the next June,
and value-weighted by the previous month-end capitalisation.  Breakpoints
use NYSE (exchange ``N``) common shares only.  The breakpoint table holds one
row per formation year, a size bounded by the calendar, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import keep_last
from ledgerloom.operators.linking import security_on
from ledgerloom.operators.market import COMMON_SHARES


def _annual_by_year(panel: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each company's latest annual panel row per data-date year."""
    dated = panel.filter(F.col("datadate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).withColumn(
        "_dd", F.to_date("datadate")
    ).filter(F.col("_dd").isNotNull())
    latest = keep_last(
        dated.select("cik", F.year("_dd").alias("fyear"), "_dd", *fields), ["cik", "fyear"], ["_dd"]
    )
    return latest.drop("_dd")


def formation_sample(monthly: DataFrame, securities: DataFrame) -> DataFrame:
    """June-end size and previous December capitalisation of common shares, per formation year."""
    june = monthly.filter(F.month("month") == 6).select(
        "security_id", F.year("month").alias("y"), "month", F.col("cap").alias("size")
    )
    dec = monthly.filter(F.month("month") == 12).select(
        "security_id", (F.year("month") + 1).alias("y"), F.col("cap").alias("dec_cap")
    )
    located = security_on(june, securities, "month").filter(F.col("share_code").isin(*COMMON_SHARES))
    return located.join(dec, ["security_id", "y"], "left").select(
        "security_id", "y", F.col("_cik").alias("cik"), "exchange", "size", "dec_cap"
    )


def _held(monthly: DataFrame, assignments: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Monthly returns of held securities with their previous month-end capitalisation as weight."""
    prev = monthly.select(
        "security_id", F.last_day(F.add_months("month", 1)).alias("month"), F.col("cap").alias("w")
    )
    rets = monthly.select(
        "security_id",
        "month",
        "ret",
        F.when(F.month("month") >= 7, F.year("month")).otherwise(F.year("month") - 1).alias("y"),
    )
    held = rets.join(assignments.select("security_id", "y", *groups), ["security_id", "y"]).join(
        prev, ["security_id", "month"], "left"
    )
    return held.filter(F.col("ret").isNotNull() & (F.col("w") > 0))


def _portfolio_returns(held: DataFrame, groups: Sequence[str]) -> DataFrame:
    return held.groupBy("month", F.concat_ws("", *groups).alias("p")).agg(
        (F.sum(F.col("w") * F.col("ret")) / F.sum("w")).alias("r"), F.count(F.lit(1)).alias("k")
    )


def _tercile(value: str, lo: str, hi: str, names=("L", "M", "H")):
    return (
        F.when(F.col(value) <= F.col(lo), F.lit(names[0]))
        .when(F.col(value) <= F.col(hi), F.lit(names[1]))
        .otherwise(F.lit(names[2]))
    )


def _mean(cols) -> F.Column:
    total = None
    for c in cols:
        total = c if total is None else total + c
    return total / len(cols)


def size_value_factors(monthly: DataFrame, securities: DataFrame, annual: DataFrame) -> DataFrame:
    """Monthly SMB and HML from 2x3 portfolios on size and book-to-market.

    Book equity is common equity from the company's latest annual row with a
    data date in the year before formation, and must be positive.  Size
    splits at the NYSE median and book-to-market at the NYSE 30th and 70th
    percentiles (exact, linear interpolation).  A factor is null in a month
    when one of its portfolios is empty.
    """
    sample = formation_sample(monthly, securities)
    be = _annual_by_year(annual, ["ceq"]).select("cik", (F.col("fyear") + 1).alias("y"), F.col("ceq").alias("be"))
    firms = sample.join(be, ["cik", "y"]).filter(
        (F.col("be") > 0) & (F.col("size") > 0) & (F.col("dec_cap") > 0)
    ).withColumn("bm", F.col("be") / F.col("dec_cap"))
    bps = firms.filter(F.col("exchange") == "N").groupBy("y").agg(
        F.percentile("size", 0.5).alias("size_md"),
        F.percentile("bm", 0.3).alias("bm_30"),
        F.percentile("bm", 0.7).alias("bm_70"),
    )
    assigned = firms.join(F.broadcast(bps), "y").select(
        "security_id",
        "y",
        F.when(F.col("size") <= F.col("size_md"), F.lit("S")).otherwise(F.lit("B")).alias("sz"),
        _tercile("bm", "bm_30", "bm_70").alias("bm"),
    )
    held = _held(monthly, assigned, ["sz", "bm"])
    ports = _portfolio_returns(held, ["sz", "bm"])
    names = [s + b for s in "SB" for b in "LMH"]
    wide = ports.groupBy("month").pivot("p", names).agg(F.first("r").alias("r"), F.sum("k").alias("k"))
    r = {p: F.col(f"{p}_r") for p in names}
    n = sum((F.coalesce(F.col(f"{p}_k"), F.lit(0)) for p in names), F.lit(0))
    return wide.select(
        "month",
        (_mean([r["SL"], r["SM"], r["SH"]]) - _mean([r["BL"], r["BM"], r["BH"]])).alias("smb"),
        (_mean([r["SH"], r["BH"]]) - _mean([r["SL"], r["BL"]])).alias("hml"),
        n.cast("bigint").alias("n"),
    )


def q_factors(monthly: DataFrame, securities: DataFrame, annual: DataFrame) -> DataFrame:
    """Monthly size, investment and profitability factors from 2x3x3 sorts.

    Our annual-formation version of Hou, Xue and Zhang (2015): investment is
    the growth of total assets over the fiscal year before formation, and
    profitability is income before extraordinary items over the previous
    year's common equity.  Size splits at the NYSE median, investment and
    profitability at the NYSE 30th and 70th percentiles.  ``r_me`` is the
    mean of the nine small portfolios less the nine big ones, ``r_ia`` low
    investment less high and ``r_roe`` high profitability less low.
    """
    sample = formation_sample(monthly, securities)
    acct = _annual_by_year(annual, ["at", "ceq", "ib"])
    cur = acct.select("cik", (F.col("fyear") + 1).alias("y"), "at", "ib")
    lag = acct.select("cik", (F.col("fyear") + 2).alias("y"), F.col("at").alias("at_lag"), F.col("ceq").alias("ceq_lag"))
    firms = (
        sample.join(cur, ["cik", "y"])
        .join(lag, ["cik", "y"])
        .filter((F.col("size") > 0) & (F.col("at_lag") > 0) & (F.col("ceq_lag") > 0))
        .withColumn("ia", F.col("at") / F.col("at_lag") - 1)
        .withColumn("roe", F.col("ib") / F.col("ceq_lag"))
        .filter(F.col("ia").isNotNull() & F.col("roe").isNotNull())
    )
    bps = firms.filter(F.col("exchange") == "N").groupBy("y").agg(
        F.percentile("size", 0.5).alias("size_md"),
        F.percentile("ia", 0.3).alias("ia_30"),
        F.percentile("ia", 0.7).alias("ia_70"),
        F.percentile("roe", 0.3).alias("roe_30"),
        F.percentile("roe", 0.7).alias("roe_70"),
    )
    assigned = firms.join(F.broadcast(bps), "y").select(
        "security_id",
        "y",
        F.when(F.col("size") <= F.col("size_md"), F.lit("S")).otherwise(F.lit("B")).alias("sz"),
        _tercile("ia", "ia_30", "ia_70").alias("ia"),
        _tercile("roe", "roe_30", "roe_70").alias("roe"),
    )
    held = _held(monthly, assigned, ["sz", "ia", "roe"])
    ports = _portfolio_returns(held, ["sz", "ia", "roe"])
    names = [s + i + p for s in "SB" for i in "LMH" for p in "LMH"]
    wide = ports.groupBy("month").pivot("p", names).agg(F.first("r").alias("r"), F.sum("k").alias("k"))
    r = {p: F.col(f"{p}_r") for p in names}
    n = sum((F.coalesce(F.col(f"{p}_k"), F.lit(0)) for p in names), F.lit(0))

    def side(position: int, label: str):
        return _mean([r[p] for p in names if p[position] == label])

    return wide.select(
        "month",
        (side(0, "S") - side(0, "B")).alias("r_me"),
        (side(1, "L") - side(1, "H")).alias("r_ia"),
        (side(2, "H") - side(2, "L")).alias("r_roe"),
        n.cast("bigint").alias("n"),
    )
