"""Stock-return predictors per month, and portfolios that test them.

Months are counted by calendar, so a missing month leaves a gap in a window
instead of pulling in an older one.  Every window ends at the month it
describes: later prices never change a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_end
from ledgerloom.functions.ordering import keep_last

PREDICTORS = ("asset_growth", "beta", "book_to_market", "illiquidity", "max_return", "momentum", "reversal", "size")
MOMENTUM_MONTHS = 11
BETA_MONTHS, LEAST_BETA_MONTHS = 36, 24
GROUPS = 5


def month_number(month: str) -> Column:
    return F.year(month) * 12 + F.month(month)


def over_months(key: str, first: int, last: int):
    """A window over the calendar months ``first`` to ``last`` relative to the row's own."""
    return Window.partitionBy(key).orderBy("_m").rangeBetween(first, last)


def daily_measures(daily: DataFrame) -> DataFrame:
    """Largest daily return and Amihud illiquidity of each security and month; ``daily`` has volume too."""
    traded = F.col("price") * F.col("volume")
    impact = F.when(F.col("ret").isNotNull() & (traded > 0), F.abs("ret") / F.when(traded > 0, traded))
    return daily.groupBy("security_id", month_end("trade_date").alias("month")).agg(
        F.max("ret").alias("max_return"), F.avg(impact).alias("illiquidity")
    )


def fundamentals_by_security(securities: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Book equity and asset growth over a year, for each security's latest company."""
    year_ago = F.max("at").over(over_months("cik", -12, -12))
    grown = fundamentals.withColumn("_m", month_number("month")).withColumn("_before", year_ago)
    values = grown.select(
        "cik",
        "month",
        "ceq",
        F.when((F.col("at") > 0) & (F.col("_before") > 0), F.col("at") / F.when(F.col("_before") > 0, F.col("_before")) - 1).alias("asset_growth"),
    )
    owners = keep_last(securities.select("security_id", "valid_from", "cik"), ["security_id"], ["valid_from"])
    return owners.select("security_id", "cik").join(values, "cik").drop("cik")


def predictor_panel(daily: DataFrame, monthly: DataFrame, market: DataFrame, securities: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """One row of predictors for each row of ``monthly`` returns.

    ``market`` has the value-weighted market return ``vw`` of each ``month``.
    A predictor is null when one of its inputs is missing, a divisor is zero
    or a capitalisation it needs is not positive.
    """
    cap = F.when(F.col("cap") > 0, F.col("cap"))
    past = over_months("security_id", -MOMENTUM_MONTHS, -1)
    trailing = over_months("security_id", 1 - BETA_MONTHS, 0)
    both = F.col("ret").isNotNull() & F.col("vw").isNotNull()
    return (
        monthly.join(market, "month", "left")
        .join(daily_measures(daily), ["security_id", "month"], "left")
        .join(fundamentals_by_security(securities, fundamentals), ["security_id", "month"], "left")
        .withColumn("_m", month_number("month"))
        .select(
            "security_id",
            "month",
            F.log(cap).alias("size"),
            F.col("ret").alias("reversal"),
            F.when(F.count("ret").over(past) == MOMENTUM_MONTHS, F.product(F.col("ret") + 1).over(past) - 1).alias("momentum"),
            "max_return",
            "illiquidity",
            F.when(F.count_if(both).over(trailing) >= LEAST_BETA_MONTHS, F.regr_slope("ret", "vw").over(trailing)).alias("beta"),
            (F.col("ceq") / (cap * 1000)).alias("book_to_market"),
            "asset_growth",
        )
    )


def predictor_portfolios(panel: DataFrame, monthly: DataFrame) -> DataFrame:
    """Next month's return of the lowest and highest fifth of stocks by each predictor, and the spread.

    Stocks with a value and a positive capitalisation are ranked each month,
    ties by security; returns are weighted by that capitalisation.  Stocks
    without a return in the next month still count for the ranks.
    """
    following = F.max("ret").over(over_months("security_id", 1, 1))
    returns = monthly.withColumn("_m", month_number("month")).select("security_id", "month", "cap", following.alias("next_ret"))
    values = panel.unpivot(["security_id", "month"], list(PREDICTORS), "predictor", "value").filter("value is not null")
    ranked = Window.partitionBy("predictor", "month")
    placed = (
        values.join(returns.filter("cap > 0"), ["security_id", "month"])
        .withColumn("n", F.count(F.lit(1)).over(ranked))
        .withColumn("fifth", F.expr(f"{GROUPS} * (row_number() OVER (PARTITION BY predictor, month ORDER BY value, security_id) - 1) div n"))
    )

    def mean_return(fifth: int) -> Column:
        member = (F.col("fifth") == fifth) & F.col("next_ret").isNotNull()
        return F.try_divide(F.sum(F.when(member, F.col("cap") * F.col("next_ret"))), F.sum(F.when(member, F.col("cap"))))

    tested = placed.groupBy("predictor", "month", "n").agg(mean_return(0).alias("low"), mean_return(GROUPS - 1).alias("high"))
    after = tested.filter(F.col("n") >= GROUPS).withColumn("month", F.last_day(F.add_months("month", 1)))
    return after.join(monthly.select("month").distinct(), "month", "left_semi").select(
        "predictor", "month", "low", "high", (F.col("high") - F.col("low")).alias("spread"), "n"
    )
