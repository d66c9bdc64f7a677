"""Monthly analyst consensus from the estimates that stand at each month-end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import month_end
from ledgerloom.functions.ordering import keep_last

TARGET = ["security_id", "measure", "fiscal_period", "period_end"]


def standing_months(estimates: DataFrame) -> DataFrame:
    """One row per estimate and month-end at which it stands.

    ``estimates`` has the ``TARGET`` columns.  An analyst's estimate stands
    from the month of its announcement until the month before the next one
    shows, and not after the month of the period's end.  No estimate is
    compared with another's months: its last month follows from the next
    estimate's first.
    """
    analyst = [*TARGET, "analyst_id"]
    announced = estimates.withColumn("_from", month_end("announce_date"))
    shown = keep_last(announced, [*analyst, "_from"], ["announce_date", "estimate_id"])
    following = F.lead("_from").over(Window.partitionBy(*analyst).orderBy("_from"))
    last = F.least(month_end("period_end"), F.coalesce(F.last_day(F.add_months(following, -1)), month_end("period_end")))
    spans = shown.withColumn("_to", last).filter(F.col("_from") <= F.col("_to"))
    months = F.sequence(F.lit(0), F.months_between("_to", "_from").cast("int"))
    return spans.withColumn("_i", F.explode(months)).select(
        *TARGET, F.last_day(F.add_months("_from", F.col("_i"))).alias("month"), "analyst_id", "value"
    )


def estimate_consensus(estimates: DataFrame, links: DataFrame) -> DataFrame:
    """Mean, median, range, dispersion and revision of the standing estimates per target and month-end.

    Estimates without a value, without a security or with an ambiguous one
    are left out.  ``dispersion`` is the sample standard deviation, null for
    one analyst; ``revision`` is the change of the mean since the month before.
    """
    sure = links.filter(F.col("security_id").isNotNull() & ~F.col("ambiguous")).select("estimate_id", "security_id")
    standing = standing_months(estimates.filter("value is not null").join(sure, "estimate_id"))
    monthly = standing.groupBy(*TARGET, "month").agg(
        F.count(F.lit(1)).cast("int").alias("n_analysts"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.stddev_samp("value").alias("dispersion"),
    )
    before = F.lag("mean").over(Window.partitionBy(*TARGET).orderBy("month"))
    # Means of the same values may differ in their last bit.
    return monthly.withColumn("revision", F.round(F.col("mean") - before, 12) + 0.0)
