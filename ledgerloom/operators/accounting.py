"""Accounting fields: apply a mapping to facts, derive fields from identities, measure residuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.store import STORE_KEY
from ledgerloom.schemas import FIELD_CODES


def tag_values(facts: DataFrame) -> DataFrame:
    """The single distinct non-null value of each (accession, tag, period) in the primary context.

    Several distinct values make it ambiguous (null).  The facts of a filing
    and period are shuffled together: their rows are alike, so they compress
    well, and what joins or groups by both afterwards finds them in place.
    """
    primary = facts.filter(F.col("context").isNull() & F.col("value").isNotNull())
    together = primary.select("accession_number", "tag", "period_end", "value").repartition("accession_number", "period_end")
    grouped = together.groupBy("accession_number", "tag", "period_end").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    return grouped.select(
        "accession_number",
        "tag",
        "period_end",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("value"),
    )


def apply_mapping(assignments: DataFrame, facts: DataFrame, fields=FIELD_CODES) -> DataFrame:
    """One wide row per store key: each field's value from the filing's tagged facts.

    Facts count when in the primary context with a period ending on the
    report date.  A field naming one tag takes its value; a list sums the
    non-null values of its distinct tags (null if none).  Unmapped fields and
    fields the mapping lacks stay null.  A filing's fields meet its
    values by accession and date, and stay there until the wide row is built.
    """
    rows = assignments.filter(F.col("accession").isNotNull()).select(
        *STORE_KEY,
        "accession",
        "field",
        F.when(F.col("mapped"), F.array_distinct("tags")).alias("tags"),
    )
    values = tag_values(facts)
    joined = rows.join(
        values,
        (rows["accession"] == values["accession_number"])
        & (rows["report_date"] == values["period_end"])
        & F.array_contains(rows["tags"], values["tag"]),
        "left",  # every key gets a row, also when its fields name no tag
    ).select(*STORE_KEY, "accession", "field", "value")
    sums = [F.sum(F.when(F.col("field") == f, F.col("value"))).cast("double").alias(f) for f in fields]
    return joined.groupBy(*STORE_KEY, "accession").agg(*sums)


def _zero_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == 0)


def derive_fields(rows: DataFrame) -> DataFrame:
    """Fill missing fields from the accounting identities, in four stages.

    Stages 1-3 fill nulls only, and a null operand gives null unless noted:
    (1) total equity from common equity when preferred stock and
    non-controlling interest are null or 0, gross profit, income before
    extraordinary items and EBITDA; (2) common equity (null preferred as 0),
    total liabilities and net income (when extraordinary items are null or
    0); (3) noncurrent liabilities.  Stage 4 sets long-term debt to the sum of
    its base and lease parts (nulls as 0) when any part is present, so
    deriving twice equals deriving once.
    """
    c = F.col
    s1 = rows.withColumns(
        {
            "seq": F.coalesce(c("seq"), F.when(_zero_or_null("pstk") & _zero_or_null("nci"), c("ceq"))),
            "gp": F.coalesce(c("gp"), c("sale") - c("cogs")),
            "ib": F.coalesce(c("ib"), c("pi") - c("txt")),
            "oibdp": F.coalesce(c("oibdp"), c("oiadp") + c("dp")),
        }
    )
    s2 = s1.withColumns(
        {
            "ceq": F.coalesce(c("ceq"), c("seq") - F.coalesce(c("pstk"), F.lit(0.0))),
            "lt": F.coalesce(c("lt"), c("at") - c("seq")),
            "ni": F.coalesce(c("ni"), F.when(_zero_or_null("xido"), c("ib"))),
        }
    )
    s3 = s2.withColumn("lt_noncurrent", F.coalesce(c("lt_noncurrent"), c("lt") - c("lct")))
    parts = ["dltt_base", "dltt_oplease", "dltt_finlease"]
    any_part = c(parts[0]).isNotNull() | c(parts[1]).isNotNull() | c(parts[2]).isNotNull()
    total = sum((F.coalesce(c(p), F.lit(0.0)) for p in parts[1:]), F.coalesce(c(parts[0]), F.lit(0.0)))
    return s3.withColumn("dltt", F.when(any_part, total).otherwise(c("dltt")))


# Accounting identities checked against reported values: name, left side, right side.
IDENTITIES = (
    ("balance", "at", "lt + seq"),
    ("gross", "gp", "sale - cogs"),
    ("pretax", "ib", "pi - txt"),
    ("ebitda", "oibdp", "oiadp + dp"),
    ("common", "ceq", "seq - pstk"),
    ("noncurrent", "lt_noncurrent", "lt - lct"),
    ("debt", "dltt", "dltt_base + dltt_oplease + dltt_finlease"),
)


def _right(name: str) -> tuple[Column, Column]:
    """The right side of an identity and the condition that its operands are present."""
    c = F.col
    if name == "balance":
        return c("lt") + c("seq"), c("lt").isNotNull() & c("seq").isNotNull()
    if name == "gross":
        return c("sale") - c("cogs"), c("sale").isNotNull() & c("cogs").isNotNull()
    if name == "pretax":
        return c("pi") - c("txt"), c("pi").isNotNull() & c("txt").isNotNull()
    if name == "ebitda":
        return c("oiadp") + c("dp"), c("oiadp").isNotNull() & c("dp").isNotNull()
    if name == "common":
        return c("seq") - F.coalesce(c("pstk"), F.lit(0.0)), c("seq").isNotNull()
    if name == "noncurrent":
        return c("lt") - c("lct"), c("lt").isNotNull() & c("lct").isNotNull()
    parts = ["dltt_base", "dltt_oplease", "dltt_finlease"]
    total = F.coalesce(c(parts[0]), F.lit(0.0)) + F.coalesce(c(parts[1]), F.lit(0.0)) + F.coalesce(c(parts[2]), F.lit(0.0))
    return total, c(parts[0]).isNotNull() | c(parts[1]).isNotNull() | c(parts[2]).isNotNull()


def identity_residuals(rows: DataFrame, tolerance: float = 0.01, by: Sequence[str] = ()) -> DataFrame:
    """One row per (key, identity) with all operands present: residual, relative gap and flag.

    ``relative`` is the residual over the absolute left side (null when it is
    0), and a filing is flagged when that exceeds ``tolerance``.  Built as one
    array of identity structs per row and an ``inline`` (no shuffle).  ``by``
    names further key columns, for rows of which several share a store key.
    """
    checks = []
    for name, left, _ in IDENTITIES:
        right, present = _right(name)
        checks.append(
            F.when(
                present & F.col(left).isNotNull(),
                F.struct(F.lit(name).alias("identity"), (F.col(left) - right).alias("residual"), F.col(left).alias("_left")),
            )
        )
    key = [*STORE_KEY, *by]
    exploded = rows.select(
        *key, F.inline(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    )
    relative = F.when(F.col("_left") != 0, F.col("residual") / F.abs("_left"))
    return exploded.select(
        *key,
        "identity",
        "residual",
        relative.alias("relative"),
        F.coalesce(F.abs(relative) > F.lit(tolerance), F.lit(False)).alias("flagged"),
    )


def identity_flag_rates(residuals: DataFrame) -> DataFrame:
    """Share of filings flagged per identity, store family and report year.

    A monitor of mapping quality: a rising share for one identity points at
    a field the mapper gets wrong.
    """
    return residuals.groupBy("identity", "family", F.year("report_date").alias("report_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("flagged").alias("flagged"),
        (F.count_if("flagged") / F.count(F.lit(1))).alias("flag_rate"),
    )
