"""Filing histories: explode, filter, key, rank and pick per company."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    accession_filer,
    date_text,
    family_of,
    int_text,
    is_digits,
    iso_date,
    norm_cik,
    pad_cik,
)
from ledgerloom.functions.ordering import keep_last, number_rows
from ledgerloom.schemas import ANNUAL_FORMS, PERIODIC_FORMS, QUARTERLY_FORMS

DEFAULT_AS_OF = dt.date(2026, 12, 31)
# Five years of history, the default lookback of a scan.
LOOKBACK_DAYS = 1825

FILING_COLUMNS = ["cik", "pos", "accession_number", "form_type", "report_date", "filing_date"]


def forms_for(mode: str = "all") -> tuple[str, ...]:
    """The forms a scan mode covers: ``annual``, ``quarterly`` or ``all``."""
    return {"annual": ANNUAL_FORMS, "quarterly": QUARTERLY_FORMS, "all": PERIODIC_FORMS}[mode]


def explode_filings(submissions: DataFrame) -> DataFrame:
    """One row per filing of each filing-history document.

    The four parallel arrays are paired by position up to the shortest one,
    so a document with one array a value short loses its last filing; a
    missing ``recent`` struct or array gives no rows.  Dates are parsed from
    ISO text, empty or malformed ones becoming null.  This is a narrow
    (per-document) transformation: no shuffle.
    """
    r = F.col("filings.recent")
    arrays = [r["accessionNumber"], r["form"], r["reportDate"], r["filingDate"]]
    n = F.least(*[F.size(a) for a in arrays])
    zipped = F.arrays_zip(*[a.alias(name) for a, name in zip(arrays, ("a", "f", "r", "d"))])
    present = r.isNotNull()
    for a in arrays:
        present = present & a.isNotNull()
    rows = submissions.select(
        "cik", F.when(present & (n > 0), F.slice(zipped, 1, n)).alias("_z")
    ).filter(F.col("_z").isNotNull())
    return rows.select("cik", F.posexplode("_z").alias("pos", "_f")).select(
        "cik",
        F.col("pos").cast("int").alias("pos"),
        F.col("_f.a").alias("accession_number"),
        F.col("_f.f").alias("form_type"),
        iso_date("_f.r").alias("report_date"),
        iso_date("_f.d").alias("filing_date"),
    )


def _same_filer(acc, cik):
    prefix = accession_filer(acc)
    return is_digits(prefix) & is_digits(cik) & (int_text(prefix) == int_text(cik))


def eligible_filings(
    filings: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    mode: str = "all",
    forms: Iterable[str] | None = None,
) -> DataFrame:
    """Keep periodic filings a scan should consider.

    A filing stays when its form is exactly one of the chosen forms (so an
    amendment such as 10-K/A is out), it was filed on or after ``as_of``
    minus ``days``, its report date and accession are present, and the
    accession's filer prefix is the company itself (compared as integers).
    """
    chosen = list(forms) if forms is not None else list(forms_for(mode))
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    acc = F.col("accession_number")
    return filings.filter(
        F.col("form_type").isin(chosen)
        & (F.col("filing_date") >= cutoff)
        & F.col("report_date").isNotNull()
        & acc.isNotNull()
        & (F.length(acc) > 0)
        & _same_filer(acc, F.col("cik"))
    )


def with_family(filings: DataFrame) -> DataFrame:
    """Add the store family: annual when the form mentions 10-K or 20-F anywhere."""
    return filings.withColumn("family", family_of("form_type"))


def storage_keys(filings: DataFrame) -> DataFrame:
    """The store family, padded CIK and key text (family/cik/report date) of each dated filing."""
    dated = filings.filter(F.col("report_date").isNotNull())
    padded = F.when(is_digits("cik"), pad_cik("cik")).otherwise(F.col("cik"))
    family = family_of("form_type")
    return dated.select(
        "cik",
        "pos",
        "form_type",
        family.alias("family"),
        padded.alias("cik_padded"),
        F.concat_ws("/", family, padded, date_text("report_date")).alias("store_key"),
    )


def attach_company(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join of filings with the cleaned universe on padded CIK.

    A CIK listed n times yields each of its filings n times, each with that
    row's ticker and industry code.  The join is a shuffle join chosen by the
    planner (adaptive execution turns it into a broadcast when the universe is
    measured small), so the universe needs no size assumption.
    """
    f = filings.withColumn("cik", norm_cik("cik")).filter(F.col("cik").isNotNull())
    return f.join(companies.select("cik", "ticker", "sic"), "cik")


def rank_filings(filings: DataFrame, by: Sequence[str] = ("cik",)) -> DataFrame:
    """Number each company's filings from 1, newest report date first, then array position.

    Ranks are unique and gapless within a company.  A company's filings come
    from one history document, so its window is bounded by that document.
    """
    newest = Window.partitionBy(*by).orderBy(F.col("report_date").desc(), F.col("pos"))
    return filings.withColumn("rank", F.row_number().over(newest))


def latest_per_family(filings: DataFrame) -> DataFrame:
    """The newest annual and newest quarterly filing of each company (ties: smallest position).

    A hash aggregate picks the winner, combining rows map-side before the
    shuffle, so a hot company never gathers in one task.
    """
    fam = with_family(filings)
    return keep_last(
        fam, ["cik", "family"], [F.col("report_date"), -F.col("pos")]
    ).select("cik", "family", "accession_number", "form_type", "report_date", "filing_date")


def limit_companies(items: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Cut an ordered work queue at the first row of its (n+1)-th distinct company.

    Every row before that point is kept, rows of earlier companies after it
    are cut too, and ``n`` 0 keeps everything.  Only one value, the cut
    point, is brought to the driver; the rows themselves never are.
    """
    if n <= 0:
        return items
    key = F.struct(*[F.col(c) for c in order])
    firsts = items.groupBy("cik").agg(F.min(key).alias("_first"))
    numbered = number_rows(firsts, ["_first", "cik"], name="_k")
    cut = numbered.filter(F.col("_k") == n).select("_first").collect()
    if not cut:
        return items
    bound = cut[0]["_first"]
    types = {f.name: f.dataType for f in items.schema.fields}
    limit = F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order, bound)])
    return items.filter(key < limit)


def filing_lag(filings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from report date to filing date, per store family and report year.

    Gives the count, mean, approximate median and 90th percentile and the
    maximum, which is how long fundamentals take to become public (the lag a
    point-in-time panel must respect).  Quantiles come from a mergeable
    sketch, so a year's filings are never gathered in one task.
    """
    dated = with_family(filings).filter(
        F.col("report_date").isNotNull() & F.col("filing_date").isNotNull()
    ).withColumn("lag_days", F.datediff("filing_date", "report_date"))
    grouped = dated.groupBy("family", F.year("report_date").alias("report_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lag_days").alias("mean_days"),
        F.percentile_approx("lag_days", [0.5, 0.9], accuracy).alias("_q"),
        F.max("lag_days").alias("max_days"),
    )
    return grouped.select(
        "family", "report_year", "n", "mean_days",
        F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"), "max_days",
    )
