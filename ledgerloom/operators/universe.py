"""The company universe: cleaning, ticker shards and the facts download queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import is_digits, pad_cik, strip_ws
from ledgerloom.functions.ordering import number_rows


def _cleaned(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("cik").alias("raw_cik"),
        strip_ws("cik").alias("_cik"),
        F.upper(strip_ws("ticker")).alias("ticker"),
        F.coalesce(strip_ws("sic"), F.lit("")).alias("sic"),
    )


def normalize_companies(raw: DataFrame) -> DataFrame:
    """Clean a raw universe list: ``cik`` padded to 10 digits, upper-case tickers.

    White space (tabs and newlines too) is stripped from all three columns.
    Rows with a blank CIK are dropped; rows whose CIK is not all digits are
    left out here and returned by :func:`rejected_companies`.  Duplicates
    stay, so a company listed twice yields its filings twice downstream.
    """
    c = _cleaned(raw)
    return c.filter(is_digits("_cik")).select(
        pad_cik("_cik").alias("cik"), F.coalesce("ticker", F.lit("")).alias("ticker"), "sic"
    )


def rejected_companies(raw: DataFrame) -> DataFrame:
    """Universe rows with a non-blank CIK that is not all digits, with the raw CIK."""
    c = _cleaned(raw)
    return c.filter((F.length("_cik") > 0) & ~is_digits("_cik")).select(
        "raw_cik", "ticker", "sic", F.lit("bad_cik").alias("reason")
    )


def shard_universe(companies: DataFrame, k: int = 6) -> DataFrame:
    """Assign the distinct non-empty tickers, in code-point order, round-robin to ``k`` shards.

    Sharded per-ticker jobs each take one slice; sizes differ by at most one.
    The numbering is a range-partitioned sort, so no task sees every ticker.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tickers = companies.filter(F.length("ticker") > 0).select("ticker").distinct()
    numbered = number_rows(tickers, ["ticker"], name="_i")
    return numbered.select("ticker", F.pmod(F.col("_i"), F.lit(k)).cast("int").alias("shard"))


def pending_downloads(companies: DataFrame, facts: DataFrame, budget: int = 100) -> DataFrame:
    """The next ``budget`` companies (smallest CIK first) whose facts are not cached yet.

    The cache is whatever CIKs already appear in the facts table; running the
    download for these companies and calling again yields the next ones, and
    an empty result means the cache is complete.  ``budget`` 0 means all.
    """
    universe = companies.select("cik").distinct()
    cached = facts.select("cik").distinct()
    missing = universe.join(cached, "cik", "left_anti")
    if budget > 0:
        missing = missing.orderBy("cik").limit(budget)
    return number_rows(missing, ["cik"], name="ordinal", start=1).select(
        "cik", F.col("ordinal").cast("int").alias("ordinal")
    )
