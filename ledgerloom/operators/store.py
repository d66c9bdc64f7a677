"""The filing store: current versions, the manifest of stored keys and the panels.

The store is an append-only table with one row per write, keyed by
(family, cik, report_date).  The current version of a key is its latest
write; ties go to the greatest accession (null lowest), then the greatest
fact count, then the remaining columns, so exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import date_text
from ledgerloom.functions.ordering import keep_last
from ledgerloom.schemas import FIELD_CODES

STORE_KEY = ["family", "cik", "report_date"]
VERSION_ORDER = ["written_at", "accession", "xbrl_facts"]


def _latest(store: DataFrame, versions: bool = False) -> DataFrame:
    extra = {"versions": F.count(F.lit(1))} if versions else None
    return keep_last(store, STORE_KEY, VERSION_ORDER, extra)


def _iso(c):
    return F.regexp_like(c, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")) & F.call_function(
        "try_to_date", c, F.lit("yyyy-MM-dd")
    ).isNotNull()


def current_store(store: DataFrame) -> DataFrame:
    """One current row per store key, with defaults applied.

    Empty accessions become null, a missing status reads as ``ok`` and a
    data date that is ``unknown`` or not an ISO date falls back to the report
    date.  Field values are copied unchanged.  Applying it to its own output
    changes nothing.  The winner is picked by a hash aggregate, so writes of
    one key combine map-side and a hot key is not gathered whole.
    """
    latest = _latest(store)
    return latest.withColumns(
        {
            "accession": F.when(F.col("accession") != "", F.col("accession")),
            "xbrl_status": F.coalesce("xbrl_status", F.lit("ok")),
            "datadate": F.when(_iso(F.col("datadate")), F.col("datadate")).otherwise(
                date_text("report_date")
            ),
        }
    ).select(*store.columns)


def store_manifest(store: DataFrame) -> DataFrame:
    """Which keys hold a filing, with which accession and status, and how many versions."""
    latest = _latest(store.select(*STORE_KEY, "accession", "xbrl_status", "xbrl_facts", "written_at"), True)
    return latest.select(
        *STORE_KEY,
        F.when(F.col("accession") != "", F.col("accession")).alias("accession"),
        F.coalesce("xbrl_status", F.lit("ok")).alias("xbrl_status"),
        "versions",
        F.col("written_at").alias("last_written"),
    )


def stored_keys(store: DataFrame) -> DataFrame:
    """The distinct keys present in the store, whatever their accession."""
    return store.select(*STORE_KEY).distinct()


def build_panels(current: DataFrame) -> DataFrame:
    """Merge current store rows into fundamentals panels keyed by (family, cik, datadate).

    When several report dates share a data date, the latest write wins, then
    the greater report date, then the accession.  ``current`` should already
    carry derived fields (see :func:`ledgerloom.operators.accounting.derive_fields`).
    """
    return keep_last(current, ["family", "cik", "datadate"], ["written_at", "report_date", "accession"])


PANEL_COLUMNS = ["family", "cik", "datadate", "report_date", "accession", *FIELD_CODES]
