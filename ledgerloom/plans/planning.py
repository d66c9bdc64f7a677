"""Batch planning jobs: which filings to process, in which order, on which worker.

Each job takes a session and the folder holding the input tables, reads
what it needs with declared schemas and returns a DataFrame.  Jobs that the
pipeline persists (reject tables, the work queue) also write them, under a
new folder in the session's checkpoint root unless a location is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import norm_cik
from ledgerloom.functions.ordering import number_rows
from ledgerloom.operators import changes, filings, store, universe
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources.queue import load_queue, save_queue
from ledgerloom.sources.tables import read_table

SCAN_COLUMNS = [
    "cik", "ticker", "sic", "form_type", "accession_number", "report_date",
    "filing_date", "family", "rank",
]


def companies(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The cleaned universe; rejected rows are written to ``rejects`` when given."""
    raw = read_table(spark, root, "companies")
    if rejects:
        universe.rejected_companies(raw).write.mode("errorifexists").parquet(rejects)
    return universe.normalize_companies(raw)


def all_filings(spark: SparkSession, root: str) -> DataFrame:
    return filings.explode_filings(read_table(spark, root, "submissions"))


def eligible(spark: SparkSession, root: str, **params) -> DataFrame:
    return filings.eligible_filings(all_filings(spark, root), **params)


def work_items(spark: SparkSession, root: str, **params) -> DataFrame:
    """Eligible filings joined to the universe, with their store family."""
    items = filings.attach_company(eligible(spark, root, **params), companies(spark, root))
    return filings.with_family(items)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return store.store_manifest(read_table(spark, root, "stored_filings"))


def normalize_companies_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the universe and write rejected CIKs to a reject table."""
    prepare(spark)
    return companies(spark, root, rejects=run_folder(spark, "company_rejects"))


def explode_filings_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return all_filings(spark, root)


def eligible_filings_job(spark: SparkSession, root: str, **params) -> DataFrame:
    prepare(spark)
    return eligible(spark, root, **params)


def storage_keys_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return filings.storage_keys(all_filings(spark, root))


def attach_company_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    items = filings.attach_company(eligible(spark, root), companies(spark, root))
    return items.select(
        "cik", "ticker", "sic", "form_type", "accession_number", "report_date", "filing_date", "pos"
    )


def rank_filings_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    ranked = filings.rank_filings(eligible(spark, root))
    return ranked.select("cik", "pos", "accession_number", "report_date", "rank")


def latest_per_family_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return filings.latest_per_family(eligible(spark, root))


def pending_scan(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = filings.DEFAULT_AS_OF,
    days: int = filings.LOOKBACK_DAYS,
    forms: Iterable[str] = filings.forms_for("all"),
    reprocess: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Filings the store lacks, ranked newest first per company, joined to the universe.

    Plan: explode the documents (narrow), filter by form, date and filer
    (pushed below the joins), anti-join the store's keys, number the
    remaining distinct filings per company with a range sort, and only then
    join the universe, so a company listed twice gets one rank per filing.
    """
    elig = filings.with_family(
        filings.eligible_filings(all_filings(spark, root), as_of=as_of, days=days, forms=forms)
    )
    elig = elig.withColumn("cik", norm_cik("cik")).filter(F.col("cik").isNotNull())
    pending = changes.pending_filings(elig, read_table(spark, root, "stored_filings"), reprocess)
    ranked = filings.rank_filings(pending)
    joined = ranked.join(companies(spark, root, rejects=rejects), "cik")
    return joined.select(*SCAN_COLUMNS)


def missing_filings_scan(spark: SparkSession, root: str, queue_path: str | None = None, **params) -> DataFrame:
    """The batch scan: periodic filings of the last five years missing from the store.

    Writes rejected universe rows and the pending list (the work queue) under
    a new run folder, and returns the pending list read back from it.
    """
    prepare(spark)
    folder = run_folder(spark, "missing_filings_scan")
    scan = pending_scan(spark, root, rejects=f"{folder}/company_rejects", **params)
    path = queue_path or f"{folder}/queue"
    save_queue(with_positions(scan), path)
    return load_queue(spark, path).select(*SCAN_COLUMNS)


def with_positions(scan: DataFrame) -> DataFrame:
    """Number queue items from 0 in (cik, rank, ticker, sic, accession) order."""
    return number_rows(
        scan, ["cik", "rank", "ticker", "sic", "accession_number"], name="position"
    )


def work_queue_snapshot(
    spark: SparkSession, root: str, location: str | None = None, rescan: bool = False, **params
) -> DataFrame:
    """Reuse the saved queue at ``location``, or scan, save the whole queue and return it.

    The saved queue is never filtered by form or cut by a company limit;
    those apply after loading, so a restart sees exactly the queue it saved.
    """
    prepare(spark)
    path = location or f"{run_folder(spark, 'work_queue')}/queue"
    saved = None if rescan else load_queue(spark, path)
    if saved is None:
        rejects = run_folder(spark, "company_rejects")
        save_queue(with_positions(pending_scan(spark, root, rejects=rejects, **params)), path)
        saved = load_queue(spark, path)
    return saved.select(
        "position", "cik", "ticker", "sic", "form_type", "accession_number", "report_date", "family", "rank"
    )


def assign_slices(queue: DataFrame, n: int = 2, remote: int = 0) -> DataFrame:
    """Label queue items round-robin: slice = position mod n; slices below ``remote`` go remote."""
    if n < 1 or not 0 <= remote <= n:
        raise ValueError("need n >= 1 and 0 <= remote <= n")
    s = F.pmod(F.col("position"), F.lit(n)).cast("int")
    return queue.select(
        "position",
        "accession_number",
        s.alias("slice"),
        F.when(s < remote, F.lit("remote")).otherwise(F.lit("local")).alias("backend"),
    )


def hash_slices(items: DataFrame, key: list[str], n: int = 2, remote: int = 0) -> DataFrame:
    """Label items with a worker slice from a hash of ``key``, when queue order does not matter.

    Needs no global numbering (no sort, no shuffle); slices are balanced in
    expectation rather than to within one item, and an item keeps its slice
    across runs.
    """
    if n < 1 or not 0 <= remote <= n:
        raise ValueError("need n >= 1 and 0 <= remote <= n")
    s = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(n)).cast("int")
    return items.withColumn("slice", s).withColumn(
        "backend", F.when(F.col("slice") < remote, F.lit("remote")).otherwise(F.lit("local"))
    )


def assign_slices_job(spark: SparkSession, root: str, n: int = 2, remote: int = 0) -> DataFrame:
    return assign_slices(work_queue_snapshot(spark, root), n, remote)


def limit_companies_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    prepare(spark)
    scan = pending_scan(spark, root)
    cut = filings.limit_companies(scan, n, ["cik", "rank", "ticker", "sic"])
    return cut.select("cik", "ticker", "accession_number", "report_date", "rank")


def classify_changes_job(
    spark: SparkSession, root: str, reprocess: bool = False, skip: Iterable[str] = ()
) -> DataFrame:
    prepare(spark)
    out = changes.classify_changes(work_items(spark, root), manifest(spark, root), reprocess, skip)
    return out.select(
        "cik", "ticker", "accession_number", "family", "report_date", "stored_accession", "status", "process"
    )


def apply_skip_list_job(spark: SparkSession, root: str, skip: Iterable[str] = ()) -> DataFrame:
    prepare(spark)
    items = filings.attach_company(eligible(spark, root), companies(spark, root))
    return changes.apply_skip_list(items, skip).select(
        "cik", "ticker", "accession_number", "report_date", "skipped"
    )


def change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_counts(classify_changes_job(spark, root))


def queue_summary_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return changes.queue_summary(work_items(spark, root), read_table(spark, root, "stored_filings"))


def shard_universe_job(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    prepare(spark)
    return universe.shard_universe(companies(spark, root), k)


def pending_downloads_job(spark: SparkSession, root: str, budget: int = 100) -> DataFrame:
    prepare(spark)
    return universe.pending_downloads(companies(spark, root), read_table(spark, root, "facts"), budget)


def store_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return manifest(spark, root)


def current_store_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return store.current_store(read_table(spark, root, "stored_filings"))



def filing_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Reporting lags of the periodic filings (10-K, 20-F, 10-Q) in the filing histories."""
    prepare(spark)
    periodic = all_filings(spark, root).filter(F.col("form_type").isin(*filings.forms_for("all")))
    return filings.filing_lag(periodic)
