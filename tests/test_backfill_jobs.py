"""Mapping and queue jobs with a stand-in model, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import number_rows
from ledgerloom.operators import backfill, mappings, queue
from ledgerloom.plans import backfill as jobs
from ledgerloom.plans import queue_jobs
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources import store as store_files

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2025, 12, 31)
CIK = "0000000007"


class Model:
    """Maps total assets to the one tag of a filing; fails for accessions it is told to."""

    name = "stand-in"

    def __init__(self, fails: tuple[str, ...] = ()):
        self.fails = fails

    def __call__(self, prompt: str, context: dict) -> str:
        if context["accession_number"] in self.fails:
            raise RuntimeError("no answer")
        return '{"at": "us-gaap:Assets"}' if "request_id" not in context else "## Review\nfine"


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def fact(accession, value):
    return (accession, CIK, "us-gaap:Assets", value, "USD", DAY, None, 2025, "FY")


def test_filings_of_one_key_keep_their_own_values(spark, scratch):
    columns = "cik string, ticker string, form_type string, accession_number string, report_date date, family string"
    items = spark.createDataFrame(
        [(CIK, "T", "10-K", "A-1", DAY, "annual"), (CIK, "T", "10-K", "A-2", DAY, "annual"),
         (CIK, "T", "10-K", "A-3", None, "annual"), (CIK, "T", "10-Q", "A-4", DAY, "quarterly")], columns)
    manifest = spark.createDataFrame([], "family string, cik string, report_date date, accession string, xbrl_status string")
    results, rows = backfill.map_filings(
        spark, items, manifest, table(spark, "facts", [fact("A-1", 1.0), fact("A-2", 2.0), fact("A-4", 4.0)]),
        table(spark, "field_dictionary", [("at", "total assets")]), {"local": Model(("A-4",))}, f"{scratch}/r", NOW, backoff=0.0,
    )
    assert {(r.accession, r["at"]) for r in rows.collect()} == {("A-2", 2.0)} and rows.count() == 1
    status = {r.accession_number: (r.status, r.error) for r in results.collect()}
    assert status["A-1"] == status["A-2"] == ("ok", None)
    assert status["A-3"][0] == "error" and "report date" in status["A-3"][1]
    assert status["A-4"][0] == "error" and "no answer" in status["A-4"][1]


def message(i, accession, filed, date="2025-12-31", count=1):
    body = {"cik": "7", "ticker": "T", "sic": "1", "form_type": "10-K", "accession_number": accession, "report_date": date, "filing_date": filed}
    return (f"m{i}", json.dumps(body), dt.datetime(2026, 3, i, tzinfo=dt.timezone.utc), count, "main")


@pytest.fixture()
def tables(spark, tmp_path):
    made = {
        "messages": [message(1, "A-2", "2026-02-02"), message(2, "A-1", "2026-02-01"), message(3, "A-3", "2026-02-03", ""), message(4, "A-4", "2026-02-04", "2024-12-31")],
        "facts": [fact("A-1", 1.0), fact("A-2", 2.0), fact("A-3", 3.0)[:5] + (dt.date(2023, 12, 31),) + fact("A-3", 3.0)[6:], fact("A-4", 4.0)],
        "field_dictionary": [("at", "total assets")],
        "companies": [("7", "T", "1")],
    }
    for name in ("messages", "facts", "field_dictionary", "companies", "submissions", "stored_filings", "chunks"):
        table(spark, name, made.get(name, [])).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_queue_gives_every_delivery_its_outcome(spark, tables, tmp_path):
    folder = f"{tmp_path}/run"
    out = jobs.drain_filing_queue(spark, tables, folder=folder, backends={"local": Model(("A-4",))}, now=NOW).collect()
    seen = sorted((r.accession_number, r.receive_count, r.status) for r in out)
    assert seen == [("A-1", 1, "skipped"), ("A-2", 1, "ok"), ("A-3", 1, "ok"), ("A-4", 1, "error"), ("A-4", 2, "error"), ("A-4", 3, "error")]
    stored = {(r.accession, str(r.report_date), r["at"]) for r in store_files.read_filings(spark, f"{folder}/store").collect()}
    assert ("A-2", "2025-12-31", 2.0) in stored and ("A-3", "2023-12-31") in {s[:2] for s in stored} and len(stored) == 2
    assert [r.message_id for r in spark.read.parquet(f"{folder}/dead").collect()] == ["m4"]
    assert spark.read.json(f"{folder}/progress").count() == len(out)

    # Started again after two more deliveries, it works on those alone and remembers which filing holds the key.
    more = [message(5, "A-0", "2026-01-05"), message(2, "A-1", "2026-02-01", count=2)]
    table(spark, "messages", more).coalesce(1).write.mode("append").parquet(f"{tables}/messages.parquet")
    model = Model(())
    again = jobs.drain_filing_queue(spark, tables, folder=folder, backends={"local": model}, now=NOW).collect()
    new = {(r.accession_number, r.receive_count, r.status) for r in again} - set(seen)
    assert new == {("A-0", 1, "skipped"), ("A-1", 2, "skipped")} and len(again) == len(out) + 2
    last = max(r.batch for r in again)
    assert {r.message_id for r in spark.read.parquet(f"{folder}/decided/batch={last}").collect()} == {"m5", "m2"}


def test_feeds_count_a_store_key_once(spark, tables, tmp_path):
    extra = table(spark, "messages", [message(6, "A-9", "2026-02-09")])  # a newer filing of a key that A-2 holds
    folder = f"{tmp_path}/feeds"
    queue_jobs.fanout_feed(spark, tables, folder)
    extra.coalesce(1).write.mode("append").parquet(f"{tables}/messages.parquet")
    counts = {(r.feed, r.status): r.n for r in queue_jobs.fanout_feed(spark, tables, folder).collect()}
    assert counts == {("annual", "new"): 2, ("annual", "undated"): 1}


def test_undated_deliveries_of_one_accession_are_one_item(spark):
    rows = [("annual", "1", None, "A", "T", DAY), ("quarterly", "2", None, "A", "U", DAY), ("annual", "1", DAY, "A", "T", DAY)]
    items = spark.createDataFrame(rows, "family string, cik string, report_date date, accession_number string, ticker string, filing_date date")
    won = queue.winning_items(items.withColumn("message_id", F.lit("m"))).collect()
    assert sorted((r.report_date is None, r.ticker) for r in won) == [(False, "T"), (True, "U")]


def test_numbering_reads_changed_files_again(spark, tmp_path):
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    path, before = f"{tmp_path}/rows", cached()
    for n in (3, 5):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert number_rows(spark.read.parquet(path), ["id"]).count() == n
    assert cached() == before


class Reviewer:
    """Writes a review with a section header only for the accessions it is told to, and only when asked again."""

    name = "reviewer"

    def __init__(self, accepted: tuple[str, ...]):
        self.accepted = accepted

    def __call__(self, prompt: str, context: dict) -> str:
        good = context["accession_number"] in self.accepted and "section headers starting" in prompt
        return "## Gaps\nnone" if good else "no sections"


def test_prompts_name_tags_by_field_and_rejected_reviews_go(spark, scratch):
    def stored(accession, cik):
        return {"family": "annual", "cik": cik, "report_date": DAY, "datadate": "2025-12-31", "accession": accession, "xbrl_status": "ok", "xbrl_facts": 3,
                "ai_mapping": '{"at": "us-gaap:Assets", "dltt": ["a:B", "a:C"], "ni": null}', "written_at": NOW}

    current = spark.createDataFrame([stored("A-1", CIK), stored("A-2", "0000000008")], TABLE_SCHEMAS["stored_filings"])
    facts = table(spark, "facts", [fact("A-1", 1.0), (*fact("A-1", 1.0)[:2], "a:B", *fact("A-1", 1.0)[3:]), (*fact("A-1", 1.0)[:2], "a:Z", *fact("A-1", 1.0)[3:])])
    dictionary = table(spark, "field_dictionary", [("at", "total assets"), ("dltt", "long-term debt"), ("ni", "net income")])
    prompts = mappings.render_review_prompts(current, current, mappings.parse_assignments(current), facts, dictionary)
    text = {r.accession: r.prompt for r in prompts.collect()}["A-1"]
    assert "Tags used by each field:\n- at: us-gaap:Assets\n- dltt: a:B + a:C\n- ni: no tag\n" in text
    assert "Tags available (3): a:B, a:Z, us-gaap:Assets\n" in text and "Tags not used (1): a:Z\n" in text
    reviews = backfill.review_mappings(spark, current, current, facts, dictionary, {"local": Reviewer(("A-1",))}, f"{scratch}/reviews", backoff=0.0)
    assert [(r.accession_number, r.attempt, r.accepted) for r in reviews.collect()] == [("A-1", 2, True)]
