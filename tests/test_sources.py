"""Sources and sinks: landed CSV and JSON round trips, the store's append-only layout, the queue file."""

from __future__ import annotations

import gzip
import json
import os

from pyspark.sql import functions as F

from ledgerloom.operators import store
from ledgerloom.operators.filings import explode_filings
from ledgerloom.plans import landing
from ledgerloom.plans.planning import load_queue, save_queue, with_positions, pending_scan
from ledgerloom.sources import landed, store as store_files
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir


def test_universe_csv_keeps_padded_ciks_and_ignores_extra_columns(spark, scratch):
    table = read_table(spark, data_dir("sf0.01"), "companies")
    path = os.path.join(scratch, "universe")
    table.withColumn("note", F.lit("x")).write.option("header", True).csv(path)
    back = landed.read_universe_csv(spark, path)
    assert back.columns == ["cik", "ticker", "sic"]
    padded = table.filter(F.length("cik") == 10).count()
    assert back.filter(F.length("cik") == 10).count() == padded
    only_cik = os.path.join(scratch, "only_cik")
    table.select("cik").write.option("header", True).csv(only_cik)
    assert {tuple(r) for r in landed.read_universe_csv(spark, only_cik).select("ticker", "sic").collect()} == {("", "")}


def test_universe_fields_are_read_as_written(spark, scratch):
    # Made-up lines: bad bytes, kept white space, doubled quotes, empty fields and a line break.
    path = os.path.join(scratch, "universe.csv")
    with open(path, "wb") as fh:
        fh.write(b'ticker,note,cik,sic\n" a ",x, 007\t,\xff\n"A""B,\nC",,"",\xe9t\xc3\xa9\nnull,"",NA,""\n')
    rows = [tuple(r) for r in landed.read_universe_csv(spark, path).collect()]
    assert rows == [(" 007\t", " a ", "\ufffd"), ("", 'A"B,\nC', "\ufffdt\u00e9"), ("NA", "null", "")]


def test_rejected_documents_are_listed(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(f"{folder}/more")
    recent = {"accessionNumber": ["0000000042-25-000001"], "form": ["10-K"], "reportDate": ["2024-12-31"], "filingDate": ["2025-02-01"]}
    whole = json.dumps({"more": {"x": [1]}, "filings": {"recent": recent, "files": []}, "cik": "0000000042"}, indent=3).encode()
    # Made-up documents: three are whole, the others are deliberately cut off.
    made = {"a b.json": whole, "more/c.json": whole, "b.json.gz": gzip.compress(whole), "c.json": whole[:90], "d.json.gz": gzip.compress(whole)[:60], "e.json.gz": gzip.compress(whole[:90])}
    for name, data in made.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    rows = landing.read_submissions(spark, folder, os.path.join(scratch, "rejects")).collect()
    assert [(r.cik, r.accession_number) for r in rows] == [("0000000042", "0000000042-25-000001")] * 3
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    assert {(os.path.basename(r.path), r.reason) for r in rejects} == {
        ("c.json", "not_json"), ("d.json.gz", "unreadable"), ("e.json.gz", "not_json")}


def test_submissions_json_with_a_corrupt_document(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    # Made-up filing-history documents; the second is deliberately truncated.
    good = {"cik": "0000000042", "filings": {"recent": {"accessionNumber": ["0000000042-25-000001"], "form": ["10-K"],
                                                          "reportDate": ["2024-12-31"], "filingDate": ["2025-02-01"]}}}
    with gzip.open(os.path.join(folder, "a.json.gz"), "wt") as fh:
        json.dump(good, fh)
    with open(os.path.join(folder, "b.json"), "w") as fh:
        fh.write('{"cik": "0000000043", "filings": {"recent": {"form": ["10-K"')
    docs = landed.read_submissions_json(spark, folder)
    rows = explode_filings(docs).collect()
    assert [(r.cik, r.accession_number) for r in rows] == [("0000000042", "0000000042-25-000001")]
    assert docs.filter("broken").count() == 1


def test_store_appends_and_reads_current_versions(spark, scratch):
    rows = read_table(spark, data_dir("sf0.01"), "stored_filings")
    root = os.path.join(scratch, "store")
    store_files.write_filings(rows.filter("written_at < '2024-01-01'"), root, "1")
    store_files.write_filings(rows.filter("written_at >= '2024-01-01'"), root, "2")
    back = store_files.read_filings(spark, root)
    assert back.count() == rows.count()
    cur = store.current_store(back)
    assert cur.exceptAll(store.current_store(rows)).count() == 0
    compacted = store_files.compact(spark, root, os.path.join(scratch, "compact"))
    assert spark.read.parquet(compacted).count() == cur.count()


def test_queue_round_trip(spark, scratch):
    scan = with_positions(pending_scan(spark, data_dir("sf0.01")))
    path = os.path.join(scratch, "queue")
    save_queue(scan, path)
    back = load_queue(spark, path)
    cols = ["position", "cik", "ticker", "sic", "form_type", "accession_number", "report_date", "family", "rank"]
    assert back.select(*cols).exceptAll(scan.select(*cols)).count() == 0
    assert back.count() == scan.count()
    assert load_queue(spark, os.path.join(scratch, "missing")) is None


def test_work_queue_snapshot_reuses_the_saved_queue(spark, scratch):
    from ledgerloom.plans.planning import work_queue_snapshot

    location = os.path.join(scratch, "queue")
    first = work_queue_snapshot(spark, data_dir("sf0.01"), location=location)
    rows = first.collect()
    again = work_queue_snapshot(spark, data_dir("sf0.001"), location=location).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    rebuilt = work_queue_snapshot(spark, data_dir("sf0.001"), location=location, rescan=True)
    assert rebuilt.count() != len(rows)
    assert sorted(r.position for r in rebuilt.collect()) == list(range(rebuilt.count()))


def test_facts_by_filer_reads_only_the_batch(spark, scratch):
    from ledgerloom.sources import facts as layout

    root = data_dir("sf0.01")
    facts = read_table(spark, root, "facts")
    out = os.path.join(scratch, "facts")
    layout.write_facts_by_filer(facts, out, 16)
    laid = layout.read_facts_by_filer(spark, out)
    batch = facts.select("accession_number", "cik").distinct().orderBy("accession_number").limit(3)
    got = layout.facts_for_filings(laid, batch, 16)
    want = facts.join(batch.select("accession_number"), "accession_number", "left_semi")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "filer_bucket" in plan and " IN (" in plan
