"""The model step: retries, routing, write-once responses, and a backfill that resumes without new calls.

The backends here are stand-ins that return a made-up mapping; no model is called.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerloom.operators import backfill, inference, store
from ledgerloom.plans import planning
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir

# A made-up answer in the shape a mapping model gives.
MAPPING = '<think>fields first</think>```json\n{"at": "us-gaap:Assets", "lt": ["us-gaap:Liabilities"], "seq": null,}\n```'


class Counting:
    def __init__(self, name, counter, fail_first=False):
        self.name = name
        self.counter = counter
        self.fail_first = fail_first

    def __call__(self, prompt, context):
        self.counter.add(1)
        if self.fail_first and context.get("_attempted") is None:
            context["_attempted"] = True
            raise TimeoutError("made-up stall")
        return MAPPING


def _prompts(spark, n=6):
    return spark.createDataFrame([(f"r{i}", f"prompt {i}", "remote" if i % 2 else None) for i in range(n)],
                                 "request_id string, prompt string, backend string")


def test_retries_and_fallback_routing(spark):
    calls = spark.sparkContext.accumulator(0)
    out = inference.infer(_prompts(spark), {"local": Counting("m-local", calls, fail_first=True)}, backoff=0).collect()
    assert all(r.text == MAPPING and r.error is None and r.attempts == 2 and r.model == "m-local" for r in out)
    assert calls.value == 12


def test_exhausted_retries_become_error_rows(spark):
    class Down:
        name = "down"

        def __call__(self, prompt, context):
            raise ConnectionError("made-up outage")

    out = inference.infer(_prompts(spark, 3), {"local": Down()}, retries=3, backoff=0).collect()
    assert all(r.text is None and r.attempts == 3 and "ConnectionError" in r.error for r in out)


def test_infer_once_never_asks_twice(spark, scratch):
    calls = spark.sparkContext.accumulator(0)
    backends = {"local": Counting("m", calls), "remote": Counting("m-remote", calls)}
    path = os.path.join(scratch, "responses")
    first = inference.infer_once(spark, _prompts(spark), backends, path, backoff=0).collect()
    assert calls.value == 6 and len(first) == 6
    again = inference.infer_once(spark, _prompts(spark), backends, path, backoff=0).collect()
    assert calls.value == 6 and sorted(r.text for r in again) == sorted(r.text for r in first)


def test_map_filings_resumes_without_model_calls(spark, scratch):
    root = data_dir("sf0.01")
    items = planning.work_items(spark, root).limit(8)
    manifest = store.store_manifest(read_table(spark, root, "stored_filings"))
    calls = spark.sparkContext.accumulator(0)
    backends = {"local": Counting("m", calls)}
    args = (read_table(spark, root, "facts"), read_table(spark, root, "field_dictionary"), backends,
            os.path.join(scratch, "responses"), dt.datetime(2027, 1, 1))
    results, rows = backfill.map_filings(spark, items, manifest, *args, reprocess=True, backoff=0)
    stored = rows.collect()
    assert results.filter("status = 'ok'").count() == items.count()
    assert {r.ai_mapping for r in stored} == {'{"at":"us-gaap:Assets","lt":["us-gaap:Liabilities"],"seq":null}'}
    first_calls = calls.value
    assert 0 < first_calls <= items.count()
    results2, _ = backfill.map_filings(spark, items, manifest, *args, reprocess=True, backoff=0)
    assert results2.filter("status = 'ok'").count() == items.count()
    assert calls.value == first_calls
    skipped, _ = backfill.map_filings(spark, items, manifest, *args, skip=[r.accession_number for r in items.collect()], backoff=0)
    assert skipped.filter("status = 'skipped'").count() == items.count()
    assert calls.value == first_calls


def test_long_prompts_reach_workers_a_few_megabytes_at_a_time(spark):
    def sizes(batches):
        for pdf in batches:
            yield pdf.assign(size=pdf["prompt"].str.len().sum())[["size"]].head(1)

    prompts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("prompt"))
    found = [r.size for r in prompts.mapInPandas(sizes, "size long").collect()]
    assert sum(found) == 30_000_000 and max(found) <= 9_000_000
