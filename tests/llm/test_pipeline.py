"""Every pipeline stage keeps the columns of documents and survives odd and empty tables."""

from __future__ import annotations

import corpus_pipeline as pipeline
from ledgerloom.llm.saved import saved


def test_stages_on_odd_rows(spark, docs):
    table = docs
    for name, stage in pipeline.STAGES[:-1]:
        out = saved(stage(spark, table, ""), f"test-{name}")
        assert out.dtypes == docs.dtypes, name
        assert 0 < out.count(), name
        if name in ("language", "secrets"):  # clean documents stay
            assert {r.doc_id for r in table.collect() if r.doc_id in range(40)} <= {r.doc_id for r in out.collect()}
        if name == "near_copies":
            assert out.count() < table.count() and out.count() == out.select("doc_id", "text").distinct().count()
        table = out
    assert pipeline.STAGES[-1][1](spark, table, "").count() >= table.count()


def test_stages_on_an_empty_table(spark, none):
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, "").count() == 0
