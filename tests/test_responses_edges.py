"""Edge cases of response assembly, JSON recovery, mapping audits and accounting identities.

Every response, review and mapping below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerloom.operators import accounting, mappings
from ledgerloom.schemas import CHUNKS, FIELD_CODES, STORED_FILINGS


def _chunks(spark, lines, request="r1", attempt=1):
    rows = [(request, "acc-1", "map", attempt, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CHUNKS)


def _delta(content=None, reasoning=None):
    delta = {}
    if content is not None:
        delta["content"] = content
    if reasoning is not None:
        delta["reasoning"] = reasoning
    return "data: " + json.dumps({"choices": [{"delta": delta}]})


def _answers(spark, rows):
    return spark.createDataFrame(rows, "request_id string, content string, reasoning string")


def _store_rows(spark, rows):
    full = []
    for cik, accession, mapping, fields in rows:
        values = tuple(fields.get(f) for f in FIELD_CODES)
        full.append(("annual", cik, dt.date(2024, 12, 31), "2024-12-31", accession, None, mapping, None, 3,
                     dt.datetime(2025, 3, 1)) + values)
    return spark.createDataFrame(full, STORED_FILINGS)


def test_mapping_audit(spark):
    cur = _store_rows(spark, [
        ("1", "acc-1", '{"at":"A","sale":["B","C"],"lt":null,"gp":[]}', {}),
        ("2", "acc-2", "not json", {}),
        ("3", "acc-3", '{"at": 0, "lt": false, "seq": "", "ceq": {}, "ni": 5, "dp": " "}', {}),
    ])
    facts = spark.createDataFrame([("acc-1", "A"), ("acc-1", "B"), ("acc-1", "D"), ("acc-1", "D")],
                                  "accession_number string, tag string")
    assign = mappings.parse_assignments(cur)
    by_field = {(r.cik, r.field): (r.mapped, list(r.tags)) for r in assign.collect()}
    assert by_field[("1", "at")] == (True, ["A"])
    assert by_field[("1", "sale")] == (True, ["B", "C"])
    assert by_field[("1", "lt")] == (False, [])
    assert by_field[("1", "gp")] == (False, [])
    assert {k for k in by_field if k[0] == "2"} == set()
    assert by_field[("3", "ni")] == (True, [])
    assert by_field[("3", "dp")] == (True, [" "])
    assert [by_field[("3", f)][0] for f in ("at", "lt", "seq", "ceq")] == [False] * 4
    unused = {r.cik: r for r in mappings.unused_tags(cur, assign, facts).collect()}
    assert list(unused["1"].unused) == ["D"] and list(unused["1"].unknown) == ["C"]
    cov = {r.cik: r for r in mappings.mapping_coverage(cur, facts).collect()}
    assert (cov["1"].n_fields, cov["1"].n_mapped, cov["1"].coverage) == (4, 2, 0.5)
    assert list(cov["1"].unmapped) == ["gp", "lt"] and list(cov["1"].available_tags) == ["A", "B", "D"]
    assert "2" not in cov
    tags = {r.cik: list(r.tags) for r in mappings.assigned_tags(assign).collect()}
    assert tags["1"] == ["A", "B", "C"] and tags["3"] == [" "]


def test_apply_mapping_sums_lists_and_drops_ambiguous_values(spark):
    assign = spark.createDataFrame(
        [("annual", "1", dt.date(2024, 12, 31), "acc-1", "at", True, ["A"]),
         ("annual", "1", dt.date(2024, 12, 31), "acc-1", "sale", True, ["B", "C", "E"]),
         ("annual", "1", dt.date(2024, 12, 31), "acc-1", "lt", True, ["X"]),
         ("annual", "1", dt.date(2024, 12, 31), "acc-1", "ceq", False, [])],
        "family string, cik string, report_date date, accession string, field string, mapped boolean, tags array<string>",
    )
    facts = spark.createDataFrame(
        [("acc-1", "A", 10.0, None, dt.date(2024, 12, 31)), ("acc-1", "A", 10.0, None, dt.date(2024, 12, 31)),
         ("acc-1", "A", 99.0, "Segment", dt.date(2024, 12, 31)), ("acc-1", "B", 1.0, None, dt.date(2024, 12, 31)),
         ("acc-1", "C", 2.0, None, dt.date(2024, 12, 31)), ("acc-1", "C", 2.0, None, dt.date(2023, 12, 31)),
         ("acc-1", "X", 5.0, None, dt.date(2024, 12, 31)), ("acc-1", "X", 6.0, None, dt.date(2024, 12, 31))],
        "accession_number string, tag string, value double, context string, period_end date",
    )
    row = accounting.apply_mapping(assign, facts).first()
    assert (row["at"], row["sale"], row["lt"], row["ceq"], row["ni"]) == (10.0, 3.0, None, None, None)


def test_apply_mapping_moves_a_filing_once(spark):
    """Fields and facts are shuffled once each; filings without values and repeated rows keep their results."""
    day, other = dt.date(2024, 12, 31), dt.date(2023, 12, 31)
    fields = [("acc-1", "at", True, ["A"]), ("acc-1", "sale", True, ["A", "B", "B", None]), ("acc-2", "at", True, ["A"]), ("acc-3", "at", False, None), (None, "at", True, ["A"])]
    assign = spark.createDataFrame(
        [("annual", str(n), day, *f) for n, f in zip((1, 1, 2, 3, 4), fields)],
        "family string, cik string, report_date date, accession string, field string, mapped boolean, tags array<string>",
    )
    facts = spark.createDataFrame(
        [("acc-1", "A", 10.0, None, day)] * 3 + [("acc-1", "B", 5.0, None, day), ("acc-1", None, 7.0, None, day), ("acc-2", "A", 1.0, None, other), ("acc-3", "A", 1.0, None, day)],
        "accession_number string, tag string, value double, context string, period_end date",
    )
    out = accounting.apply_mapping(assign, facts)
    assert sorted((r.cik, r.accession, r["at"], r["sale"]) for r in out.collect()) == [("1", "acc-1", 10.0, 15.0), ("2", "acc-2", None, None), ("3", "acc-3", None, None)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = accounting.apply_mapping(assign, facts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 2


def test_derive_fields_stages_and_idempotence(spark):
    cur = _store_rows(spark, [("1", "a", None, {"at": 100.0, "ceq": 40.0, "lct": 25.0}),
                              ("2", "b", None, {"dltt": 9.0, "dltt_base": 5.0, "dltt_oplease": 1.0}),
                              ("3", "c", None, {"dltt": 9.0, "seq": 50.0, "pstk": 10.0, "pi": 3.0, "txt": 1.0})])
    once = accounting.derive_fields(cur)
    rows = {r.cik: r for r in once.collect()}
    assert (rows["1"].seq, rows["1"]["lt"], rows["1"].lt_noncurrent) == (40.0, 60.0, 35.0)
    assert rows["2"].dltt == 6.0 and rows["3"].dltt == 9.0
    assert (rows["3"].ceq, rows["3"].ib, rows["3"].ni) == (40.0, 2.0, 2.0)
    twice = accounting.derive_fields(once)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_identity_residuals_flags_planted_error(spark):
    cur = _store_rows(spark, [("1", "a", None, {"at": 100.0, "lt": 60.0, "seq": 40.0}),
                              ("2", "b", None, {"at": 100.0, "lt": 60.0, "seq": 30.0}),
                              ("3", "c", None, {"at": 0.0, "lt": 1.0, "seq": 0.0})])
    out = {r.cik: r for r in accounting.identity_residuals(cur).collect() if r.identity == "balance"}
    assert (out["1"].residual, out["1"].flagged) == (0.0, False)
    assert (out["2"].residual, out["2"].relative, out["2"].flagged) == (10.0, 0.1, True)
    assert (out["3"].relative, out["3"].flagged) == (None, False)


def test_render_insights_header(spark):
    reviews = spark.createDataFrame([("r1", "acc-1", "## Notes\nfine", True), ("r2", "acc-9", "## x", True), ("r3", "acc-1", "", True)],
                                    "request_id string, accession_number string, text string, accepted boolean")
    cur = _store_rows(spark, [("0000000001", "acc-1", None, {})]).withColumn("anchor_residuals", F.lit('{"b": 1.5, "a": -2}'))
    forms = spark.createDataFrame([("acc-1", "10-K")], "accession_number string, form_type string")
    comps = spark.createDataFrame([("0000000001", "ZZ"), ("0000000001", "AA")], "cik string, ticker string")
    facts = spark.createDataFrame([("acc-1", "A"), ("acc-1", "A"), ("acc-1", "B")], "accession_number string, tag string")
    now = dt.datetime(2027, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    docs = mappings.render_insights(reviews, cur, forms, comps, facts, now).collect()
    assert len(docs) == 1
    assert docs[0].document == (
        "# Mapping reflection: AA 10-K 2024-12-31\n\n- cik: 0000000001\n- accession: acc-1\n"
        "- timestamp: 2027-01-02T03:04:05+00:00\n- xbrl_facts: 2\n- residuals: {\"b\": 1.5, \"a\": -2}\n\n---\n\n## Notes\nfine"
    )


def test_review_prompts_cover_every_mapped_key(spark):
    import os

    from ledgerloom.plans import audit

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prompts = audit.render_review_prompts_job(spark, root)
    defs = audit.relevant_definitions_job(spark, root)
    keys = defs.select("family", "cik", "report_date").distinct()
    assert prompts.count() == keys.count()
    one = prompts.join(defs, ["family", "cik", "report_date"]).first()
    assert one.definition in one.prompt and "## Assumptions" in one.prompt and "## Improvements" in one.prompt
