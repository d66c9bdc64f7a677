"""Edge cases of the planning operators, on small tables built here (made-up companies and filings)."""

from __future__ import annotations

import datetime as dt

from ledgerloom.functions.columns import iso_date
from ledgerloom.operators import filings, store, universe
from ledgerloom.plans.planning import assign_slices
from ledgerloom.schemas import COMPANIES, STORED_FILINGS, SUBMISSIONS

D = dt.date


def test_normalize_companies_pads_trims_and_rejects(spark):
    raw = spark.createDataFrame(
        [(" 42 ", " abc ", None), ("", "X", "1"), ("12345678901", "big", " 7 "), ("x", "bad", "1"),
         ("\t0000000042\n", "abc", "2834"), ("000000000000042", "long", "")],
        COMPANIES,
    )
    out = sorted(tuple(r) for r in universe.normalize_companies(raw).collect())
    assert out == [
        ("0000000042", "ABC", ""),
        ("0000000042", "ABC", "2834"),
        ("0000000042", "LONG", ""),
        ("12345678901", "BIG", "7"),
    ]
    rejects = universe.rejected_companies(raw).collect()
    assert [(r.raw_cik, r.reason) for r in rejects] == [("x", "bad_cik")]
    again = universe.normalize_companies(universe.normalize_companies(raw))
    assert sorted(tuple(r) for r in again.collect()) == out


def test_iso_dates_are_cast_and_odd_text_reads_as_before(spark):
    texts = {"2024-02-29": "2024-02-29", "0001-01-01": "0001-01-01", "+12024-01-05": "+12024-01-05", "-2024-01-05": "-2024-01-05"}
    texts |= dict.fromkeys(["2023-02-29", "2024-13-01", "2024-1-5", "2024-01-05 ", "2024-01-05\n", "2024-01-05T00:00:00", "20240105", "abc", "", None])
    out = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_date("t").cast("string").alias("d"))
    assert {r.t: r.d for r in out.collect()} == texts
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RLIKE") < plan.index("gettimestamp")  # the pattern is only for text that is no plain date


def _docs(spark, rows):
    return spark.createDataFrame(rows, SUBMISSIONS)


def test_explode_stops_at_shortest_array_and_skips_missing(spark):
    recent = {"accessionNumber": ["a1", "a2", "a3"], "form": ["10-K", "10-Q", "8-K"],
              "reportDate": ["2024-12-31", ""], "filingDate": ["2025-02-01", "2025-05-01", "2025-06-01"]}
    docs = _docs(spark, [
        ("0000000001", "One", "1", {"recent": recent}, None),
        ("0000000002", "Two", "1", {"recent": None}, None),
        ("0000000003", "Three", "1", {"recent": dict(recent, form=None)}, None),
    ])
    rows = filings.explode_filings(docs).orderBy("cik", "pos").collect()
    assert [(r.cik, r.pos, r.accession_number, r.report_date) for r in rows] == [
        ("0000000001", 0, "a1", D(2024, 12, 31)),
        ("0000000001", 1, "a2", None),
    ]


def _filings(spark, rows):
    return spark.createDataFrame(
        rows, "cik string, pos int, accession_number string, form_type string, report_date date, filing_date date"
    )


def test_eligible_forms_cutoff_and_own_filer(spark):
    as_of = D(2026, 12, 31)
    cutoff = as_of - dt.timedelta(days=1825)
    rows = _filings(spark, [
        ("0000000042", 0, "0000000042-26-000001", "10-K", D(2026, 9, 30), cutoff),
        ("0000000042", 1, "0000000042-26-000002", "10-K", D(2026, 9, 30), cutoff - dt.timedelta(days=1)),
        ("0000000042", 2, "0000000042-26-000003", "10-K/A", D(2026, 9, 30), as_of),
        ("0000000042", 3, "0000000043-26-000004", "10-Q", D(2026, 9, 30), as_of),
        ("0000000042", 4, "0000000042-26-000005", "10-Q", None, as_of),
        ("0000000042", 5, "", "10-Q", D(2026, 9, 30), as_of),
        ("0000000042", 6, "42-26-000006", "20-F", D(2026, 9, 30), as_of),
    ])
    kept = sorted(r.pos for r in filings.eligible_filings(rows, as_of=as_of).collect())
    assert kept == [0, 6]
    assert sorted(r.pos for r in filings.eligible_filings(rows, as_of=as_of, mode="annual").collect()) == [0, 6]
    assert filings.eligible_filings(rows, as_of=as_of, mode="quarterly").count() == 0


def test_family_is_a_substring_test(spark):
    rows = _filings(spark, [
        ("1", i, f"a{i}", form, D(2025, 1, 1), D(2025, 2, 1))
        for i, form in enumerate(["10-K/A", "20-F/A", "8-K", "40-F", "10-Q"])
    ])
    fam = {r.form_type: r.family for r in filings.storage_keys(rows).collect()}
    assert fam == {"10-K/A": "annual", "20-F/A": "annual", "8-K": "quarterly", "40-F": "quarterly", "10-Q": "quarterly"}
    key = filings.storage_keys(rows).filter("pos = 0").first().store_key
    assert key == "annual/0000000001/2025-01-01"


def _store(spark, rows):
    full = []
    for family, cik, report_date, accession, written in rows:
        full.append((family, cik, report_date, "2024-12-31", accession, None, None, None, 1, written) + (None,) * 24)
    return spark.createDataFrame(full, STORED_FILINGS)


def test_manifest_takes_latest_write_and_counts_versions(spark):
    st = _store(spark, [
        ("annual", "1", D(2024, 12, 31), "b", dt.datetime(2025, 3, 1)),
        ("annual", "1", D(2024, 12, 31), "a", dt.datetime(2025, 3, 2)),
        ("annual", "1", D(2024, 12, 31), "a", dt.datetime(2025, 3, 2)),
        ("annual", "1", D(2024, 12, 31), None, dt.datetime(2025, 3, 2)),
        ("annual", "2", D(2024, 12, 31), "", dt.datetime(2025, 3, 2)),
    ])
    rows = {r.cik: r for r in store.store_manifest(st).collect()}
    assert (rows["1"].accession, rows["1"].versions, rows["1"].xbrl_status) == ("a", 4, "ok")
    assert rows["2"].accession is None
    cur = store.current_store(st)
    assert store.current_store(cur).exceptAll(cur).count() == 0


def test_limit_companies_cuts_at_first_row_of_next_company(spark):
    items = spark.createDataFrame(
        [(0, "A"), (1, "B"), (2, "A"), (3, "C"), (4, "A")], "position int, cik string"
    )
    out = [r.position for r in filings.limit_companies(items, 2, ["position"]).orderBy("position").collect()]
    assert out == [0, 1, 2]
    assert filings.limit_companies(items, 0, ["position"]).count() == 5
    assert filings.limit_companies(items, 5, ["position"]).count() == 5


def test_assign_slices_round_robin_and_remote(spark):
    queue = spark.createDataFrame([(i, f"a{i}") for i in range(6)], "position bigint, accession_number string")
    rows = assign_slices(queue, 3, 1).orderBy("position").collect()
    assert [r.backend for r in rows] == ["remote", "local", "local", "remote", "local", "local"]
    assert [r.slice for r in rows] == [0, 1, 2, 0, 1, 2]


def test_rank_and_latest_per_family_break_ties_by_position(spark):
    rows = _filings(spark, [
        ("1", 0, "a0", "10-Q", D(2025, 3, 31), D(2025, 5, 1)),
        ("1", 1, "a1", "10-Q", D(2025, 3, 31), D(2025, 5, 1)),
        ("1", 2, "a2", "10-K", D(2024, 12, 31), D(2025, 2, 1)),
        ("2", 0, "b0", "10-K", D(2023, 12, 31), D(2024, 2, 1)),
    ])
    ranks = {(r.cik, r.pos): r.rank for r in filings.rank_filings(rows).collect()}
    assert ranks == {("1", 0): 1, ("1", 1): 2, ("1", 2): 3, ("2", 0): 1}
    latest = {(r.cik, r.family): r.accession_number for r in filings.latest_per_family(rows).collect()}
    assert latest == {("1", "quarterly"): "a0", ("1", "annual"): "a2", ("2", "annual"): "b0"}


def test_shard_universe_balances(spark):
    comps = spark.createDataFrame([(str(i), f"T{i:03d}", "") for i in range(20)] + [("99", "", "")], "cik string, ticker string, sic string")
    out = universe.shard_universe(comps, 6).collect()
    sizes = {}
    for r in out:
        sizes[r.shard] = sizes.get(r.shard, 0) + 1
    assert len(out) == 20 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {r.ticker: r.shard for r in out}["T000"] == 0


def test_pending_downloads_pages_through_the_cache(spark):
    comps = spark.createDataFrame([(f"{i:010d}", "T", "") for i in range(1, 8)], "cik string, ticker string, sic string")
    facts = spark.createDataFrame([("0000000002",), ("0000000005",)], "cik string")
    first = [r.cik for r in universe.pending_downloads(comps, facts, 3).orderBy("ordinal").collect()]
    assert first == ["0000000001", "0000000003", "0000000004"]
    cache = facts.unionByName(spark.createDataFrame([(c,) for c in first], "cik string"))
    second = [r.cik for r in universe.pending_downloads(comps, cache, 3).orderBy("ordinal").collect()]
    assert second == ["0000000006", "0000000007"]
    full = facts.unionByName(spark.createDataFrame([(f"{i:010d}",) for i in range(1, 8)], "cik string"))
    assert universe.pending_downloads(comps, full, 3).count() == 0


def test_attach_company_repeats_filings_per_universe_row(spark):
    rows = _filings(spark, [("0000000042", 0, "0000000042-25-000001", "10-K", D(2024, 12, 31), D(2025, 2, 1))])
    comps = spark.createDataFrame([("0000000042", "A", ""), ("0000000042", "B", ""), ("0000000043", "C", "")],
                                  "cik string, ticker string, sic string")
    out = sorted(r.ticker for r in filings.attach_company(rows, comps).collect())
    assert out == ["A", "B"]


def test_hash_slices_are_stable_and_cover_every_item(spark):
    from ledgerloom.plans.planning import hash_slices

    items = spark.createDataFrame([(f"a{i}",) for i in range(200)], "accession_number string")
    first = {r.accession_number: (r.slice, r.backend) for r in hash_slices(items, ["accession_number"], 4, 1).collect()}
    again = {r.accession_number: (r.slice, r.backend) for r in hash_slices(items.repartition(7), ["accession_number"], 4, 1).collect()}
    assert first == again and len(first) == 200
    assert {s for s, _ in first.values()} == {0, 1, 2, 3}
    assert all((b == "remote") == (s == 0) for s, b in first.values())
