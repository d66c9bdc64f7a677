"""Queue decoding, redelivery, dead letters, price upserts and shard merges on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.ordering import keep_last, number_rows
from ledgerloom.operators import prices, queue
from ledgerloom.plans import markets
from ledgerloom.schemas import DAILY_PRICES, MESSAGES
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versions import current_parts
from tests.conftest import data_dir

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def test_decode_messages_reasons_and_defaults(spark):
    # Made-up queue bodies, some deliberately broken.
    bodies = [
        ("m1", '{"cik": "42", "ticker": " abc ", "form_type": "10-K", "accession_number": "0000000042-26-000001"}'),
        ("m2", '{"cik": "42", "form_type": "10-K", "accession_number": "x"}'),
        ("m3", '{"cik": "4x2", "ticker": "A", "form_type": "10-K", "accession_number": "x"}'),
        ("m4", "{'cik': '42'}"),
        ("m5", '{"cik": "42", "ticker": "A"'),
        ("m6", "[1, 2]"),
        ("m7", ""),
        ("m8", '{"ticker":"B","accession_number":"y","form_type":"10-Q","cik":7,"sic":" 1 ","report_date":"2026-03-31","filing_date":"bad"}'),
    ]
    rows = [(m, b, T0, 1, "main") for m, b in bodies]
    out = {r.message_id: r for r in queue.decode_messages(_messages(spark, rows)).collect()}
    assert (out["m1"].valid, out["m1"].cik, out["m1"].ticker, out["m1"].sic) == (True, "0000000042", "ABC", "")
    assert out["m2"].reason == "missing_field" and out["m2"].cik is None
    assert out["m3"].reason == "bad_cik"
    assert [out[m].reason for m in ("m4", "m5", "m6", "m7")] == ["not_json"] * 4
    assert (out["m8"].cik, out["m8"].sic, out["m8"].report_date, out["m8"].filing_date) == (
        "0000000007", "1", dt.date(2026, 3, 31), None)


def test_delivery_history_and_routing(spark):
    rows = [("a", "{}", T0, 1, "main"), ("a", "{}", T0 + dt.timedelta(hours=1), 2, "main"),
            ("b", "{}", T0, 1, "main"), ("c", "{}", T0, 4, "dlq")]
    hist = {r.message_id: r for r in queue.delivery_history(_messages(spark, rows)).collect()}
    assert (hist["a"].deliveries, hist["a"].retried, hist["a"].dead) == (2, True, False)
    assert (hist["b"].retried, hist["c"].dead) == (False, True)
    outcomes = spark.createDataFrame([("a", 1, "error"), ("b", 3, "error"), ("c", 1, "ok"), ("d", 1, "skipped")],
                                     "message_id string, receive_count int, status string")
    routed = queue.route_outcomes(outcomes, 3)
    assert [(r.message_id, r.receive_count) for r in routed["retry"].collect()] == [("a", 2)]
    assert [r.message_id for r in routed["dead"].collect()] == ["b"]
    assert sorted(r.message_id for r in routed["done"].collect()) == ["c", "d"]


def test_older_redelivery_never_wins(spark):
    new = '{"cik":"1","ticker":"A","form_type":"10-K","accession_number":"0000000001-26-000002","report_date":"2025-12-31","filing_date":"2026-02-01"}'
    old = '{"cik":"1","ticker":"A","form_type":"10-K","accession_number":"0000000001-25-000001","report_date":"2025-12-31","filing_date":"2025-02-01"}'
    undated = '{"cik":"1","ticker":"A","form_type":"10-K","accession_number":"u-1"}'
    rows = [("n", new, T0, 1, "main"), ("o", old, T0 + dt.timedelta(days=2), 2, "main"),
            ("u", undated, T0, 1, "main"), ("u2", undated, T0 - dt.timedelta(days=3), 1, "main")]
    items = queue.winning_items(queue.candidate_items(queue.decode_messages(_messages(spark, rows))))
    got = sorted((r.accession_number, str(r.filing_date)) for r in items.collect())
    assert got == [("0000000001-26-000002", "2026-02-01"), ("u-1", "2026-01-05")]


def test_dead_letter_reconciliation(spark):
    from tests.test_planning_edges import _store

    stored = _store(spark, [("annual", "0000000001", dt.date(2025, 12, 31), "0000000001-26-000002", T0)])
    body = '{"cik":"1","ticker":"A","form_type":"10-K","accession_number":"0000000001-26-000002"}'
    lost = '{"cik":"1","ticker":"A","form_type":"10-K","accession_number":"0000000001-26-000009"}'
    rows = [("d1", body, T0, 4, "dlq"), ("d1", body, T0, 3, "main"), ("d2", lost, T0, 4, "dlq"), ("d3", "oops", T0, 4, "dlq")]
    out = {r.message_id: (r.stored, r.lost) for r in queue.reconcile_dead_letters(_messages(spark, rows), stored).collect()}
    assert out == {"d1": (True, False), "d2": (False, True), "d3": (False, True)}


def _prices(spark, rows):
    full = [(sid, "T", d, 2.0, 1.0, close, 10.0, 5.0, shard, loaded) for sid, d, close, shard, loaded in rows]
    return spark.createDataFrame(full, DAILY_PRICES)


def test_upsert_fresh_wins_and_is_idempotent(spark):
    d1, d2 = dt.date(2026, 1, 2), dt.date(2026, 1, 5)
    prior = prices.current_prices(_prices(spark, [(1, d1, 10.0, 0, T0), (1, d2, 11.0, 0, T0)]))
    fresh = _prices(spark, [(1, d2, 12.0, 0, T0 - dt.timedelta(days=1)), (2, d2, 5.0, 1, T0)]).drop("shard")
    once = prices.upsert(prior.drop("shard"), fresh)
    got = {(r.security_id, r.trade_date): r.close for r in once.collect()}
    assert got == {(1, d1): 10.0, (1, d2): 12.0, (2, d2): 5.0}
    twice = prices.upsert(once, fresh)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_merge_shards_keeps_prior_rows_of_missing_shard(spark):
    d = dt.date(2026, 1, 2)
    prior = _prices(spark, [(1, d, 10.0, 0, T0), (2, d, 20.0, 3, T0)])
    shards = _prices(spark, [(1, d, 11.0, 0, T0 + dt.timedelta(days=1))])
    out = {r.security_id: (r.close, r.from_prior) for r in prices.merge_shards(shards, prior.drop("shard")).collect()}
    assert out == {1: (11.0, False), 2: (20.0, True)}


def test_incremental_window_bounds(spark):
    src = _prices(spark, [(1, dt.date(2026, 1, d), float(d), 0, T0) for d in range(1, 29)])
    prior = src.filter("trade_date <= '2026-01-20'")
    win = prices.incremental_window(src, prior, dt.date(2026, 1, 25), overlap_days=5)
    days = sorted(r.trade_date.day for r in win.collect())
    assert days == list(range(15, 26))
    assert prices.incremental_window(src, prior, dt.date(2026, 1, 25), force=True).count() == 25
    assert prices.incremental_window(src, None, dt.date(2026, 1, 25)).count() == 25


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 9)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_keep_last_and_numbering_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    expect = {}
    for k, o, v in rows:
        expect[k] = max(expect.get(k, (o, v)), (o, v))
    got = {r.k: (r.o, r.v) for r in keep_last(df.repartition(parts), ["k"], ["o"]).collect()}
    assert got == expect
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        numbered = number_rows(df, ["o", "v", "k"], by=["k"], name="n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for k in expect:
        seq = sorted((r.o, r.v, r.n) for r in numbered if r.k == k)
        assert [n for _, _, n in seq] == list(range(len(seq)))


def test_route_failures_writes_dead_letters_and_retries(spark, scratch):
    import os

    from ledgerloom.plans import queue_jobs
    from tests.conftest import data_dir

    history = queue_jobs.route_failures(spark, data_dir("sf0.01"), folder=os.path.join(scratch, "route"))
    dead = spark.read.parquet(os.path.join(scratch, "route", "dead"))
    retry = spark.read.parquet(os.path.join(scratch, "route", "input", "retry-batch-0"))
    assert dead.count() == history.filter("dead").count()
    assert retry.count() == history.filter("retried and not dead").count()
    bumped = retry.join(history, "message_id").filter("receive_count = deliveries + 1").count()
    assert bumped == retry.count()


def test_poller_messages_decode_back_to_the_same_items(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from ledgerloom.plans import queue_jobs
    from tests.conftest import data_dir

    folder = os.path.join(scratch, "poll")
    items = queue_jobs.filing_poller(spark, data_dir("sf0.1"), folder=folder, day_from="2026-01-01", day_to="2026-12-31")
    bodies = spark.read.text(os.path.join(folder, "queue")).select(
        F.monotonically_increasing_id().cast("string").alias("message_id"), F.col("value").alias("body"),
        F.current_timestamp().alias("sent_at"), F.lit(1).alias("receive_count"), F.lit("main").alias("queue"),
    )
    decoded = queue.decode_messages(bodies).filter("valid").select(*queue.ITEM_COLUMNS)
    assert items.count() > 0 and decoded.count() == items.count()
    assert decoded.exceptAll(items.select(*queue.ITEM_COLUMNS)).count() == 0


def test_a_nightly_run_writes_only_the_months_of_its_window(spark, scratch):
    source = read_table(spark, data_dir("sf0.001"), "daily_prices")
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(scratch) for f in names if "/month=" in d}
    first = markets.price_upsert_run(spark, source.filter("trade_date <= '2026-06-30'"), scratch, "2026-06-30")
    before, older = files(), {m: v for m, v in current_parts(spark, scratch).items() if m < "2026-06"}
    second = markets.price_upsert_run(spark, source, scratch, "2026-07-02", overlap_days=5)
    assert first[-1] == "2026-06" and second == ["2026-06", "2026-07"]
    assert before.items() <= files().items()
    assert older.items() <= current_parts(spark, scratch).items()
    want = prices.current_prices(source.filter("trade_date <= '2026-07-02'")).select(*markets.PRICE_COLUMNS)
    for _ in range(2):  # a rerun on the same day is harmless
        got = markets.price_table(spark, scratch).select(*markets.PRICE_COLUMNS)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
        markets.price_upsert_run(spark, source, scratch, "2026-07-02", overlap_days=5)
