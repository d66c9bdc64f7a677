"""Predictors and their portfolios against plain per-security loops."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import accounting, linking, predictors, store
from ledgerloom.plans import predictors as jobs
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versions import read_current
from tests.conftest import data_dir


def number(day) -> int:
    return day.year * 12 + day.month


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """The panel, its folder and the tables it was made from."""
    folder = str(tmp_path_factory.mktemp("panel"))
    panel = jobs.predictor_panel(spark, data_dir("sf0.001"), folder).collect()
    daily, monthly = (read_current(spark, f"{folder}/{name}").collect() for name in ("daily", "monthly"))
    return panel, daily, monthly


def test_panel_matches_loops(spark, made):
    panel, daily, monthly = made
    root = data_dir("sf0.001")
    filings = accounting.derive_fields(store.current_store(read_table(spark, root, "listed_filings")))
    annual = {(r.cik, number(r.month)): r for r in linking.monthly_fundamentals(store.build_panels(filings).filter("family = 'annual'")).collect()}
    owner = {r.security_id: r.cik for r in read_table(spark, root, "listed_securities").orderBy("valid_from").collect()}
    rows, days = {(r.security_id, number(r.month)): r for r in monthly}, defaultdict(list)
    for r in daily:
        days[r.security_id, number(r.trade_date)].append(r)
    weights = defaultdict(lambda: [0.0, 0.0])
    for security in {r.security_id for r in monthly}:
        own = sorted((r for r in monthly if r.security_id == security), key=lambda r: r.month)
        for before, r in zip(own, own[1:]):
            if r.ret is not None and before.cap and before.cap > 0:
                weights[number(r.month)][0] += before.cap * r.ret
                weights[number(r.month)][1] += before.cap
    market = {m: a / b for m, (a, b) in weights.items()}
    assert len(panel) == len(monthly)
    filled = defaultdict(int)
    for got in panel:
        s, t = got.security_id, number(got.month)
        row, cap = rows[s, t], rows[s, t].cap if (rows[s, t].cap or 0) > 0 else None
        past = [rows[s, m].ret for m in range(t - 11, t) if (s, m) in rows and rows[s, m].ret is not None]
        pairs = [(market[m], rows[s, m].ret) for m in range(t - 35, t + 1) if (s, m) in rows and rows[s, m].ret is not None and m in market]
        impact = [abs(r.ret) / (r.price * r.volume) for r in days[s, t] if r.ret is not None and r.price * r.volume > 0]
        now, then = annual.get((owner[s], t)), annual.get((owner[s], t - 12))
        want = {
            "size": math.log(cap) if cap else None,
            "reversal": row.ret,
            "momentum": np.prod([1 + r for r in past]) - 1 if len(past) == 11 else None,
            "max_return": max((r.ret for r in days[s, t] if r.ret is not None), default=None),
            "illiquidity": np.mean(impact) if impact else None,
            "beta": np.polyfit(*zip(*pairs), 1)[0] if len(pairs) >= 24 else None,
            "book_to_market": now.ceq / (1000 * cap) if now and now.ceq is not None and cap else None,
            "asset_growth": now["at"] / then["at"] - 1 if now and then and (now["at"] or 0) > 0 and (then["at"] or 0) > 0 else None,
        }
        for name, value in want.items():
            filled[name] += value is not None
            assert got[name] == (None if value is None else pytest.approx(value, rel=1e-7, abs=1e-12)), (name, got)
    assert all(filled[name] for name in predictors.PREDICTORS)


def test_portfolios_match_loops(spark, made):
    panel, _, monthly = made
    returns = {(r.security_id, number(r.month)): r for r in monthly}
    months, want = {number(r.month) for r in monthly}, {}
    for name in predictors.PREDICTORS:
        for t in months:
            ranked = sorted((r[name], r.security_id) for r in panel if number(r.month) == t and r[name] is not None and (returns[r.security_id, t].cap or 0) > 0)
            if len(ranked) < 5 or t + 1 not in months:
                continue
            groups = defaultdict(list)
            for i, (_, s) in enumerate(ranked):
                after = returns.get((s, t + 1))
                if after and after.ret is not None:
                    groups[5 * i // len(ranked)].append((returns[s, t].cap, after.ret))
            low, high = (sum(c * r for c, r in groups[g]) / sum(c for c, _ in groups[g]) if groups[g] else None for g in (0, 4))
            want[name, t + 1] = (low, high, len(ranked))
    got = jobs.predictor_portfolios(spark, data_dir("sf0.001")).collect()
    assert {(r.predictor, number(r.month)) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        low, high, n = want[r.predictor, number(r.month)]
        assert (r.low, r.high, r.n) == (pytest.approx(low), pytest.approx(high), n)
        assert r.spread == (None if None in (low, high) else pytest.approx(high - low, abs=1e-12))


def test_later_prices_change_no_month(spark, made):
    panel, daily, monthly = made
    cut = sorted({r.month for r in monthly})[-8]
    frames = [spark.createDataFrame(rows) for rows in (daily, monthly)]
    frames = [f.filter(F.col(day) <= F.lit(cut)) for f, day in zip(frames, ("trade_date", "month"))]
    none = spark.createDataFrame([], "cik string, month date, ceq double, at double")
    market = frames[1].groupBy("month").agg(F.avg("ret").alias("vw"))
    owners = spark.createDataFrame([], "security_id bigint, valid_from date, cik string")
    early = predictors.predictor_panel(*frames, market, owners, none).collect()
    known = {(r.security_id, r.month): r for r in panel}
    for r in early:
        for name in ("size", "reversal", "momentum", "max_return", "illiquidity"):
            assert r[name] == (None if known[r.security_id, r.month][name] is None else pytest.approx(known[r.security_id, r.month][name]))
