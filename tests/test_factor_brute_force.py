"""Breakpoints and q-factors against brute-force pandas versions over the same inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerloom.operators import market
from ledgerloom.plans import markets
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir


def test_size_breakpoints_ranks_within_tolerance(spark):
    root = data_dir("sf0.1")
    monthly = markets.monthly(spark, root)
    securities = read_table(spark, root, "securities")
    got = market.size_breakpoints_approx(monthly, securities).toPandas()
    common = set(securities.filter("share_code in (10, 11)").toPandas()["security_id"])
    m = monthly.toPandas()
    m = m[m["security_id"].isin(common) & (m["cap"] > 0)]
    for month, g in m.groupby("month"):
        caps = np.sort(g["cap"].to_numpy())
        n = len(caps)
        rows = got[got["month"] == month]
        assert len(rows) == 9 and set(rows["n"]) == {n}
        for _, r in rows.iterrows():
            ranks = np.nonzero(caps == r["breakpoint"])[0] + 1
            target, slack = r["decile"] * n / 10, 0.01 * n + 1
            assert len(ranks) and ranks.min() - slack <= target <= ranks.max() + slack


def _located(june: pd.DataFrame, securities: pd.DataFrame) -> pd.DataFrame:
    j = june.merge(securities, on="security_id", how="left")
    ok = (j["valid_from"] <= j["month"]) & (j["valid_to"].isna() | (j["month"] <= j["valid_to"]))
    j = j[ok].sort_values("valid_from").groupby(["security_id", "month"], as_index=False).last()
    return j[j["share_code"].isin([10, 11])]


def _q_factors(monthly: pd.DataFrame, securities: pd.DataFrame, annual: pd.DataFrame) -> pd.DataFrame:
    monthly = monthly.assign(month=pd.to_datetime(monthly["month"]))
    securities = securities.assign(valid_from=pd.to_datetime(securities["valid_from"]),
                                   valid_to=pd.to_datetime(securities["valid_to"]))
    june = monthly[monthly["month"].dt.month == 6][["security_id", "month", "cap"]].rename(columns={"cap": "size"})
    june["y"] = june["month"].dt.year
    loc = _located(june, securities)
    a = annual[annual["datadate"].str.fullmatch(r"\d{4}-\d{2}-\d{2}")].copy()
    a["dd"] = pd.to_datetime(a["datadate"])
    a["fyear"] = a["dd"].dt.year
    a = a.sort_values("dd").groupby(["cik", "fyear"], as_index=False).last()
    cur = a[["cik", "fyear", "at", "ib"]].assign(y=a["fyear"] + 1).drop(columns="fyear")
    lag = a[["cik", "fyear", "at", "ceq"]].rename(columns={"at": "at_lag", "ceq": "ceq_lag"})
    lag = lag.assign(y=lag["fyear"] + 2).drop(columns="fyear")
    firms = loc.merge(cur, on=["cik", "y"]).merge(lag, on=["cik", "y"])
    firms = firms[(firms["size"] > 0) & (firms["at_lag"] > 0) & (firms["ceq_lag"] > 0)].copy()
    firms["ia"] = firms["at"] / firms["at_lag"] - 1
    firms["roe"] = firms["ib"] / firms["ceq_lag"]
    firms = firms.dropna(subset=["ia", "roe"])
    groups = []
    for y, g in firms.groupby("y"):
        nyse = g[g["exchange"] == "N"]
        if nyse.empty:
            continue
        md = np.percentile(nyse["size"], 50)
        ia = np.percentile(nyse["ia"], [30, 70])
        roe = np.percentile(nyse["roe"], [30, 70])

        def ter(v, bp):
            return "L" if v <= bp[0] else ("M" if v <= bp[1] else "H")

        for _, r in g.iterrows():
            groups.append((r["security_id"], y, ("S" if r["size"] <= md else "B") + ter(r["ia"], ia) + ter(r["roe"], roe)))
    asg = pd.DataFrame(groups, columns=["security_id", "y", "p"])
    held = monthly.copy()
    held["y"] = np.where(held["month"].dt.month >= 7, held["month"].dt.year, held["month"].dt.year - 1)
    prev = monthly[["security_id", "month", "cap"]].rename(columns={"cap": "w"})
    prev["month"] = prev["month"] + pd.offsets.MonthEnd(1)
    held = held.merge(asg, on=["security_id", "y"]).merge(prev, on=["security_id", "month"], how="left")
    held = held[held["ret"].notna() & (held["w"] > 0)]
    rows = []
    names = [s + i + p for s in "SB" for i in "LMH" for p in "LMH"]
    for month, g in held.groupby("month"):
        r = {p: (pg["w"] * pg["ret"]).sum() / pg["w"].sum() for p, pg in g.groupby("p")}

        def side(pos, lab):
            vals = [r.get(p) for p in names if p[pos] == lab]
            return None if any(v is None for v in vals) else sum(vals) / len(vals)

        def diff(a, b):
            return None if a is None or b is None else a - b

        rows.append((month.date(), diff(side(0, "S"), side(0, "B")), diff(side(1, "L"), side(1, "H")),
                     diff(side(2, "H"), side(2, "L")), len(g)))
    return pd.DataFrame(rows, columns=["month", "r_me", "r_ia", "r_roe", "n"])


def test_q_factors_match_brute_force(spark):
    root = data_dir("sf0.1")
    got = markets.q_factors_job(spark, root).toPandas().sort_values("month").reset_index(drop=True)
    want = _q_factors(
        markets.monthly(spark, root).toPandas(),
        read_table(spark, root, "securities").toPandas(),
        markets.annual_panel(spark, root).toPandas(),
    ).sort_values("month").reset_index(drop=True)
    assert list(got["month"]) == list(want["month"])
    assert list(got["n"]) == list(want["n"])
    for c in ("r_me", "r_ia", "r_roe"):
        for a, b in zip(got[c], want[c]):
            assert (pd.isna(a) and b is None) or abs(a - b) < 1e-9


def _synthetic(n_sec: int = 240, seed: int = 7):
    """Made-up securities, monthly returns and annual fundamentals with every portfolio populated."""
    rng = np.random.default_rng(seed)
    months = pd.date_range("2021-01-31", "2024-12-31", freq="ME")
    sec = pd.DataFrame({
        "security_id": np.arange(n_sec, dtype="int64") + 1000,
        "ticker": [f"S{i}" for i in range(n_sec)],
        "cik": [f"{i + 1:010d}" for i in range(n_sec)],
        "cusip": "X" * 9, "company_name": "Made-up Co",
        "exchange": np.where(np.arange(n_sec) % 3 == 0, "Q", "N"),
        "share_code": np.where(np.arange(n_sec) % 17 == 0, 12, 10).astype("int32"),
        "valid_from": pd.Timestamp("2015-01-01").date(), "valid_to": None,
    })
    rows = []
    for sid in sec["security_id"]:
        cap = float(rng.lognormal(12, 1.5))
        for m in months:
            ret = float(rng.normal(0.01, 0.08))
            cap *= 1 + ret
            rows.append((int(sid), m.date(), None if rng.random() < 0.02 else ret, 20, 10.0, cap))
    monthly = pd.DataFrame(rows, columns=["security_id", "month", "ret", "n_days", "price", "cap"])
    ann = []
    for i, cik in enumerate(sec["cik"]):
        at = float(rng.lognormal(10, 1))
        for year in range(2019, 2024):
            at *= 1 + float(rng.normal(0.05, 0.2))
            ceq = at * float(rng.uniform(-0.1, 0.6))
            ann.append(("annual", cik, f"{year}-12-31", None, None, at, None, ceq, ceq, None, at * float(rng.normal(0.05, 0.05)), None, None))
    annual = pd.DataFrame(ann, columns=["family", "cik", "datadate", "report_date", "accession", "at", "lt", "seq", "ceq", "sale", "ib", "ni", "dltt"])
    return monthly, sec, annual


def _to_spark(spark, monthly, sec, annual):
    m = spark.createDataFrame(monthly, "security_id bigint, month date, ret double, n_days int, price double, cap double")
    m = m.withColumn("ret", F.when(~F.isnan("ret"), F.col("ret")))
    s = spark.createDataFrame(sec, "security_id bigint, ticker string, cik string, cusip string, company_name string, "
                                   "exchange string, share_code int, valid_from date, valid_to date")
    a = spark.createDataFrame(annual, "family string, cik string, datadate string, report_date date, accession string, "
                                      "at double, lt double, seq double, ceq double, sale double, ib double, ni double, dltt double")
    return m, s, a


def test_q_factors_on_populated_portfolios(spark):
    from ledgerloom.operators import factors

    monthly, sec, annual = _synthetic()
    got = factors.q_factors(*_to_spark(spark, monthly, sec, annual)).toPandas().sort_values("month").reset_index(drop=True)
    want = _q_factors(monthly, sec, annual).sort_values("month").reset_index(drop=True)
    assert len(got) == len(want) > 12
    assert got["r_me"].notna().sum() > 12
    assert list(got["n"]) == list(want["n"])
    for c in ("r_me", "r_ia", "r_roe"):
        for a, b in zip(got[c], want[c]):
            assert (pd.isna(a) and b is None) or abs(a - b) < 1e-9


def test_size_value_factors_on_populated_portfolios(spark):
    from ledgerloom.operators import factors

    monthly, sec, annual = _synthetic(seed=11)
    got = factors.size_value_factors(*_to_spark(spark, monthly, sec, annual)).toPandas().sort_values("month")
    m = monthly.assign(month=pd.to_datetime(monthly["month"]))
    s = sec.assign(valid_from=pd.to_datetime(sec["valid_from"]), valid_to=pd.to_datetime(sec["valid_to"]))
    june = m[m["month"].dt.month == 6][["security_id", "month", "cap"]].rename(columns={"cap": "size"})
    june["y"] = june["month"].dt.year
    loc = _located(june, s)
    dec = m[m["month"].dt.month == 12][["security_id", "month", "cap"]].rename(columns={"cap": "dec_cap"})
    dec["y"] = dec["month"].dt.year + 1
    a = annual.assign(y=pd.to_datetime(annual["datadate"]).dt.year + 1)[["cik", "y", "ceq"]].rename(columns={"ceq": "be"})
    f = loc.merge(a, on=["cik", "y"]).merge(dec[["security_id", "y", "dec_cap"]], on=["security_id", "y"], how="left")
    f = f[(f["be"] > 0) & (f["size"] > 0) & (f["dec_cap"] > 0)].assign(bm=lambda d: d["be"] / d["dec_cap"])
    asg = []
    for y, g in f.groupby("y"):
        nyse = g[g["exchange"] == "N"]
        md, (b30, b70) = np.percentile(nyse["size"], 50), np.percentile(nyse["bm"], [30, 70])
        for _, r in g.iterrows():
            asg.append((r["security_id"], y, ("S" if r["size"] <= md else "B") + ("L" if r["bm"] <= b30 else "M" if r["bm"] <= b70 else "H")))
    asg = pd.DataFrame(asg, columns=["security_id", "y", "p"])
    held = m.assign(y=np.where(m["month"].dt.month >= 7, m["month"].dt.year, m["month"].dt.year - 1))
    prev = m[["security_id", "month", "cap"]].rename(columns={"cap": "w"})
    prev["month"] = prev["month"] + pd.offsets.MonthEnd(1)
    held = held.merge(asg, on=["security_id", "y"]).merge(prev, on=["security_id", "month"], how="left")
    held = held[held["ret"].notna() & (held["w"] > 0)]
    want = {}
    for month, g in held.groupby("month"):
        r = {p: (pg["w"] * pg["ret"]).sum() / pg["w"].sum() for p, pg in g.groupby("p")}
        smb = (r["SL"] + r["SM"] + r["SH"]) / 3 - (r["BL"] + r["BM"] + r["BH"]) / 3
        hml = (r["SH"] + r["BH"]) / 2 - (r["SL"] + r["BL"]) / 2
        want[month.date()] = (smb, hml, len(g))
    assert len(got) == len(want) > 12
    for _, row in got.iterrows():
        smb, hml, n = want[row["month"]]
        assert abs(row["smb"] - smb) < 1e-9 and abs(row["hml"] - hml) < 1e-9 and row["n"] == n
