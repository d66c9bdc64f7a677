"""Queries of our own: reporting lags and identity flag rates, checked against brute force."""

from __future__ import annotations

import pandas as pd

from ledgerloom.plans import audit, planning
from tests.conftest import data_dir


def test_filing_lag_matches_brute_force(spark):
    root = data_dir("sf0.01")
    got = planning.filing_lag_job(spark, root).toPandas().set_index(["family", "report_year"]).sort_index()
    rows = planning.all_filings(spark, root).filter("form_type in ('10-K', '20-F', '10-Q')").toPandas()
    rows = rows.dropna(subset=["report_date", "filing_date"])
    rows["family"] = rows["form_type"].map(lambda f: "annual" if ("10-K" in f or "20-F" in f) else "quarterly")
    rows["report_year"] = pd.to_datetime(rows["report_date"]).dt.year
    rows["lag"] = (pd.to_datetime(rows["filing_date"]) - pd.to_datetime(rows["report_date"])).dt.days
    for (family, year), g in rows.groupby(["family", "report_year"]):
        row = got.loc[(family, year)]
        assert row["n"] == len(g) and row["max_days"] == g["lag"].max()
        assert abs(row["mean_days"] - g["lag"].mean()) < 1e-9
        ordered = sorted(g["lag"])
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row["median_days"]]
        target, slack = 0.5 * len(ordered), 0.01 * len(ordered) + 1
        assert ranks and min(ranks) - slack <= target <= max(ranks) + slack
    assert len(got) == rows.groupby(["family", "report_year"]).ngroups


def test_identity_flag_rates_bounds(spark):
    out = audit.identity_flag_rates_job(spark, data_dir("odd")).collect()
    assert out and all(0.0 <= r.flag_rate <= 1.0 and r.flagged <= r.n for r in out)
