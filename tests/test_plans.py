"""Plan checks: no cartesian products or nested-loop joins, and no Python outside the model and state steps."""

from __future__ import annotations

import pytest

from ledgerloom.operators import accounting, linking, mappings, market, prices, queue, store
from ledgerloom.plans import audit, markets, planning
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def plans(spark):
    return _plans(spark, data_dir("sf0.01"))


def _plans(spark, root):
    def t(name):
        return read_table(spark, root, name)

    cur = store.current_store(t("stored_filings"))
    assign = mappings.parse_assignments(cur)
    daily = markets.daily(spark, root)
    return {
        "missing_filings_scan": planning.pending_scan(spark, root),
        "classify_changes": planning.classify_changes_job(spark, root),
        "limit_input": planning.work_items(spark, root),
        "mapping_coverage": mappings.mapping_coverage(cur, t("facts")),
        "unused_tags": mappings.unused_tags(cur, assign, t("facts")),
        "apply_mapping": accounting.apply_mapping(assign, t("facts")),
        "identity_residuals": accounting.identity_residuals(cur),
        "completions": audit.recovered(spark, root),
        "market_returns": market.market_returns(daily, market.security_returns_monthly(daily)),
        "spread": market.high_low_spread(prices.current_prices(t("daily_prices"))),
        "crosswalk": linking.security_crosswalk(t("securities"), planning.companies(spark, root)),
        "links": linking.link_estimates(t("estimates"), t("securities")),
        "signal_master": linking.signal_master(daily, t("securities"), markets.fundamentals(spark, root)),
        "factors": markets.size_value_factors_job(spark, root),
        "dead_letters": queue.reconcile_dead_letters(t("messages"), t("stored_filings")),
    }


@pytest.mark.parametrize("name", sorted([
    "missing_filings_scan", "classify_changes", "limit_input", "mapping_coverage", "unused_tags", "apply_mapping",
    "identity_residuals", "completions", "market_returns", "spread", "crosswalk", "links", "signal_master",
    "factors", "dead_letters",
]))
def test_plan_has_no_forbidden_operators(plans, name):
    df = plans[name]
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark):
    root = data_dir("sf0.01")
    window = prices.incremental_window(read_table(spark, root, "daily_prices"), None, "2026-01-01")
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trade_date), LessThanOrEqual(trade_date,2026-01-01)]" in plan
    facts = accounting.tag_values(read_table(spark, root, "facts"))
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(context)" in plan and "ReadSchema: struct<accession_number:string,tag:string,value:double,period_end:date,context:string>" in plan
