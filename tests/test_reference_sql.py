"""Each query with reference SQL gives the same rows as that SQL, at two scales and on odd data."""

from __future__ import annotations

import pytest

from ledgerloom.plans import audit, markets, planning, predictors, queue_jobs, reference_sql, reference_sql_names
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir

JOBS = {
    "normalize_companies": planning.normalize_companies_job,
    "explode_filings": planning.explode_filings_job,
    "eligible_filings": planning.eligible_filings_job,
    "storage_keys": planning.storage_keys_job,
    "attach_company": planning.attach_company_job,
    "rank_filings": planning.rank_filings_job,
    "latest_per_family": planning.latest_per_family_job,
    "limit_companies": planning.limit_companies_job,
    "classify_changes": planning.classify_changes_job,
    "apply_skip_list": planning.apply_skip_list_job,
    "missing_filings_scan": planning.missing_filings_scan,
    "change_counts": planning.change_counts_job,
    "queue_summary": planning.queue_summary_job,
    "shard_universe": planning.shard_universe_job,
    "pending_downloads": planning.pending_downloads_job,
    "store_manifest": planning.store_manifest_job,
    "current_store": planning.current_store_job,
    "run_summary": queue_jobs.run_summary,
}
for _name in ("derive_fields", "identity_residuals", "apply_mapping", "assigned_tags", "unused_tags",
              "mapping_coverage", "relevant_definitions", "parse_assignments"):
    JOBS[_name] = getattr(audit, f"{_name}_job")
for _name in ("security_returns_daily", "security_returns_monthly", "high_low_spread", "link_estimates",
              "security_crosswalk", "market_returns", "monthly_fundamentals", "signal_master"):
    JOBS[_name] = getattr(markets, f"{_name}_job")
for _name in ("route_failures", "reconcile_dead_letters", "read_filing_stream", "dedupe_redeliveries",
              "filing_poller", "progress_counts_stream"):
    JOBS[_name] = getattr(queue_jobs, _name)
JOBS["estimate_consensus"] = predictors.estimate_consensus
JOBS["overnight_report"] = predictors.overnight_report
JOBS["identity_flag_rates"] = audit.identity_flag_rates_job
JOBS["assemble_completions"] = audit.assemble_completions_job
JOBS["filings_aggregator"] = audit.filings_aggregator
JOBS["size_value_factors"] = markets.size_value_factors_job
JOBS["split_reasoning"] = audit.split_reasoning_job
JOBS["gate_reflections"] = audit.gate_reflections_job
JOBS["work_queue_snapshot"] = planning.work_queue_snapshot
JOBS["assign_slices"] = planning.assign_slices_job


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, sf):
    root = data_dir(sf)
    result = JOBS[name](spark, root)
    columns = result.columns
    got = spark_rows(result, columns)
    want = duck_rows(duck(root), reference_sql(name), columns)
    assert got == want, diff(got, want)
