"""Store, mapping-audit, accounting and response jobs over the input tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import accounting, mappings, responses, store
from ledgerloom.plans.planning import all_filings, companies
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.versions import publish


def current(spark: SparkSession, root: str) -> DataFrame:
    return store.current_store(read_table(spark, root, "stored_filings"))


def assignments(spark: SparkSession, root: str) -> DataFrame:
    return mappings.parse_assignments(current(spark, root))


def parse_assignments_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return assignments(spark, root).select(
        *store.STORE_KEY, "accession", "field", "mapped", "tags"
    )


def assigned_tags_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return mappings.assigned_tags(assignments(spark, root))


def unused_tags_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return mappings.unused_tags(current(spark, root), assignments(spark, root), read_table(spark, root, "facts"))


def mapping_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return mappings.mapping_coverage(current(spark, root), read_table(spark, root, "facts"))


def relevant_definitions_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return mappings.relevant_definitions(assignments(spark, root), read_table(spark, root, "field_dictionary"))


def apply_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return accounting.apply_mapping(assignments(spark, root), read_table(spark, root, "facts"))


def derived(spark: SparkSession, root: str) -> DataFrame:
    return accounting.derive_fields(current(spark, root))


def derive_fields_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return derived(spark, root).select(
        *store.STORE_KEY, "seq", "ceq", "gp", "ib", "oibdp", "lt", "ni", "lt_noncurrent", "dltt"
    )


def identity_residuals_job(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    prepare(spark)
    return accounting.identity_residuals(current(spark, root), tolerance)


def panels(spark: SparkSession, root: str) -> DataFrame:
    """Annual and quarterly fundamentals panels, one row per (family, cik, datadate)."""
    return store.build_panels(derived(spark, root)).select(*store.PANEL_COLUMNS)


PANEL_OUTPUT = [
    "family", "cik", "datadate", "report_date", "accession",
    "at", "lt", "seq", "ceq", "sale", "ib", "ni", "dltt",
]


def write_panels(merged: DataFrame, folder: str) -> list[str]:
    """Publish each family's panel as a new version of its own output (full recompute)."""
    return [publish(merged.filter(F.col("family") == family), f"{folder}/{family}") for family in ("annual", "quarterly")]


def filings_aggregator(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Recompute both fundamentals panels from the store, write them and return them read back."""
    prepare(spark)
    folder = folder or run_folder(spark, "panels")
    annual, quarterly = write_panels(panels(spark, root), folder)
    out = spark.read.parquet(annual).unionByName(spark.read.parquet(quarterly))
    return out.select(*PANEL_OUTPUT)


def completions(spark: SparkSession, root: str) -> DataFrame:
    return responses.assemble_completions(read_table(spark, root, "chunks"))


def assemble_completions_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return completions(spark, root)


def answers(spark: SparkSession, root: str) -> DataFrame:
    return responses.split_reasoning(completions(spark, root))


def split_reasoning_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return answers(spark, root).select("request_id", "thinking", "answer")


def recovered(spark: SparkSession, root: str) -> DataFrame:
    return responses.extract_json(answers(spark, root).filter(F.col("kind") == "map"))


def extract_json_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return recovered(spark, root).select("request_id", "accession_number", "json", "error")


def coerce_scalars_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return responses.coerce_scalars(recovered(spark, root))


def gated(spark: SparkSession, root: str) -> DataFrame:
    return responses.gate_reflections(answers(spark, root).filter(F.col("kind") == "review"))


def gate_reflections_job(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Gate the reviews and write the share of rejected ones as a one-row report."""
    prepare(spark)
    out = gated(spark, root).select("request_id", "accession_number", "text", "accepted")
    responses.reject_rate(out).write.mode("append").json(report or run_folder(spark, "review_gate"))
    return out


def filing_forms(spark: SparkSession, root: str) -> DataFrame:
    return all_filings(spark, root).select("accession_number", "form_type")


def insights(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    return mappings.render_insights(
        gated(spark, root),
        current(spark, root),
        filing_forms(spark, root),
        companies(spark, root),
        read_table(spark, root, "facts"),
        now,
    )


def write_insights(docs: DataFrame, folder: str) -> dict:
    """Store one document per (cik, accession) as a new version; a failed write is reported, never raised."""
    try:
        return {"written": True, "error": None, "path": publish(docs, folder)}
    except Exception as exc:  # the filing itself is already stored; the document is optional
        return {"written": False, "error": f"{type(exc).__name__}: {exc}"}


def render_insights_job(
    spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    prepare(spark)
    folder = run_folder(spark, "insights")
    status = write_insights(insights(spark, root, now), folder)
    if not status["written"]:
        raise RuntimeError(json.dumps(status))
    return spark.read.parquet(status["path"])


def render_review_prompts_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return mappings.render_review_prompts(
        current(spark, root),
        derived(spark, root),
        assignments(spark, root),
        read_table(spark, root, "facts"),
        read_table(spark, root, "field_dictionary"),
    )


def identity_flag_rates_job(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    prepare(spark)
    return accounting.identity_flag_rates(accounting.identity_residuals(current(spark, root), tolerance))
