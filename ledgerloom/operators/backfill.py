"""Map filings through a model and review the mappings: the work of a backfill.

``map_filings`` runs skip checks, builds a mapping prompt per filing, calls
the model, recovers the field-to-tag object, applies it to the filing's
facts, derives the identities and shapes a store row, with one ``ok``,
``skipped`` or ``error`` result per item.  ``review_mappings`` asks the model
to review each stored mapping, gates the reviews, retries rejected ones once
on the local backend and renders insight documents.  Failures are rows,
never exceptions, so one bad filing never stops the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import date_text, explode_entries, json_entries
from ledgerloom.operators import accounting, changes, mappings, responses
from ledgerloom.functions.ordering import keep_last
from ledgerloom.operators.inference import infer_once, with_logged_answers
from ledgerloom.operators.store import STORE_KEY
from ledgerloom.schemas import FIELD_CODES
from ledgerloom.session import run_folder


def field_catalog(dictionary: DataFrame) -> Column:
    """The field dictionary as prompt text, one ``- code: definition`` line per field, from a one-row aggregate."""
    lines = F.transform(
        F.array_sort(F.collect_set(F.struct("field", "definition"))),
        lambda r: F.concat(F.lit("- "), r["field"], F.lit(": "), r["definition"]),
    )
    return dictionary.agg(F.array_join(lines, "\n")).scalar()


def facts_of(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """The facts of the given filings only.

    A semi-join ahead of every per-filing aggregate, so a micro-batch of a
    few filings aggregates its own facts instead of the whole table (the
    planner can also turn it into a runtime filter on the scan).
    """
    return facts.join(filings.select("accession_number").distinct(), "accession_number", "left_semi")


def mapping_prompts(items: DataFrame, facts: DataFrame, catalog: Column) -> DataFrame:
    """One mapping prompt per item, listing the fields and the tags its filing reports."""
    tags = mappings.available_tags(facts_of(facts, items))
    joined = items.join(tags, "accession_number", "left")
    listed = F.array_join(F.coalesce("available", F.array().cast("array<string>")), "\n")
    prompt = F.concat(
        F.lit("Map the tags reported in filing "),
        F.col("accession_number"),
        F.lit(" to the accounting fields below. Answer with one JSON object from each field code to "
              "a tag, a list of tags whose values add up to the field, or null.\n\nFields:\n"),
        catalog,
        F.lit("\n\nReported tags:\n"),
        listed,
    )
    return joined.withColumn("prompt", prompt).withColumn(
        "n_tags", F.size(F.coalesce("available", F.array().cast("array<string>")))
    ).drop("available")


def mapped_rows(recovered: DataFrame, facts: DataFrame, written_at: dt.datetime) -> DataFrame:
    """Store rows from recovered mappings: applied to facts, identities derived, residuals kept.

    ``recovered`` is :func:`ledgerloom.operators.responses.extract_json`
    output without errors, one row per filing with its ``n_tags``.
    """
    # Two filings of one key: the greater accession is stored, as a reader of the store would choose.
    recovered = keep_last(recovered, STORE_KEY, ["accession_number"])
    entries = explode_entries(
        recovered.select(*STORE_KEY, F.col("accession_number").alias("accession"), "entries")
    )
    assignments = entries.select(
        *STORE_KEY,
        "accession",
        F.col("e.key").alias("field"),
        mappings.entry_mapped(F.col("e")).alias("mapped"),
        mappings.entry_tags(F.col("e")).alias("tags"),
    )
    values = accounting.apply_mapping(assignments, facts_of(facts, recovered))
    derived = accounting.derive_fields(values)
    filing = [*STORE_KEY, "accession"]
    residuals = accounting.identity_residuals(values, by=["accession"]).groupBy(*filing).agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("identity", "residual")))).alias("anchor_residuals")
    )
    meta = recovered.select(
        *STORE_KEY,
        F.col("accession_number").alias("accession"),
        F.col("json").alias("ai_mapping"),
        F.col("n_tags").cast("int").alias("xbrl_facts"),
        F.when(F.col("n_tags") > 0, F.lit("ok")).otherwise(F.lit("no_xbrl")).alias("xbrl_status"),
    )
    rows = meta.join(derived, filing, "left").join(residuals, filing, "left")
    return rows.select(
        *STORE_KEY,
        date_text("report_date").alias("datadate"),
        "accession",
        "xbrl_status",
        "ai_mapping",
        F.coalesce("anchor_residuals", F.lit("")).alias("anchor_residuals"),
        "xbrl_facts",
        F.lit(written_at).cast("timestamp").alias("written_at"),
        *[F.col(f).cast("double").alias(f) for f in FIELD_CODES],
    )


ITEM_COLUMNS = ["cik", "ticker", "form_type", "accession_number", "family", "report_date"]
FILING_KEY = [*STORE_KEY, "accession_number"]


def map_filings(
    spark: SparkSession,
    items: DataFrame,
    manifest: DataFrame,
    facts: DataFrame,
    dictionary: DataFrame,
    backends: Mapping[str, Callable],
    responses_path: str,
    written_at: dt.datetime,
    answers: DataFrame | None = None,
    skip: Iterable[str] = (),
    reprocess: bool = False,
    **infer_options,
) -> tuple[DataFrame, DataFrame]:
    """Map work items; return (results, store rows).

    ``items`` carry cik, ticker, form_type, accession_number, report_date and
    family (and ``backend`` when slices are routed).  Skip checks run before
    any model call, since the planner cannot see inside the model step, and
    each filing is asked once however many tickers list it.  ``answers``
    (logged answers, for a replaying backend) are joined onto the prompts.
    Results carry status ``ok``, ``skipped`` or ``error`` and the error text.
    A filing without a report date has no store key: it is an error, and no
    model is asked.
    """
    classified = changes.classify_changes(items, manifest, reprocess, skip)
    todo = classified.filter("process")
    route = [F.min("backend").alias("backend")] if "backend" in todo.columns else []
    dated = todo.filter(F.col("report_date").isNotNull())
    filings = dated.groupBy(*FILING_KEY).agg(*route) if route else dated.select(*FILING_KEY).distinct()
    prompts = mapping_prompts(filings, facts, field_catalog(dictionary))
    if answers is not None:
        prompts = with_logged_answers(prompts, answers, "map")
    answered = infer_once(spark, prompts, backends, responses_path, **infer_options)
    recovered = responses.extract_json(answered.withColumnRenamed("error", "model_error"), text="text")
    recovered = recovered.select(*FILING_KEY, "n_tags", "json", F.coalesce("model_error", "error").alias("failure"))
    # Rows and outcomes both need the recovered objects: write them once.
    path = run_folder(spark, "recovered")
    recovered.write.parquet(path)
    recovered = spark.read.schema(recovered.schema).parquet(path).withColumn("entries", json_entries("json"))
    rows = mapped_rows(recovered.filter(F.col("failure").isNull()), facts, written_at)
    outcome = recovered.select(*FILING_KEY, "failure", F.lit(True).alias("answered"))
    failure = F.when(F.col("report_date").isNull(), F.lit("no report date to store the filing under")).otherwise(
        F.when(F.col("answered").isNull(), F.lit("the model step gave no outcome")).otherwise(F.col("failure"))
    )
    mapped = todo.select(*ITEM_COLUMNS).join(outcome, FILING_KEY, "left").select(
        *ITEM_COLUMNS, F.when(failure.isNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"), failure.alias("error")
    )
    skipped = classified.filter(~F.col("process")).select(
        *ITEM_COLUMNS, F.lit("skipped").alias("status"), F.lit(None).cast("string").alias("error")
    )
    return mapped.unionByName(skipped), rows


def review_mappings(
    spark: SparkSession,
    current: DataFrame,
    derived: DataFrame,
    facts: DataFrame,
    dictionary: DataFrame,
    backends: Mapping[str, Callable],
    responses_path: str,
    answers: DataFrame | None = None,
    **infer_options,
) -> DataFrame:
    """Review each stored mapping with the model and gate the reviews.

    A rejected review is asked once more of the local backend (never the
    remote one) and dropped if rejected again.  Returns gated reviews with
    ``accession_number``, ``text``, ``accepted`` and ``attempt``, all accepted.
    """
    assignments = mappings.parse_assignments(current)
    prompts = mappings.render_review_prompts(current, derived, assignments, facts, dictionary).withColumnRenamed(
        "accession", "accession_number"
    ).filter(F.col("accession_number").isNotNull())
    prompts = prompts.withColumn("request_id", F.concat(F.col("accession_number"), F.lit("-review")))
    if answers is not None:
        prompts = with_logged_answers(prompts, answers, "review")
    first = infer_once(spark, prompts, backends, responses_path, **infer_options)
    gated = responses.gate_reflections(first.withColumn("answer", F.coalesce("text", F.lit(""))))
    gated = gated.withColumn("attempt", F.lit(1))
    local = F.coalesce(F.col("backend"), F.lit("local")) == "local" if "backend" in gated.columns else F.lit(True)
    rejected = gated.filter(~F.col("accepted") & local)
    retry_prompts = rejected.select(*prompts.columns).withColumn(
        "prompt", F.concat(F.col("prompt"), F.lit("\n\nUse Markdown section headers starting with '## '."))
    )
    second = infer_once(spark, retry_prompts, backends, responses_path, **infer_options)
    regated = responses.gate_reflections(second.withColumn("answer", F.coalesce("text", F.lit("")))).withColumn(
        "attempt", F.lit(2)
    )
    cols = ["request_id", "accession_number", "text", "accepted", "attempt"]
    return gated.filter("accepted").select(*cols).unionByName(regated.filter("accepted").select(*cols))
