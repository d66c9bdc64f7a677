"""Stored field-to-tag mappings: explode, audit against the filing's facts, document.

A mapping is a JSON object from accounting field code to a tag, a list of
tags or an empty value.  Every operator here keys its rows by the store key
(family, cik, report_date).  Per-filing lists (tags, fields) are collected
only after the rows are reduced to distinct values, and their size is bounded
by one filing's tags, never by the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import date_text, explode_entries, json_entries, variant_type
from ledgerloom.operators.responses import render_object
from ledgerloom.operators.store import STORE_KEY


def _vget(v: Column, typ: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(typ))


def entry_mapped(e: Column) -> Column:
    """False for null, empty text, an empty list or object, 0 and false; true otherwise."""
    v = e["value"]
    kind = e["kind"]
    empty = (
        (kind == "VOID")
        | ((kind == "STRING") & (_vget(v, "string") == ""))
        | ((kind == "ARRAY") & (F.size(_vget(v, "array<variant>")) == 0))
        | ((kind == "OBJECT") & (F.to_json(v) == "{}"))
        | ((kind == "BOOLEAN") & (F.to_json(v) == "false"))
        | (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT") & (_vget(v, "double") == 0))
    )
    return ~empty


def entry_tags(e: Column) -> Column:
    """The tags an entry names: a non-empty text, or the text elements of a list in order."""
    v = e["value"]
    kind = e["kind"]
    items = _vget(v, "array<variant>")
    from_list = F.transform(
        F.filter(items, lambda x: variant_type(x) == "STRING"), lambda x: _vget(x, "string")
    )
    return (
        F.when((kind == "STRING") & (_vget(v, "string") != ""), F.array(_vget(v, "string")))
        .when(kind == "ARRAY", from_list)
        .otherwise(F.array().cast("array<string>"))
    )


def with_mapping(current: DataFrame) -> DataFrame:
    """Current store rows with their mapping parsed into ordered, de-duplicated entries."""
    return current.withColumn("entries", json_entries("ai_mapping"))


def parse_assignments(current: DataFrame) -> DataFrame:
    """One row per (store key, field) of each current mapping, with ``mapped`` and ``tags``.

    Null, empty, unparseable or non-object mappings give no rows.
    """
    parsed = with_mapping(current.select(*STORE_KEY, "accession", "ai_mapping"))
    rows = explode_entries(parsed.select(*STORE_KEY, "accession", "entries"))
    return rows.select(
        *STORE_KEY,
        "accession",
        F.col("e.key").alias("field"),
        entry_mapped(F.col("e")).alias("mapped"),
        entry_tags(F.col("e")).alias("tags"),
    )


def assigned_tags(assignments: DataFrame) -> DataFrame:
    """Sorted distinct tags over each key's mapped fields (keys with no mapped field: no row)."""
    tags = F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags"))))
    return (
        assignments.filter("mapped")
        .groupBy(*STORE_KEY)
        .agg(tags.alias("tags"))
        .withColumn("n_tags", F.size("tags"))
    )


def available_tags(facts: DataFrame) -> DataFrame:
    """Sorted distinct tags reported in each filing (accession)."""
    distinct = facts.select("accession_number", "tag").distinct()
    return distinct.groupBy("accession_number").agg(
        F.array_sort(F.collect_list("tag")).alias("available")
    )


def _empty() -> Column:
    return F.array().cast("array<string>")


def unused_tags(current: DataFrame, assignments: DataFrame, facts: DataFrame) -> DataFrame:
    """Tags a filing reports that its mapping never uses, and mapped tags it does not report."""
    filings = current.filter(F.length("accession") > 0).select(*STORE_KEY, "accession")
    assigned = assigned_tags(assignments).select(*STORE_KEY, F.col("tags").alias("assigned"))
    avail = available_tags(facts).withColumnRenamed("accession_number", "accession")
    joined = filings.join(assigned, STORE_KEY, "left").join(avail, "accession", "left")
    a = F.coalesce("available", _empty())
    s = F.coalesce("assigned", _empty())
    unused = F.array_sort(F.array_except(a, s))
    return joined.select(
        *STORE_KEY,
        "accession",
        F.size(a).alias("n_available"),
        F.size(unused).alias("n_unused"),
        unused.alias("unused"),
        F.array_sort(F.array_except(s, a)).alias("unknown"),
    )


def mapping_coverage(current: DataFrame, facts: DataFrame) -> DataFrame:
    """Per current mapping: field counts, unmapped fields and the filing's available tags."""
    parsed = with_mapping(current.select(*STORE_KEY, "accession", "ai_mapping")).filter(
        F.col("entries").isNotNull()
    )
    e = F.col("entries")
    mapped = F.filter(e, entry_mapped)
    assigned = F.array_distinct(F.flatten(F.transform(mapped, entry_tags)))
    avail = available_tags(facts).withColumnRenamed("accession_number", "accession")
    joined = parsed.select(
        *STORE_KEY,
        "accession",
        F.size(e).alias("n_fields"),
        F.size(mapped).alias("n_mapped"),
        F.array_sort(F.transform(F.filter(e, lambda x: ~entry_mapped(x)), lambda x: x["key"])).alias("unmapped"),
        assigned.alias("_assigned"),
    ).join(avail, "accession", "left")
    a = F.coalesce("available", _empty())
    return joined.select(
        *STORE_KEY,
        "accession",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.col("n_mapped").cast("int").alias("n_mapped"),
        F.try_divide(F.col("n_mapped").cast("double"), F.nullif(F.col("n_fields"), F.lit(0))).alias("coverage"),
        "unmapped",
        a.alias("available_tags"),
        F.size(a).cast("int").alias("n_available"),
        F.array_sort(F.array_except("_assigned", a)).alias("unknown_tags"),
    )


def relevant_definitions(assignments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary definitions of the fields each mapping names, unmapped ones included.

    The planner broadcasts the dictionary as long as it is small.
    """
    return assignments.join(dictionary.select("field", "definition"), "field").select(
        *STORE_KEY, "field", "mapped", "definition"
    )


def render_review_prompts(
    current: DataFrame, derived: DataFrame, assignments: DataFrame, facts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """The review prompt for each mapped filing.

    It lists the definitions of the mapped fields, the tags that each field
    uses, the derived field values, the tags available, assigned and unused,
    and the fields left null, and asks the reviewer for four sections:
    assumptions, gaps, accuracy and improvements.
    """
    used = F.when(F.col("mapped") & (F.size("tags") > 0), F.array_join("tags", " + ")).otherwise(F.when(F.col("mapped"), "a value that is no tag").otherwise("no tag"))
    pairs = assignments.groupBy(*STORE_KEY).agg(
        F.array_join(F.array_sort(F.collect_list(F.concat(F.lit("- "), "field", F.lit(": "), used))), "\n").alias("pairs")
    )
    defs = relevant_definitions(assignments, dictionary).groupBy(*STORE_KEY).agg(
        F.array_join(
            F.array_sort(F.collect_list(F.concat(F.lit("- "), "field", F.lit(": "), "definition"))),
            "\n",
        ).alias("definitions")
    )
    tags = unused_tags(current, assignments, facts)
    assigned = assigned_tags(assignments).select(*STORE_KEY, F.col("tags").alias("assigned"))
    field_cols = [c for c in derived.columns if c not in STORE_KEY and derived.schema[c].dataType.typeName() == "double"]
    values = derived.select(
        *STORE_KEY,
        F.to_json(F.struct(*field_cols)).alias("values"),
        F.array_sort(
            F.filter(
                F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in field_cols]),
                lambda x: x.isNotNull(),
            )
        ).alias("null_fields"),
    )
    joined = (
        defs.join(pairs, STORE_KEY)
        .join(values, STORE_KEY)
        .join(tags, STORE_KEY, "left")
        .join(assigned, STORE_KEY, "left")
    )
    reported = F.array_except(F.coalesce("assigned", _empty()), F.coalesce("unknown", _empty()))
    available = F.array_sort(F.array_union(F.coalesce("unused", _empty()), reported))
    prompt = F.format_string(
        "Review the mapping of filing %s (CIK %s, report date %s) from reported tags to "
        "accounting fields.\n\nField definitions:\n%s\n\nTags used by each field:\n%s\n\nField values after derivation:\n%s\n\n"
        "Tags available (%d): %s\nTags assigned: %s\nTags not used (%d): %s\n"
        "Fields left null: %s\n\nAnswer in Markdown with four sections: "
        "## Assumptions, ## Gaps, ## Accuracy, ## Improvements.",
        F.coalesce("accession", F.lit("?")),
        "cik",
        date_text("report_date"),
        "definitions",
        "pairs",
        "values",
        F.coalesce("n_available", F.lit(0)),
        F.array_join(available, ", "),
        F.array_join(F.coalesce("assigned", _empty()), ", "),
        F.coalesce("n_unused", F.lit(0)),
        F.array_join(F.coalesce("unused", _empty()), ", "),
        F.array_join("null_fields", ", "),
    )
    return joined.select(*STORE_KEY, "accession", prompt.alias("prompt"))


def iso_utc(now: dt.datetime) -> str:
    """An instant as ISO text with a ``+00:00`` offset, microseconds only when non-zero."""
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now.isoformat() + "+00:00"


# One top-level entry of a flat JSON object: quoted key, then a scalar value as written.
_FLAT_ENTRY = r'"((?:[^"\\]|\\.)*)"\s*:\s*(-?[0-9][0-9.eE+-]*|true|false|null|"(?:[^"\\]|\\.)*")'


def residuals_text(c: Column) -> Column:
    """Residuals JSON re-serialised with ``, `` and ``: ``, or ``n/a`` when empty or unparseable.

    A flat object of scalars keeps each value exactly as written (numbers
    are not reformatted); anything nested falls back to the parsed values.
    """
    entries = json_entries(c)
    keys = F.regexp_extract_all(c, F.lit(_FLAT_ENTRY), 1)
    values = F.regexp_extract_all(c, F.lit(_FLAT_ENTRY), 2)
    flat = (F.size(keys) == F.size(entries)) & ~F.exists(entries, lambda e: e["kind"].isin("OBJECT", "ARRAY"))
    as_written = F.concat(
        F.lit("{"),
        F.array_join(F.zip_with(keys, values, lambda k, v: F.concat(F.lit('"'), k, F.lit('": '), v)), ", "),
        F.lit("}"),
    )
    rendered = F.when(flat, as_written).otherwise(render_object(entries, ", ", ": "))
    return F.when(F.size(entries) > 0, rendered).otherwise(F.lit("n/a"))


def render_insights(
    reviews: DataFrame,
    current: DataFrame,
    forms: DataFrame,
    companies: DataFrame,
    facts: DataFrame,
    now: dt.datetime,
) -> DataFrame:
    """Insight documents: each accepted review with a self-describing header.

    ``reviews`` are gated reviews (``accession_number``, ``text``,
    ``accepted``); ``forms`` maps accession_number to form_type; the ticker is
    the company's smallest in the universe; the fact count is the number of
    distinct tags reported in the filing.
    """
    ok = reviews.filter(F.col("accepted") & (F.length("text") > 0)).select(
        F.col("accession_number").alias("accession"), "request_id", "text"
    )
    ok = ok.groupBy("accession").agg(F.max(F.struct("request_id", "text")).alias("r")).select(
        "accession", "r.text"
    )
    stored = current.filter(F.col("accession").isNotNull()).select(
        "accession", "cik", "report_date", "anchor_residuals", "written_at"
    )
    tickers = companies.groupBy("cik").agg(F.min("ticker").alias("ticker"))
    n_facts = facts.select("accession_number", "tag").distinct().groupBy("accession_number").agg(
        F.count(F.lit(1)).alias("n_facts")
    )
    form = forms.groupBy("accession_number").agg(F.min("form_type").alias("form_type"))
    joined = (
        ok.join(stored, "accession")
        .join(tickers, "cik", "left")
        .join(form.withColumnRenamed("accession_number", "accession"), "accession", "left")
        .join(n_facts.withColumnRenamed("accession_number", "accession"), "accession", "left")
    )
    header = F.concat_ws(
        "\n",
        F.concat_ws(
            " ",
            F.lit("# Mapping reflection:"),
            F.coalesce("ticker", F.lit("")),
            F.coalesce("form_type", F.lit("")),
            date_text("report_date"),
        ),
        F.lit(""),
        F.concat(F.lit("- cik: "), "cik"),
        F.concat(F.lit("- accession: "), "accession"),
        F.concat(F.lit("- timestamp: "), F.lit(iso_utc(now))),
        F.concat(F.lit("- xbrl_facts: "), F.coalesce("n_facts", F.lit(0)).cast("string")),
        F.concat(F.lit("- residuals: "), residuals_text(F.col("anchor_residuals"))),
        F.lit(""),
        F.lit("---"),
        F.lit(""),
        F.col("text"),
    )
    docs = joined.select("cik", "accession", "report_date", "written_at", header.alias("document"))
    best = docs.groupBy("cik", "accession").agg(
        F.max(F.struct("written_at", "report_date", "document")).alias("b")
    )
    return best.select("cik", "accession", F.col("b.document").alias("document"))
