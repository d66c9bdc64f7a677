"""The filing queue: decode deliveries, route failures, collapse redeliveries, reconcile dead letters.

The same functions serve batch reads of a delivery log and the
micro-batches of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import date_text, family_of, is_digits, iso_date, pad_cik, strict_json, strip_ws
from ledgerloom.functions.ordering import keep_last
from ledgerloom.operators.store import STORE_KEY
from ledgerloom.schemas import MESSAGE_BODY

REQUIRED = ("cik", "ticker", "form_type", "accession_number")
ITEM_COLUMNS = ["cik", "ticker", "sic", "form_type", "accession_number", "report_date", "filing_date"]
DECODED_COLUMNS = ["message_id", "receive_count", "valid", "reason", *ITEM_COLUMNS]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message bodies into work items, with a reason for each invalid one.

    A body must be one JSON object (``not_json`` otherwise), the four
    required fields must be present and non-blank (``missing_field``), and
    the CIK must be all digits (``bad_cik``).  Key order and spacing do not
    matter.  Invalid rows keep only their message id, delivery count and
    reason; ``sent_at`` and ``queue`` are carried for routing.
    """
    body = F.col("body")
    is_object = strict_json(body) & body.rlike(r"^\s*\{")
    parsed = messages.withColumn("_b", F.when(is_object, F.from_json(body, MESSAGE_BODY)))
    clean = {name: strip_ws(F.col(f"_b.{name}")) for name in MESSAGE_BODY.fieldNames()}
    missing = F.lit(False)
    for name in REQUIRED:
        missing = missing | F.coalesce(F.length(clean[name]) == 0, F.lit(True))
    reason = (
        F.when(~is_object | F.col("_b").isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~is_digits(clean["cik"]), F.lit("bad_cik"))
    )
    decoded = parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    keep = F.col("valid")
    return decoded.select(
        "message_id",
        "receive_count",
        "valid",
        "reason",
        F.when(keep, pad_cik(clean["cik"])).alias("cik"),
        F.when(keep, F.upper(clean["ticker"])).alias("ticker"),
        F.when(keep, F.coalesce(clean["sic"], F.lit(""))).alias("sic"),
        F.when(keep, clean["form_type"]).alias("form_type"),
        F.when(keep, clean["accession_number"]).alias("accession_number"),
        F.when(keep, iso_date(clean["report_date"])).alias("report_date"),
        F.when(keep, iso_date(clean["filing_date"])).alias("filing_date"),
        "sent_at",
        "queue",
    )


def delivery_history(messages: DataFrame, max_receive: int = 3) -> DataFrame:
    """Per message id: deliveries, first and last send, and whether it was retried or dead-lettered.

    Only aggregates are kept, so late or out-of-order rows change nothing.
    """
    grouped = messages.groupBy("message_id").agg(
        F.max("receive_count").alias("deliveries"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.max((F.col("queue") == "dlq").cast("int")).alias("_dlq"),
    )
    return grouped.select(
        "message_id",
        F.col("deliveries").cast("int").alias("deliveries"),
        "first_sent",
        "last_sent",
        (F.col("deliveries") > 1).alias("retried"),
        ((F.col("_dlq") == 1) | (F.col("deliveries") > max_receive)).alias("dead"),
    )


def route_outcomes(outcomes: DataFrame, max_receive: int = 3) -> dict[str, DataFrame]:
    """Split processed deliveries into done, retry and dead.

    ``ok`` and ``skipped`` are done (acknowledged).  A failure is delivered
    again with its count raised by one, unless it has reached
    ``max_receive`` deliveries, when it is dead-lettered.
    """
    done = F.col("status").isin("ok", "skipped")
    exhausted = F.col("receive_count") >= max_receive
    return {
        "done": outcomes.filter(done),
        "retry": outcomes.filter(~done & ~exhausted).withColumn("receive_count", F.col("receive_count") + 1),
        "dead": outcomes.filter(~done & exhausted),
    }


def candidate_items(decoded: DataFrame) -> DataFrame:
    """Valid deliveries as store items: family, and the filing date or else the first send date.

    The send date is the message's earliest ``sent_at`` over its deliveries.
    """
    valid = decoded.filter("valid")
    first_sent = valid.groupBy("message_id").agg(F.min("sent_at").alias("_first"))
    return valid.join(first_sent, "message_id").select(
        "message_id",
        family_of("form_type").alias("family"),
        "cik",
        "report_date",
        "accession_number",
        "ticker",
        F.coalesce("filing_date", F.to_date("_first")).alias("filing_date"),
    )


def winning_items(candidates: DataFrame) -> DataFrame:
    """One item per store key (per accession when undated): greatest filing date, accession, ticker.

    Order of arrival does not matter, so an older filing redelivered after a
    newer one never wins.
    """
    best = keep_last(
        candidates.drop("message_id").withColumns(item_key()), list(item_key()), ["filing_date", "accession_number", "ticker"]
    )
    return best.drop(*item_key())


def item_key() -> dict[str, F.Column]:
    """What deliveries of one item share: the store key, or the accession alone when undated."""
    dated = F.col("report_date").isNotNull()
    return {
        "_key_family": F.when(dated, F.col("family")),
        "_key_cik": F.when(dated, F.col("cik")),
        "_key_date": F.col("report_date"),
        "_key_accession": F.when(~dated, F.col("accession_number")),
    }


def resolve_report_dates(undated: DataFrame, filings: DataFrame, facts: DataFrame) -> DataFrame:
    """A report date, its source and a store key for filings that came without a date.

    ``undated`` has cik, accession_number and form_type.  The date is the
    latest one in the company's filing history (``filings``), else the latest
    period end among the filing's own primary facts, else null.  Repeats of a
    filing give one row.
    """
    items = undated.select("cik", "accession_number", "form_type").distinct()
    wanted = items.select("accession_number").distinct()
    # Only the queued filings' history is grouped.
    own = filings.join(items.select("cik", "accession_number").distinct(), ["cik", "accession_number"], "left_semi")
    history = own.groupBy("cik", "accession_number").agg(F.max("report_date").alias("_history"))
    periods = (
        facts.filter(F.col("context").isNull())
        .join(wanted, "accession_number", "left_semi")
        .groupBy("accession_number")
        .agg(F.max("period_end").alias("_period"))
    )
    found = items.join(history, ["cik", "accession_number"], "left").join(periods, "accession_number", "left")
    resolved = found.select(
        "cik",
        "accession_number",
        "form_type",
        F.coalesce("_history", "_period").alias("report_date"),
        F.when(F.col("_history").isNotNull(), F.lit("history")).when(F.col("_period").isNotNull(), F.lit("facts")).alias("source"),
        family_of("form_type").alias("family"),
    )
    return resolved.withColumn("store_key", F.concat("family", F.lit("/"), "cik", F.lit("/"), date_text("report_date")))


def classify_items(items: DataFrame, manifest: DataFrame) -> DataFrame:
    """Status of each item against the store: undated, new, unchanged or changed."""
    stored = manifest.select(*STORE_KEY, F.col("accession").alias("_stored_acc"), F.lit(True).alias("_stored"))
    joined = items.join(stored, STORE_KEY, "left")
    status = (
        F.when(F.col("report_date").isNull(), F.lit("undated"))
        .when(F.col("_stored").isNull(), F.lit("new"))
        .when(F.col("_stored_acc") == F.col("accession_number"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.withColumn("status", status).withColumn(
        "process", F.col("status") != "unchanged"
    ).drop("_stored", "_stored_acc")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Dead-lettered message ids with the decoded body of their highest delivery."""
    dead_ids = messages.filter(F.col("queue") == "dlq").select("message_id").distinct()
    latest = keep_last(
        messages.join(dead_ids, "message_id", "left_semi"), ["message_id"], ["receive_count", "sent_at"]
    )
    return decode_messages(latest)


def reconcile_dead_letters(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Separate dead letters whose filing was stored anyway from those really lost."""
    dead = dead_letters(messages).select("message_id", "cik", "accession_number")
    stored = store.filter(F.col("accession").isNotNull()).select(
        F.when(is_digits("cik"), pad_cik("cik")).alias("cik"), F.col("accession").alias("accession_number")
    ).distinct().withColumn("_hit", F.lit(True))
    joined = dead.join(stored, ["cik", "accession_number"], "left")
    hit = F.coalesce("_hit", F.lit(False))
    return joined.select("message_id", "cik", "accession_number", hit.alias("stored"), (~hit).alias("lost"))


def filing_poller(
    index: DataFrame,
    companies: DataFrame,
    filings: DataFrame,
    manifest: DataFrame,
    forms=("10-K", "10-Q", "20-F"),
    day_from=None,
    day_to=None,
) -> DataFrame:
    """Queue messages for new, changed or undated filings of universe companies in the daily index.

    The default range is the index's last day only (one value, computed as a
    scalar subquery).  Repeated index entries count once, and each distinct
    ticker of the company gets its own message.
    """
    last = index.agg(F.max("date_filed")).scalar()
    lo = F.lit(str(day_from)).cast("date") if day_from else last
    hi = F.lit(str(day_to)).cast("date") if day_to else last
    entries = index.filter(
        (F.col("date_filed") >= lo) & (F.col("date_filed") <= hi) & F.col("form_type").isin(*forms)
    ).select(
        F.when(is_digits(strip_ws("cik")), pad_cik(strip_ws("cik"))).alias("cik"),
        "form_type",
        F.regexp_replace(F.substring_index("file_name", "/", -1), r"\.txt$", "").alias("accession_number"),
        F.col("date_filed").alias("filing_date"),
    )
    # A filing can be listed under several companies; each of the universe's gets its messages.
    entries = keep_last(entries, ["accession_number", "cik"], ["filing_date", "form_type"])
    reports = keep_last(
        filings.select("accession_number", "report_date"), ["accession_number"], ["report_date"]
    )
    tickers = companies.groupBy("cik", "ticker").agg(F.max("sic").alias("sic"))
    items = (
        entries.join(tickers, "cik")
        .join(reports, "accession_number", "left")
        .withColumn("family", family_of("form_type"))
    )
    classified = classify_items(items, manifest)
    due = classified.filter("process").select(*ITEM_COLUMNS)
    return keep_last(due, ["accession_number", "ticker"], ["filing_date", "cik"])


def message_body(items: DataFrame) -> DataFrame:
    """The queue message of each item: its six fields plus the filing date, as JSON."""
    return items.select(
        "accession_number",
        "ticker",
        F.to_json(
            F.struct(
                "cik",
                "ticker",
                "sic",
                "form_type",
                "accession_number",
                F.date_format("report_date", "yyyy-MM-dd").alias("report_date"),
                F.date_format("filing_date", "yyyy-MM-dd").alias("filing_date"),
            )
        ).alias("body"),
    )
