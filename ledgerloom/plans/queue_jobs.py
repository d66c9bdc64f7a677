"""Filing-queue and progress-log jobs: streams over the delivery and progress tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import keep_last
from ledgerloom.operators import progress, queue
from ledgerloom.plans.planning import all_filings, companies, manifest
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.streaming import filing_queue


def read_filing_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Decode the delivery table as a stream; rejects go to their own table.

    Returns every delivery, decoded or rejected, read back from the sinks.
    Running it again with the same ``folder`` rereads no input.
    """
    prepare(spark)
    folder = folder or run_folder(spark, "filing_stream")
    filing_queue.decode_stream(stream_table(spark, root, "messages"), f"{folder}/out", f"{folder}/checkpoint")
    return filing_queue.read_decoded(spark, f"{folder}/out")


def route_failures(spark: SparkSession, root: str, max_receive: int = 3, folder: str | None = None) -> DataFrame:
    """Delivery history per message; dead letters and pending retries are written out.

    Dead letters (any delivery in the dead-letter queue, or more deliveries
    than allowed) go to ``dead``; messages redelivered but not dead are
    written back as new input for the next drain, named by batch id.
    """
    prepare(spark)
    folder = folder or run_folder(spark, "route_failures")
    messages = read_table(spark, root, "messages")
    history = queue.delivery_history(messages, max_receive)
    history.write.mode("errorifexists").parquet(f"{folder}/history")
    saved = spark.read.parquet(f"{folder}/history")
    latest = keep_last(messages, ["message_id"], ["receive_count", "sent_at"])
    routed = latest.join(saved.select("message_id", "dead", "retried"), "message_id")
    routed.filter("dead").drop("dead", "retried").write.mode("errorifexists").parquet(f"{folder}/dead")
    routed.filter(F.col("retried") & ~F.col("dead")).select(
        "message_id", "body", "sent_at", (F.col("receive_count") + 1).alias("receive_count"), "queue"
    ).write.mode("errorifexists").parquet(f"{folder}/input/retry-batch-0")
    return saved


def dedupe_redeliveries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Collapse redeliveries per store key from the delivery stream and classify against the store."""
    prepare(spark)
    folder = folder or run_folder(spark, "dedupe")
    filing_queue.dedupe_stream(
        stream_table(spark, root, "messages"),
        lambda: manifest(spark, root),
        f"{folder}/out",
        f"{folder}/checkpoint",
    )
    return filing_queue.read_dedupe(spark, f"{folder}/out")


def reconcile_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return queue.reconcile_dead_letters(read_table(spark, root, "messages"), read_table(spark, root, "stored_filings"))


def filing_poller(spark: SparkSession, root: str, folder: str | None = None, **params) -> DataFrame:
    """Turn the daily index into queue messages, write them to the queue folder and return them."""
    prepare(spark)
    folder = folder or run_folder(spark, "filing_poller")
    items = queue.filing_poller(
        read_table(spark, root, "filing_index"),
        companies(spark, root),
        all_filings(spark, root),
        manifest(spark, root),
        **params,
    )
    items.write.mode("errorifexists").parquet(f"{folder}/items")
    sent = spark.read.parquet(f"{folder}/items")
    queue.message_body(sent).select("body").write.mode("errorifexists").text(f"{folder}/queue")
    return sent


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return progress.run_summary(read_table(spark, root, "progress_log"))


def progress_counts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running per-run outcome counts over the progress log read as a stream.

    The stream is run to the end of its input, then started again from its
    checkpoint (a restart) to show that no line is counted twice.
    """
    prepare(spark)
    folder = folder or run_folder(spark, "progress_counts")
    for _ in range(2):
        filing_queue.progress_stream(
            stream_table(spark, root, "progress_log"), f"{folder}/out", f"{folder}/checkpoint"
        )
    return filing_queue.read_progress(spark, f"{folder}/out").select(
        "run_id", "ok", "skipped", "errors", "done", "total"
    )


def append_progress_run(spark: SparkSession, outcomes: DataFrame, log: str, now, run_id: str = "run-new") -> DataFrame:
    """Append one line per outcome to the progress log folder and return the whole log."""
    prepare(spark)
    progress.append_progress(progress.progress_lines(outcomes, now, run_id), log)
    return spark.read.schema(", ".join(f"{c} string" for c in progress.PROGRESS_COLUMNS)).json(log)


def fanout_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Annual-report and quarterly-report feeds from the delivery stream, one checkpoint each.

    Both feeds decode deliveries, keep one filing per store key over all that
    was delivered so far and classify it against the store (re-read per
    micro-batch); the result is the current count of items per feed and status.
    """
    prepare(spark)
    folder = folder or run_folder(spark, "fanout")

    def work(batch: DataFrame) -> DataFrame:
        classified = queue.classify_items(filing_queue.current_holders(batch), manifest(spark, root))
        return classified.withColumns(queue.item_key())

    def feed(family: str) -> tuple:
        mine = filing_queue.decoded_deliveries(stream_table(spark, root, "messages")).filter(F.col("family") == family)
        return filing_queue.decide_holders(mine), work, list(queue.item_key())

    feeds = {family: feed(family) for family in ("annual", "quarterly")}
    filing_queue.fanout_feed(feeds, folder)
    return filing_queue.read_fanout(spark, folder, feeds)


def resolve_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """A date and store key for queued filings that arrived without a report date."""
    prepare(spark)
    undated = queue.decode_messages(read_table(spark, root, "messages")).filter("valid and report_date is null")
    return queue.resolve_report_dates(undated, all_filings(spark, root), read_table(spark, root, "facts"))
