"""Model-backed jobs: inference, mapping, review, the batch backfill and the queue consumer.

The jobs take their model as ``backends`` (name -> callable).  Registered
queries use :class:`ledgerloom.operators.inference.ReplayBackend` over the
logged responses in the ``chunks`` table, which makes a run repeatable;
a deployment passes clients of real models instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.operators import accounting, backfill, inference, mappings, progress, queue, store
from ledgerloom.plans import audit, planning
from ledgerloom.functions.columns import family_of
from ledgerloom.schemas import MESSAGES
from ledgerloom.session import prepare, run_folder
from ledgerloom.sources import store as store_files
from ledgerloom.sources.facts import facts_for_filings, read_facts_by_filer, write_facts_by_filer
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.sources.versions import publish, read_current
from ledgerloom.streaming.filing_queue import DELIVERY_COLUMNS, DELIVERY_SCHEMA, current_holders, decide_holders
from ledgerloom.streaming.runner import drain, read_batches, write_batch

Backends = Mapping[str, Callable]
FACT_BUCKETS = 64  # parts of the facts that the queue consumer reads by filer


def clock(now: dt.datetime | None) -> dt.datetime:
    """The run's time: the one given, else the present."""
    return now or dt.datetime.now(dt.timezone.utc)


def replay_backends() -> dict[str, Callable]:
    """A local and a remote backend that both replay logged responses."""
    return {"local": inference.ReplayBackend("replay-local"), "remote": inference.ReplayBackend("replay-remote")}


def logged(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Logged answers per (accession, kind); written once under ``folder`` when given and read back.

    Materialising them keeps a long job (a stream of micro-batches, a
    backfill with a review pass) from reassembling the chunks at every use.
    """
    answers = inference.logged_answers(audit.answers(spark, root))
    if folder is None:
        return answers
    answers.write.mode("ignore").parquet(f"{folder}/logged_answers")  # a restarted job finds them
    return spark.read.parquet(f"{folder}/logged_answers")


def infer_job(
    spark: SparkSession, root: str, remote_share: int = 2, backoff: float = 0.0, backends: Backends | None = None
) -> DataFrame:
    """Replay every logged request through the inference step, routed between two backends.

    Requests are routed by a hash of their id: one in ``remote_share`` goes
    to the remote backend.  Each result carries text, model, attempts and
    error, and is written once to a response table.
    """
    prepare(spark)
    folder = run_folder(spark, "infer")
    answers = audit.answers(spark, root)
    prompts = answers.select(
        "request_id",
        "accession_number",
        "kind",
        F.concat(F.lit("Replay request "), F.col("request_id")).alias("prompt"),
        F.when(F.pmod(F.xxhash64("request_id"), F.lit(remote_share)) == 0, F.lit("remote"))
        .otherwise(F.lit("local"))
        .alias("backend"),
        F.col("answer").alias("logged_answer"),
    )
    out = inference.infer_once(spark, prompts, backends or replay_backends(), f"{folder}/responses", backoff=backoff)
    return out.select("request_id", "accession_number", "kind", "backend", "text", "model", "attempts", "error")


def map_filings_job(
    spark: SparkSession, root: str, folder: str | None = None, backends: Backends | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Map the pending filings with the replayed model; store rows go to ``folder/store``."""
    prepare(spark)
    now = clock(now)
    folder = folder or run_folder(spark, "map_filings")
    items = planning.work_items(spark, root)
    results, rows = backfill.map_filings(
        spark,
        items,
        planning.manifest(spark, root),
        read_table(spark, root, "facts"),
        read_table(spark, root, "field_dictionary"),
        backends or replay_backends(),
        f"{folder}/responses",
        now,
        answers=logged(spark, root),
        backoff=0.0,
    )
    store_files.write_filings(rows, f"{folder}/store", "map")
    results.write.mode("errorifexists").parquet(f"{folder}/results")
    return spark.read.parquet(f"{folder}/results")


def review_mappings_job(
    spark: SparkSession, root: str, folder: str | None = None, backends: Backends | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Review the store's current mappings with the replayed model and store insight documents."""
    prepare(spark)
    folder = folder or run_folder(spark, "review_mappings")
    return store_reviews(spark, root, audit.current(spark, root), logged(spark, root), folder, backends, clock(now))


def store_reviews(
    spark: SparkSession, root: str, current: DataFrame, answers: DataFrame, folder: str, backends: Backends | None, now: dt.datetime
) -> DataFrame:
    """Review the mappings of ``current`` store rows and store an insight document for each accepted review.

    A failed write of the documents leaves the filings and reviews as they
    are; its error is kept in ``folder/insight_errors``.
    """
    facts, dictionary = read_table(spark, root, "facts"), read_table(spark, root, "field_dictionary")
    reviews = backfill.review_mappings(
        spark, current, accounting.derive_fields(current), facts, dictionary, backends or replay_backends(),
        f"{folder}/responses", answers=answers, backoff=0.0,
    )
    saved = spark.read.parquet(publish(reviews, f"{folder}/reviews"))
    docs = mappings.render_insights(saved, current, audit.filing_forms(spark, root), planning.companies(spark, root), facts, now)
    status = audit.write_insights(docs, f"{folder}/insights")
    if not status["written"]:
        spark.createDataFrame([(status["error"],)], "error string").write.mode("append").json(f"{folder}/insight_errors")
    return saved


def store_with(spark: SparkSession, root: str, new_rows: str) -> DataFrame:
    """The filing store as the input table plus the rows a run has appended."""
    base = read_table(spark, root, "stored_filings")
    try:
        added = store_files.read_filings(spark, new_rows)
        added.schema
    except AnalysisException:
        return base
    return base.unionByName(added)


def backfill_run(
    spark: SparkSession,
    root: str,
    workers: int = 2,
    remote: int = 1,
    folder: str | None = None,
    backends: Backends | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The whole batch backfill over the pending filings.

    Scan and save the queue, route items to backends by slice, map them,
    append store rows, review the new mappings, append one progress line per
    item and tally the outcomes.  Returns the tally (batch terms).
    """
    prepare(spark)
    now = clock(now)
    folder = folder or run_folder(spark, "backfill")
    answers = logged(spark, root, folder)
    queue_items = planning.work_queue_snapshot(spark, root, location=f"{folder}/queue")
    slices = planning.assign_slices(queue_items, workers, remote)
    items = queue_items.join(slices.select("position", "backend"), "position").select(
        "cik", "ticker", "form_type", "accession_number", "report_date", "family", "backend"
    )
    results, rows = backfill.map_filings(
        spark,
        items,
        planning.manifest(spark, root),
        read_table(spark, root, "facts"),
        read_table(spark, root, "field_dictionary"),
        backends or replay_backends(),
        f"{folder}/responses",
        now,
        answers=answers,
        backoff=0.0,
    )
    store_files.write_filings(rows, f"{folder}/store", "backfill")
    results.write.mode("errorifexists").parquet(f"{folder}/results")
    saved = spark.read.parquet(f"{folder}/results")
    store_reviews(spark, root, newly_stored(spark, root, f"{folder}/store"), answers, folder, backends, now)
    progress.append_progress(progress.progress_lines(saved, now.replace(tzinfo=None), "backfill"), f"{folder}/progress")
    log = spark.read.schema(", ".join(f"{c} string" for c in progress.PROGRESS_COLUMNS)).json(f"{folder}/progress")
    return progress.run_summary(log)


def newly_stored(spark: SparkSession, root: str, new_rows: str) -> DataFrame:
    """Current store rows of the keys that a run has written."""
    written = store_files.read_filings(spark, new_rows).select(*store.STORE_KEY).distinct()
    return store.current_store(store_with(spark, root, new_rows)).join(written, store.STORE_KEY, "left_semi")


def drain_filing_queue(
    spark: SparkSession,
    root: str,
    max_receive: int = 3,
    folder: str | None = None,
    files_per_batch: int = 1000,
    backends: Backends | None = None,
    now: dt.datetime | None = None,
    facts_by_filer: str | None = None,
) -> DataFrame:
    """The queue consumer: drain the delivery stream until nothing is left to retry.

    Intake decodes each delivery once (rejects to their own table) and dates
    the undated ones from the filing history or their facts.  Keyed state then
    keeps one filing per store key among everything delivered so far, so an
    older filing redelivered after a newer one never replaces it, and no batch
    reads what earlier ones delivered.  The filings are checked against the
    store as it stands (the input store plus what this consumer stored),
    mapped and stored; their facts come from ``facts_by_filer``, a layout by
    filer (:mod:`ledgerloom.sources.facts`), which is made once if not given.
    Every valid delivery gets one outcome: its filing's, or ``skipped`` if
    another filing holds its key.  A failure comes back with its count raised
    by one, and is dead-lettered at ``max_receive`` deliveries.  All outputs
    are named by the batch, so a replayed batch replaces them.  In the end the
    new mappings are reviewed and their insight documents stored.  Returns the
    outcomes.
    """
    prepare(spark)
    now = clock(now)
    folder = folder or run_folder(spark, "drain")
    retry_dir, deliveries_dir = f"{folder}/retries", f"{folder}/deliveries"
    spark.createDataFrame([], MESSAGES).write.mode("ignore").parquet(f"{retry_dir}/seed")
    spark.createDataFrame([], DELIVERY_SCHEMA).write.mode("ignore").parquet(f"{deliveries_dir}/seed")
    if facts_by_filer is None:
        facts_by_filer = f"{folder}/facts"
        if read_current(spark, facts_by_filer) is None:
            write_facts_by_filer(read_table(spark, root, "facts"), facts_by_filer, FACT_BUCKETS)
    facts, dictionary = read_facts_by_filer(spark, facts_by_filer), read_table(spark, root, "field_dictionary")
    history = planning.all_filings(spark, root)
    answers = logged(spark, root, folder)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        decoded = queue.decode_messages(batch)
        write_batch(decoded.filter(~F.col("valid")), f"{folder}/rejects", batch_id)
        valid = decoded.filter("valid").dropDuplicates(["message_id", "receive_count"])
        undated = valid.filter("report_date is null")
        dates = queue.resolve_report_dates(undated, history, facts_for_filings(facts, undated, FACT_BUCKETS))
        dates = dates.select("cik", "accession_number", "form_type", F.col("report_date").alias("_resolved"))
        bodies = batch.select("message_id", "receive_count", "body").dropDuplicates(["message_id", "receive_count"])
        deliveries = valid.join(dates, ["cik", "accession_number", "form_type"], "left").join(bodies, ["message_id", "receive_count"])
        deliveries = deliveries.withColumns({"family": family_of("form_type"), "report_date": F.coalesce("report_date", "_resolved")})
        write_batch(deliveries.select(*DELIVERY_COLUMNS), deliveries_dir, batch_id)

    def work(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter("not repeated").drop("repeated"), f"{folder}/decided", batch_id)
        here = spark.read.parquet(f"{folder}/decided/batch={batch_id}")
        filings = here.select("cik", "accession_number").distinct()
        items = current_holders(here).drop("filing_date").join(filings, ["cik", "accession_number"], "left_semi")
        results, rows = backfill.map_filings(
            spark, items, store.store_manifest(store_with(spark, root, f"{folder}/store")), facts_for_filings(facts, filings, FACT_BUCKETS),
            dictionary, backends or replay_backends(), f"{folder}/responses", now, answers=answers, backoff=0.0,
        )
        write_batch(results, f"{folder}/results", batch_id)
        store_files.write_filings(rows, f"{folder}/store", f"batch-{batch_id}", replace=True)
        results = spark.read.parquet(f"{folder}/results/batch={batch_id}")
        by_filing = results.groupBy("cik", "accession_number", "family").agg(F.max("status").alias("status"), F.max("error").alias("error"))
        outcomes = here.drop("holder").join(by_filing, ["cik", "accession_number", "family"], "left")
        write_batch(outcomes.withColumn("status", F.coalesce("status", F.lit("skipped"))), f"{folder}/outcomes", batch_id)
        saved = spark.read.parquet(f"{folder}/outcomes/batch={batch_id}")
        routed = queue.route_outcomes(saved, max_receive)
        write_batch(routed["retry"].select("message_id", "body", "sent_at", "receive_count", "queue"), f"{retry_dir}/from", batch_id)
        write_batch(routed["dead"].drop("body"), f"{folder}/dead", batch_id)
        write_batch(progress.progress_lines(saved, now.replace(tzinfo=None), "queue"), f"{folder}/progress", batch_id, "json")

    def files(schema: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    source = stream_table(spark, root, "messages", max_files=files_per_batch).unionByName(files(MESSAGES, retry_dir))
    decided = decide_holders(files(DELIVERY_SCHEMA, deliveries_dir))
    known = 0
    while True:
        drain(source, take_in, f"{folder}/checkpoint/intake")
        drain(decided, work, f"{folder}/checkpoint/work", output_mode="update")
        if known == (known := _retry_count(spark, retry_dir)):  # a round without new retries is the last
            break
    if store_files.has_filings(spark, f"{folder}/store"):
        store_reviews(spark, root, newly_stored(spark, root, f"{folder}/store"), answers, folder, backends, now)
    outcomes = read_batches(spark, f"{folder}/outcomes")
    return outcomes.select("message_id", "receive_count", "cik", "accession_number", "status", "error", "batch")


def _retry_count(spark: SparkSession, retry_dir: str) -> int:
    return spark.read.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(retry_dir).count()
