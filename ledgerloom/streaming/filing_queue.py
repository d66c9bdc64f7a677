"""Streaming consumers of the filing queue and the progress log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerloom.functions.columns import family_of
from ledgerloom.operators import queue
from ledgerloom.operators.progress import outcome_counts
from ledgerloom.operators.store import STORE_KEY
from ledgerloom.streaming.runner import drain, latest_per_key, read_batches, write_batch

DECODED_SCHEMA = (
    "message_id string, receive_count int, valid boolean, reason string, cik string, "
    "ticker string, sic string, form_type string, accession_number string, report_date date, "
    "filing_date date, sent_at timestamp, queue string"
)


def decode_stream(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Decode a stream of deliveries into ``out/valid`` and the reject table ``out/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = queue.decode_messages(batch).persist()
        write_batch(decoded.filter("valid"), f"{out}/valid", batch_id)
        write_batch(
            decoded.filter(~F.col("valid")).select("message_id", "receive_count", "valid", "reason", "sent_at"),
            f"{out}/rejects",
            batch_id,
        )
        decoded.unpersist()

    drain(messages, handle, checkpoint, name=None)


def read_decoded(spark: SparkSession, out: str) -> DataFrame:
    """Every decoded delivery: valid rows and rejects, in the decoded layout."""
    valid = read_batches(spark, f"{out}/valid")
    rejects = read_batches(spark, f"{out}/rejects")
    parts = []
    if valid is not None:
        parts.append(valid.drop("batch"))
    if rejects is not None:
        parts.append(rejects.drop("batch"))
    if not parts:
        return spark.createDataFrame([], DECODED_SCHEMA)
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p, allowMissingColumns=True)
    return out_df.select(*queue.DECODED_COLUMNS)


DELIVERY_SCHEMA = (
    "message_id string, receive_count int, body string, sent_at timestamp, queue string, family string, cik string, "
    "ticker string, form_type string, accession_number string, report_date date, filing_date date"
)
DELIVERY_COLUMNS = [field.split()[0] for field in DELIVERY_SCHEMA.split(", ")]
HOLDER_SCHEMA = "family string, cik string, ticker string, form_type string, accession_number string, filing_date date"
HOLDER_COLUMNS = [field.split()[0] for field in HOLDER_SCHEMA.split(", ")]
DECIDED_SCHEMA = f"{DELIVERY_SCHEMA}, repeated boolean, holder struct<{HOLDER_SCHEMA}>"
MESSAGE_STATE = f"message_id string, counts array<int>, first_sent bigint, {HOLDER_SCHEMA}"


EPOCH, DAY = dt.date(1970, 1, 1), 86_400_000_000


class StoreKeyState(StatefulProcessor):
    """Remembers the messages of one store key and says which filing holds it.

    The state is one typed row per message, whose deliveries are few.  The
    holder has the greatest filing date (or else the date its message was
    first sent), then accession, then ticker, whatever arrived first.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.messages = handle.getMapState("messages", "id string", MESSAGE_STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = {id_[0]: list(value) for id_, value in self.messages.iterator()}
        arrived = []
        for row in rows:
            message = known.setdefault(
                row.message_id,
                [row.message_id, [], row.sent_micros, row.family, row.cik, row.ticker, row.form_type, row.accession_number, row.filing_date],
            )
            arrived.append((row, row.receive_count in message[1]))
            message[1] = sorted({*message[1], row.receive_count})
            message[2] = min((m for m in (message[2], row.sent_micros) if m is not None), default=None)
        for id_ in {row.message_id for row, _ in arrived}:
            self.messages.updateValue((id_,), tuple(known[id_]))
        holder = max((self._held(m) for m in known.values()), key=lambda h: (str(h[5] or ""), h[4] or "", h[2] or "", h[0], h[1]))
        for row, repeated in arrived:
            delivery = row.asDict()
            del delivery["store_key"], delivery["sent_micros"]
            yield Row(**delivery, repeated=repeated, holder=Row(**dict(zip(HOLDER_COLUMNS, holder))))

    @staticmethod
    def _held(message: list) -> tuple:
        *_, first_sent, family, cik, ticker, form_type, accession_number, filing_date = message
        return family, cik, ticker, form_type, accession_number, filing_date or (None if first_sent is None else EPOCH + dt.timedelta(microseconds=first_sent // DAY * DAY))

    def close(self) -> None:
        pass


def decide_holders(deliveries: DataFrame) -> DataFrame:
    """Add to each delivery of a stream whether it is a ``repeated`` one, and its store key's ``holder`` so far.

    Undated deliveries share a key with those of the same accession.  The
    state grows by one small row per message and is never reread as a table.
    """
    dated = F.concat_ws("/", "family", "cik", "report_date")
    key = F.when(F.col("report_date").isNotNull(), dated).otherwise(F.concat(F.lit("undated/"), "accession_number"))
    keyed = deliveries.select(*DELIVERY_COLUMNS, F.unix_micros("sent_at").alias("sent_micros"), key.alias("store_key")).groupBy("store_key")
    return keyed.transformWithState(StoreKeyState(), DECIDED_SCHEMA, "update", "none")


def decoded_deliveries(messages: DataFrame) -> DataFrame:
    """The valid deliveries of a stream as store items."""
    decoded = queue.decode_messages(messages).filter("valid")
    return decoded.withColumns({"family": family_of("form_type"), "body": F.lit(None).cast("string")})


def current_holders(decided: DataFrame) -> DataFrame:
    """The holder of every store key that a micro-batch touched."""
    return decided.select("report_date", "holder.*").distinct()


def dedupe_stream(messages: DataFrame, store_manifest_reader, out: str, checkpoint: str) -> None:
    """Collapse redeliveries per store key with keyed state, and classify against the store.

    The manifest is read again for every micro-batch, so filings stored while
    the stream runs are seen as stored.  Each batch writes the current
    decision for the keys it touched.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = queue.classify_items(current_holders(batch), store_manifest_reader())
        write_batch(classified, out, batch_id)

    drain(decide_holders(decoded_deliveries(messages)), handle, checkpoint, output_mode="update")


def read_dedupe(spark: SparkSession, out: str) -> DataFrame:
    batches = read_batches(spark, out)
    current = latest_per_key(batches.withColumns(queue.item_key()), list(queue.item_key()))
    return current.select(
        *STORE_KEY, "accession_number", "ticker", "filing_date", "status", "process"
    )


def progress_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Running outcome counts per run, kept as streaming aggregation state."""
    counts = outcome_counts(lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    drain(counts, handle, checkpoint, output_mode="update")


def read_progress(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["run_id"])


def fanout_feed(feeds: dict, out: str) -> None:
    """Run several feeds through the same poll, work and aggregate flow, one checkpoint each.

    ``feeds`` maps a feed name to ``(stream, work, key)``: ``work`` turns a
    micro-batch into outcome rows with a ``status``, and ``key`` names the
    columns that identify an item, so a redelivered item replaces its
    earlier outcome.  Each feed keeps its own checkpoint and outputs under
    ``out/<name>``, so one feed's failure or restart never touches another.
    """
    for name, (stream, work, key) in feeds.items():

        def handle(batch: DataFrame, batch_id: int, work=work, name=name) -> None:
            write_batch(work(batch).withColumn("feed", F.lit(name)), f"{out}/{name}/outcomes", batch_id)

        drain(stream, handle, f"{out}/{name}/checkpoint", output_mode="update")


def read_fanout(spark: SparkSession, out: str, feeds: dict) -> DataFrame:
    """Current outcome counts per feed and status over every feed's outcomes."""
    parts = []
    for name, (_, _, key) in feeds.items():
        batches = read_batches(spark, f"{out}/{name}/outcomes")
        if batches is not None:
            parts.append(latest_per_key(batches, ["feed", *key]).select("feed", "status"))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined.groupBy("feed", "status").agg(F.count(F.lit(1)).alias("n"))
