"""Streaming jobs: restarts resume without rereading or double counting, and streams equal batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom.operators import progress, queue, store
from ledgerloom.schemas import MESSAGES, PROGRESS_LOG
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import filing_queue
from ledgerloom.streaming.runner import read_batches
from tests.conftest import data_dir


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, returning their folders in order."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.filter(bucket == i).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_progress_counts_survive_restart(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "progress_log")
    staged = _split(lines, os.path.join(scratch, "staged"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    os.rename(staged[0], os.path.join(src, "part-0"))
    stream = spark.readStream.schema(PROGRESS_LOG).option("recursiveFileLookup", "true").parquet(src)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    filing_queue.progress_stream(stream, out, ckpt)
    for p in staged[1:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    filing_queue.progress_stream(stream, out, ckpt)
    filing_queue.progress_stream(stream, out, ckpt)
    got = filing_queue.read_progress(spark, out)
    want = progress.outcome_counts(lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_decode_stream_rereads_nothing_after_restart(spark, scratch):
    root = data_dir("sf0.01")
    stream = spark.readStream.schema(MESSAGES).parquet(os.path.join(root, "messages.parque[t]"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    filing_queue.decode_stream(stream, out, ckpt)
    first = read_batches(spark, f"{out}/valid").count() + read_batches(spark, f"{out}/rejects").count()
    filing_queue.decode_stream(stream, out, ckpt)
    again = filing_queue.read_decoded(spark, out)
    assert again.count() == first == read_table(spark, root, "messages").count()
    batch = queue.decode_messages(read_table(spark, root, "messages")).select(*queue.DECODED_COLUMNS)
    assert again.exceptAll(batch).count() == 0


def test_dedupe_stream_equals_batch(spark, scratch):
    root = data_dir("sf0.01")
    messages = read_table(spark, root, "messages")
    staged = _split(messages, os.path.join(scratch, "src"), 4)
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(
        os.path.join(scratch, "src")
    )
    manifest = store.store_manifest(read_table(spark, root, "stored_filings"))
    out = os.path.join(scratch, "out")
    filing_queue.dedupe_stream(stream, lambda: manifest, out, os.path.join(scratch, "ckpt"))
    got = filing_queue.read_dedupe(spark, out)
    items = queue.winning_items(queue.candidate_items(queue.decode_messages(messages)))
    want = queue.classify_items(items, manifest).select(*got.columns)
    assert len(staged) == 4
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
