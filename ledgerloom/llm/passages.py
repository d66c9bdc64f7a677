"""Remove passages that an earlier document already holds: seed, extend, keep maximal repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.buffers import SPACE, Anchors, Part, Stretches, Words, anchors, covered, mixed, parts, words
from ledgerloom.llm.saved import saved

SEED_WORDS = 5


def seeds_of(part: Part, window: int) -> tuple[Words, Stretches, Anchors]:
    found = words(part)
    stretches = Stretches(found.hashes(part.data))
    return found, stretches, anchors(stretches, found.first, window, min(SEED_WORDS, window))


def extended(found: Words, stretches: Stretches, chosen: Anchors, shared: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows around shared anchors: starts, rows, and a content hash.

    ``shared`` says of each anchor whether its content occurs elsewhere.
    """
    lows, sizes = chosen.lows[shared], (chosen.highs - chosen.lows + 1)[shared]
    starts = np.repeat(lows - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return starts, np.searchsorted(found.first, starts, "right") - 1, mixed(stretches.raw(starts, starts + window))


def in_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that also tell rows apart."""
    return values ^ (rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def membership(lists: pa.ListArray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in its row's list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    if not len(held):
        return np.zeros(len(values), bool)
    known = np.unique(in_row(held, np.repeat(np.arange(len(sizes)), sizes)))
    wanted = in_row(values, rows)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted


def without_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a ``window``-word passage occurring earlier.

    Earlier means in a document with a smaller key (a long), or before it in
    the same document; all passages are judged on the input.  Returns
    ``key``, ``n_words``, ``n_removed``, ``kept`` (the other words, joined by
    one space) and ``kept_sha256``, one row per input row.  A null text has
    no words.  Rows that share a key never count as earlier than each other;
    rows without a key come first.

    Winnowed runs of ``SEED_WORDS`` words are the seeds: each window owns one,
    chosen by content, so equal windows own equal seeds.  Documents are
    joined on the seeds that occur more than once.  Each shared seed is
    extended to both sides over all windows that own it, and those windows
    are grouped by content, where the smallest key keeps its text.  What is
    cut is the union of the others, the maximal repeats of at least
    ``window`` words.  Groups are reduced to counts and minimums before they
    are shuffled; no pair of documents is ever listed.
    """
    texts = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        F.col(key).isNull().alias("no_key"),
    )

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                found, _, chosen = seeds_of(part, window)
                rows = part.first + np.searchsorted(found.first, chosen.lows, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(chosen.seeds.view(np.int64))], ["doc", "seed"])

    seeded = texts.select("doc", "text").mapInArrow(seeds, "doc bigint, seed bigint")
    repeated = seeded.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed")
    shared = saved(seeded.join(repeated, "seed").groupBy("doc").agg(F.collect_set("seed").alias("seeds")), "passage-seeds")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                found, stretches, chosen = seeds_of(part, window)
                rows = np.searchsorted(found.first, chosen.lows, "right") - 1
                hits = membership(batch.column(2).slice(part.first, part.rows), rows, chosen.seeds)
                _, rows, passages = extended(found, stretches, chosen, hits, window)
                once = np.unique(in_row(passages, rows), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part.first + rows[once])), pa.array(passages[once].view(np.int64))], ["doc", "passage"]
                )

    joined = texts.select("doc", "text", "no_key").join(shared, "doc", "left")
    passages = joined.filter("seeds is not null").select("doc", "text", "seeds").mapInArrow(extend, "doc bigint, passage bigint")
    first = passages.groupBy("passage").agg(F.min("doc").alias("doc"))
    kept = first.groupBy("doc").agg(F.collect_list("passage").alias("firsts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                found, stretches, chosen = seeds_of(part, window)
                here = batch.slice(part.first, part.rows)
                rows = np.searchsorted(found.first, chosen.lows, "right") - 1
                hits = membership(here.column(2), rows, chosen.seeds)
                starts, rows, passages = extended(found, stretches, chosen, hits, window)
                again = ~membership(here.column(3), rows, passages)
                order = np.lexsort((starts, passages, rows))
                same = (np.diff(passages[order], prepend=0) == 0) & (np.diff(rows[order], prepend=-1) == 0)
                again[order[same]] = True
                total = len(found.starts)
                gone = covered(starts[again], window, total)
                counts = np.diff(found.first)
                removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[found.first])
                texts = kept_texts(part, found, gone)
                yield pa.RecordBatch.from_arrays(
                    [here.column(0), here.column(4), pa.array(counts), pa.array(removed), pa.array(texts, pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                    ["doc", "no_key", "n_words", "n_removed", "kept", "kept_sha256"],
                )

    return (
        joined.join(kept, "doc", "left")
        .select("doc", "text", "seeds", "firsts", "no_key")
        .mapInArrow(cut, "doc bigint, no_key boolean, n_words bigint, n_removed bigint, kept binary, kept_sha256 string")
        .select(F.when(~F.col("no_key"), F.col("doc")).alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"), "kept_sha256")
    )


def kept_texts(part: Part, found: Words, gone: np.ndarray) -> list[bytes]:
    """Each text's remaining words, joined by one space."""
    dropped = np.zeros(len(part.data) + 1, np.int64)
    np.add.at(dropped, found.starts[gone], 1)
    np.add.at(dropped, found.ends[gone], -1)
    clean = np.where(SPACE[part.data] | (np.cumsum(dropped[:-1]) > 0), np.uint8(32), part.data)
    return [b" ".join(clean[a:b].tobytes().split()) for a, b in zip(part.offsets[:-1], part.offsets[1:])]
