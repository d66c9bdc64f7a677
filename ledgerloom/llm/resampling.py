"""Draw documents that resemble a target text collection (importance resampling).

Texts are compared by hashed word n-grams.  A bucket's gain is the log ratio
of its share in the target to its share in the documents; a document's weight
is its mean gain, and adding a seeded Gumbel number to it turns the highest
scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import number_rows
from ledgerloom.llm.buffers import PART_BYTES, Part, parts, words
from ledgerloom.llm.saved import saved

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
APART = np.ones(256, bool)  # all bytes but ASCII digits, lower-case letters and those of other characters
APART[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
LONG = 256  # words of so many bytes are too rare to fill a matrix


def crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


TABLE = crc_table()
START = np.uint32(0xFFFFFFFF)


def crc_after(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 states after each stretch of ``data``, from the ``state`` before it.

    Stretches of equal length form a matrix with one row per byte place, so a
    step updates the states of all of them; the results go back to the places
    the stretches came from.
    """
    out = np.empty_like(state)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        length, now = int(lengths[same[0]]), state[same]
        if length > LONG:
            out[same] = [zlib.crc32(data[s : s + length], int(n ^ START)) ^ 0xFFFFFFFF for s, n in zip(starts[same], now)]
            continue
        for column in data[starts[same] + np.arange(length)[:, None]]:
            now = TABLE[(now ^ column) & 0xFF] ^ (now >> 8)
        out[same] = now
    return out


def numbered(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values and, for every value, its place among them."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def feature_buckets(part: Part, row: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int, buckets: int, skip: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``: the buckets of all runs of so many words, and their rows.

    Only distinct runs are hashed, each from the state that its shorter run
    left.  Runs within the first ``skip`` words are left out.
    """
    if not len(starts):
        return
    lengths = ends - starts
    letters = part.data[~APART[part.data]]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    column = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    vocabulary, word = numbered(column)
    size = len(vocabulary)
    limits = np.frombuffer(vocabulary.buffers()[1], np.int32)[: size + 1].astype(np.int64)
    data = np.frombuffer(vocabulary.buffers()[2], np.uint8)
    state, run = crc_after(np.full(size, START), data, limits[:-1], np.diff(limits)), word
    for length in range(1, longest + 1):
        if length > 1:
            inside = row[: len(row) - length + 1] == row[length - 1 :]
            pairs, place = numbered(pa.array(run[: len(inside)][inside] * size + word[length - 1 :][inside]))
            before, last = np.divmod(pairs.to_numpy(), size)
            blank = TABLE[(state[before] ^ 32) & 0xFF] ^ (state[before] >> 8)
            state = crc_after(blank, data, limits[last], limits[last + 1] - limits[last])
            run = np.zeros(len(inside), np.int64)
            run[inside] = place
        else:
            inside = np.ones(len(row), bool)
        inside[: max(0, skip - length + 1)] = False
        yield length, ((state ^ START) % np.uint32(buckets))[run[inside]], row[: len(inside)][inside]


def next_gap(data: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that belongs to no word, or the end."""
    while at < len(data):
        gaps = np.flatnonzero(APART[data[at : at + 4096]])
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)


def features(part: Part, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length in words, buckets and rows of all features of ``part``.

    A very long text is worked on in stretches, each of which repeats the
    last words of the one before.
    """
    data, offsets, repeated, skip = LOWER[part.data], part.offsets, 0, 0
    while True:
        end = len(data) if part.rows > 1 else next_gap(data, repeated + PART_BYTES)
        piece = Part(0, part.rows, data[:end], np.minimum(offsets, end))
        found = words(piece, APART)
        row = np.repeat(np.arange(part.rows), np.diff(found.first))
        yield from feature_buckets(piece, row, found.starts, found.ends, longest, buckets, skip)
        if end == len(data):
            return
        skip = min(longest - 1, len(found.starts))
        at = int(found.starts[-skip]) if skip else end
        data, repeated = data[at:], end - at
        offsets = np.array([0, len(data)])


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket.  Every task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in parts(batch.column(0)):
                for _, bucket, _ in features(part, longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col(text).cast("binary").alias("text")).filter("text is not null").mapInArrow(run, "bucket bigint, n bigint")
    rows = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def gains(target: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed bucket shares, rounded down."""
    size = len(target)
    most, all_docs = int(target.sum()) + size, int(documents.sum()) + size
    ratios = [float(t + 1) * float(all_docs) / (float(s + 1) * float(most)) for t, s in zip(target.tolist(), documents.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel number drawn from the seed and the key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(F.log(-F.log(uniform)) * -1000)


def scored(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to ``docs``, replacing such columns.

    Words are runs of ASCII digits and letters (A-Z lower-cased) and of all
    characters beyond ASCII; features are runs of 1 to ``longest`` words with
    one blank between.  Null texts and texts without words have no features
    and weight 0.  Repeated rows count and score as often as they occur; a
    null key draws the same number as an empty one.  ``target`` holds texts in
    a column named ``text`` too; if it is empty, rare features weigh most.

    Texts are read twice, once to count and once to weigh: saving the features
    would take about as much room as the texts.
    """
    keep = [c for c in docs.columns if c not in ("n_words", "n_features", "weight", "score")]
    gain = gains(bucket_counts(target, text, longest, buckets), bucket_counts(docs, text, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                n_words, n_features, total = np.zeros((3, part.rows), np.int64)
                for length, bucket, row in features(part, longest, buckets):
                    found = np.bincount(row, minlength=part.rows)
                    n_features += found
                    n_words += found * (length == 1)
                    total += np.bincount(row, gain[bucket], part.rows).astype(np.int64)
                weight = total // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                    ["row", "n_words", "n_features", "weight"],
                )

    narrow = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = narrow.select("row").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return narrow.mapInArrow(run, schema).select("row.*", "n_words", "n_features", "weight").withColumn("score", F.col("weight") + gumbel(F.col(key), seed))


def draw(scores: DataFrame, percent: int = 25, least_words: int = 20, key: str = "doc_id") -> DataFrame:
    """Add ``rank``, replacing such a column: 1, 2, 3... for the drawn rows of ``scored``, else null.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn: those of the highest scores, ties going to the
    smaller key.
    """
    rows = saved(scores.drop("rank"), "resampling-scores")
    eligible = rows.filter(F.col("n_words") >= least_words)
    taken = eligible.count() * percent // 100
    ranked = number_rows(eligible, [F.col("score").desc(), key], name="rank", start=1)
    return ranked.withColumn("rank", F.when(F.col("rank") <= taken, F.col("rank"))).unionByName(
        rows.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    )
