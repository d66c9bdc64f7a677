"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.buffers import mixed, parts
from ledgerloom.llm.saved import saved

PROFILE = 400  # n-grams of a profile, and of a document that are compared
SAMPLE = 2000  # labelled documents per language, on average, that profiles are learnt from
UNKNOWN = "und"
AT_ONCE = 1 << 18  # bytes of text; their n-grams take about a hundred times the room
LETTERS: list[np.ndarray] = []  # made once per worker


def letters() -> np.ndarray:
    """The lower-case letter of every code point, zero for all else."""
    if not LETTERS:
        table = np.zeros(0x110000, np.uint64)
        for point in range(0x32400):
            char = chr(point)
            if char.isalpha():
                table[point] = ord(char.lower()[0])
        LETTERS.append(table)
    return LETTERS[0]


def grams(texts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letter runs of length 1 to 3 and the row each is in.

    Anything between words counts as one blank, which may open or close a run.
    """
    starts = np.concatenate(([0], np.cumsum((texts & 0xC0) != 0x80)))[offsets]
    points = np.frombuffer(texts.tobytes().decode().encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    codes = np.append(np.insert(letters()[points], starts[:-1], 0), np.uint64(0))
    row = np.append(np.insert(row, starts[:-1], np.arange(len(offsets) - 1)), len(offsets) - 2)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[0] = True  # the blank before the first word of all
    codes, row = codes[keep], row[keep]
    solid = codes != 0
    pair = codes[:-1] | codes[1:] << np.uint64(21)
    triple = (pair[:-1] | codes[2:] << np.uint64(42) | np.uint64(1 << 63))[solid[1:-1]]
    return (
        np.concatenate((codes[solid], pair, triple)),
        np.concatenate((row[solid], np.where(solid[:-1], row[:-1], row[1:]), row[1:-1][solid[1:-1]])),
    )


@dataclass
class Profiles:
    """Known n-grams in order, and each language's rank of them (-1: not in its profile)."""

    languages: list[str]
    known: np.ndarray
    ranks: np.ndarray


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", size: int = PROFILE, sample: int = SAMPLE) -> Profiles:
    """The ``size`` most frequent n-grams of each language.

    They are learnt from about ``sample`` labelled documents per language,
    chosen by a hash of their key.  The profiles are all that reaches the
    driver: ``size`` rows per language.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = saved(rows.groupBy(F.col(lang).alias("of")).agg(F.count(F.lit(1)).alias("n")), "language-counts")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(3), F.col(key)), 11) / F.lit(float(1 << 53))
    chosen = (
        rows.select(F.col(lang).alias("lang"), F.make_valid_utf8(F.col(text)).cast("binary").alias("text"), draw.alias("draw"))
        .join(counts, F.col("lang") == F.col("of"))
        .filter(F.col("draw") * F.col("n") < sample)
        .select("lang", "text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                found, row = grams(part.data, part.offsets)
                names = np.array(batch.column(0).slice(part.first, part.rows).to_pylist(), object)
                languages, of = np.unique(names, return_inverse=True)
                for i, name in enumerate(languages):
                    codes, n = np.unique(found[of[row] == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    best = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    ranked = (
        chosen.mapInArrow(count, "lang string, gram bigint, n bigint")
        .filter("gram <> 0")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best) - 1)
        .filter(F.col("rank") < size)
        .select("lang", "gram", "rank")
        .toPandas()
    )
    known = np.unique(ranked["gram"].to_numpy(np.int64).view(np.uint64))
    languages = sorted(ranked["lang"].unique())
    ranks = np.full((len(languages), len(known)), -1, np.int32)
    row = np.searchsorted(languages, ranked["lang"].to_numpy()) if languages else []
    ranks[row, np.searchsorted(known, ranked["gram"].to_numpy(np.int64).view(np.uint64))] = ranked["rank"]
    return Profiles(languages, known, ranks)


def ranked_grams(texts: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``size`` most frequent n-grams of each text: their hash, row and rank, and how many bits the hashes lack.

    Equally frequent n-grams are in order of their hashes.
    """
    codes, row = grams(texts, offsets)
    width = np.uint64(len(offsets).bit_length())
    found = codes != 0
    keys = row[found].astype(np.uint64) << np.uint64(64) - width | mixed(codes[found]) >> width
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    count, keys = np.diff(first, append=len(keys)), keys[first]
    row = (keys >> np.uint64(64) - width).astype(np.int64)
    places, most = np.arange(len(keys)), int(count.max(initial=0))
    low, high = len(keys).bit_length(), most.bit_length()
    if low + high + int(width) > 63:
        order = np.lexsort((-count, row))
    else:  # one number per n-gram sorts by row, frequency and hash
        order = (row << high | most - count) << low | places
        order.sort()
        order &= (1 << low) - 1
    rank = places - np.searchsorted(row, row)
    top = rank < size
    return keys[order[top]] & ~np.uint64(0) >> width, row[top], rank[top], int(width)


def nearest(profiles: Profiles, texts: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's nearest language (-1: the text has no letters) and how near it is, from 0 to 1.

    The ``size`` most frequent n-grams of a text are compared: each adds the
    difference between its rank in the text and in the profile, or ``size``
    if the profile lacks it.
    """
    rows = len(offsets) - 1
    gram, row, rank, width = ranked_grams(texts, offsets, size)
    known = mixed(profiles.known.copy()) >> np.uint64(width)
    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known[order], gram), max(len(known) - 1, 0))
    shared = np.flatnonzero(known[order][place] == gram) if len(known) else place[:0]
    place, compared = order[place[shared]], np.bincount(row, minlength=rows)
    apart = np.empty((len(profiles.languages), rows))
    for i, ranks in enumerate(profiles.ranks):
        there = ranks[place]
        nearer = np.where(there < 0, 0, size - np.minimum(np.abs(there - rank[shared]), size))
        apart[i] = compared * size - np.bincount(row[shared], nearer, rows)
    if not len(apart):
        return np.full(rows, -1), np.zeros(rows)
    best = apart.argmin(axis=0)
    score = 1 - apart[best, np.arange(rows)] / np.maximum(compared * size, 1)
    return np.where(compared > 0, best, -1), np.where(compared > 0, score, 0.0)


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing such columns.

    ``score`` is 1 for a text whose n-grams rank as in the profile and 0 for
    one that shares none with it, which is still given the first language.
    Only a text that is null or has no letters is ``und``, with score 0; so is
    every text if no language was learnt.
    """
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*profiles.languages, UNKNOWN], object)
        for batch in batches:
            for part in parts(batch.column(1), AT_ONCE):
                best, score = nearest(profiles, part.data, part.offsets, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(names[best], pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    narrow = docs.select(F.struct(*keep).alias("row"), F.make_valid_utf8(F.coalesce(F.col(text), F.lit(""))).cast("binary").alias("text"))
    schema = narrow.select("row").schema.add("lang_pred", "string").add("score", "double")
    return narrow.mapInArrow(run, schema).select("row.*", "lang_pred", "score")
