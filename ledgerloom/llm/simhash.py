"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.saved import saved

BITS = 64
TILE = 2048  # fingerprints of one bucket that are compared in one task at a time
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a text, as a signed long.

    A-Z are lower-cased and the text is cut at ASCII white space.  Each run of
    ``shingle`` words, joined by spaces, is hashed (XXH64, seed 42), repeats
    included; a bit is set if it is set in more than half of the hashes.  A
    shorter text is hashed as one run; a text without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    run = min(shingle, len(words))
    first = np.concatenate(([0], ends[: len(words) - run] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, ends[run - 1 :].tolist())], np.uint64)
    return int(majority(hashes).view(np.int64))


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in more than half of the hashes."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0]


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = dict(narrow.dtypes)["key"]
    return narrow.mapInArrow(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: row b holds bit b of all of them, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the places whose counter stands above ``radius``."""
    above, equal = over.copy(), np.full_like(over, ALL)
    for b in reversed(range(len(counters))):
        if radius >> b & 1:
            equal &= counters[b]
        else:
            above |= equal & counters[b]
            equal &= ~counters[b]
    return above


def close_pairs(prints: np.ndarray, radius: int, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, of the fingerprints that differ in ``radius`` bits or fewer.

    A block is one fingerprint against 64 others.  Its 64 distances grow
    together, one bit plane at a time, in carry-save counters held as bits of
    a few words; a block whose distances all exceed the radius is abandoned.
    """
    planes = bit_planes(prints)
    words, found = planes.shape[1], []
    real = np.zeros(words * 64, bool)
    real[: len(prints)] = True
    real = np.packbits(real, bitorder="little").view(np.uint64)
    for start in range(0, len(prints), rows):
        own = prints[start : start + rows]
        row, word = (x.ravel() for x in np.mgrid[0 : len(own), 0:words])
        ahead = word >= (start + row) // 64
        row, word = row[ahead], word[ahead]
        counters = [np.zeros(len(row), np.uint64) for _ in range(max(1, radius.bit_length()))]
        over = ~real[word]
        for b in range(BITS):
            carry = planes[b][word] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))[row]
            for c in counters:
                carry_on = c & carry
                c ^= carry
                carry = carry_on
            over |= carry
            if b % 8 == 7:
                left = beyond(counters, over, radius) != ALL
                if not left.all():
                    row, word, over = row[left], word[left], over[left]
                    counters = [c[left] for c in counters]
        near = ~beyond(counters, over, radius)
        at, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = start + row[at], word[at] * 64 + bit
        found.append((i[i < j], j[i < j]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at ``radius`` bits or fewer.

    The 64 bits are cut into ``radius`` + 2 blocks.  Two fingerprints within
    the radius agree on two whole blocks at least, so they share a bucket for
    some pair of blocks.  Small buckets are compared many at a time; a bucket
    above ``TILE`` fingerprints is cut into tiles, each pair of which is one
    comparison, so no task holds more than two tiles.  A comparison returns
    one link per fingerprint, to the smallest one it is connected to there,
    which keeps every connection without listing all pairs.
    """
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    block = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(p | q).view(np.int64)) for p, q in combinations(block, 2)]
    tables = F.array(*[F.struct(F.lit(t).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for t, m in enumerate(masks)])
    banded = prints.select("fingerprint", F.explode(tables).alias("x")).select("fingerprint", "x.band", "x.bits")
    shared = banded.groupBy("band", "bits").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    bucketed = saved(banded.join(shared, ["band", "bits"]), "simhash-buckets")
    cells = bucketed.count() // (TILE // 2) + 1
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    small = bucketed.filter(F.col("members") <= TILE).select(
        "fingerprint", F.pmod(F.xxhash64("band", "bits"), F.lit(cells)).alias("cell"), F.lit(-1).alias("band"), F.lit(0).alias("lo"), F.lit(0).alias("hi")
    )
    large = (
        bucketed.filter(F.col("members") > TILE)
        .select("fingerprint", F.col("bits").alias("cell"), "band", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
        .select("fingerprint", "cell", "band", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    )

    def compare(table: pa.Table) -> pa.Table:
        prints = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        i, j = close_pairs(prints, radius)
        label = np.arange(len(prints))
        while len(i):
            before = label.copy()
            np.minimum.at(label, i, label[j])
            np.minimum.at(label, j, label[i])
            label = label[label]
            if (label == before).all():
                break
        moved = np.flatnonzero(label != np.arange(len(prints)))
        return pa.table({"a": prints[moved].view(np.int64), "b": prints[label[moved]].view(np.int64)})

    return small.union(large).groupBy("cell", "band", "lo", "hi").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and the smallest key it is linked to, directly or through others.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, one
    row per input row.  Fingerprints link when they differ in ``radius`` bits
    or fewer; a text that is null or has no words has fingerprint zero and
    links like any other.  Only the fingerprint table is shuffled, one row
    per distinct fingerprint where they are compared, so any number of exact
    copies costs one row.  Null keys never name a component unless it has no
    other key.
    """
    prints = saved(fingerprints(docs, shingle, key, text), "simhash-fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min(key).alias("smallest")), "simhash-classes")
    labels = connected_components(linked_fingerprints(classes.select("fingerprint"), radius))
    named = classes.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("label", "fingerprint").alias("label")
    )
    heads = named.groupBy("label").agg(F.min("smallest").alias("component_id"))
    resolved = named.join(heads, "label").select("fingerprint", "component_id")
    return prints.join(resolved, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest key.

    Rows that share the smallest key are told apart by their text, and of
    equal ones a single row stays.
    """
    name = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.xxhash64(text).alias("of"))
    groups = near_duplicates(docs.select(name.alias("member"), F.col(text).alias("text")), shingle, radius, "member", "text")
    heads = groups.select("component_id.*").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("own_key"), F.xxhash64(text).alias("own_text"))
    same = F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_text") == F.col("of"))
    return rows.join(heads, same, "left_semi").dropDuplicates(["own_key", "own_text"]).select("row.*")
