"""Passage, byte-string and near-copy removal against brute force on odd rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import suffixes
from ledgerloom.llm.buffers import parts
from ledgerloom.llm.passages import without_repeats
from ledgerloom.llm.simhash import close_pairs, near_duplicates, one_per_group


def ordered(rows):
    """Rows by key, null first, with the texts as bytes."""
    return sorted(((-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows), key=lambda r: r[0])


def covered(starts, size, length):
    change = np.zeros(length + 1, int)
    for s in starts:
        change[s] += 1
        change[s + size] -= 1
    return np.cumsum(change)[:-1] > 0


def test_passages_match_brute_force(docs, rows):
    first, want = {}, []
    for key, text in ordered(rows):
        words, starts = text.split(), []
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if first.setdefault(window, (key, s)) != (key, s):
                starts.append(s)
        gone = covered(starts, 20, len(words))
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want.append((key, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    out = without_repeats(docs).select(F.coalesce("doc_id", F.lit(-1)), "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, out.collect())) == sorted(want)


@pytest.mark.parametrize("shard_bytes", [1 << 21, 3000])  # the smaller one deals anchors over several shards
def test_byte_strings_match_brute_force(docs, rows, monkeypatch, shard_bytes):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", shard_bytes)
    size, texts = 100, ordered(rows)
    seen = Counter(text[s : s + size] for _, text in texts for s in range(len(text) - size + 1))
    want = []
    for key, text in texts:
        gone = covered([s for s in range(len(text) - size + 1) if seen[text[s : s + size]] > 1], size, len(text))
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((key, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    out = suffixes.without_repeated_bytes(docs, size=size).drop("kept").withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    assert sorted(map(tuple, out.collect())) == sorted(want)


def test_byte_strings_are_read_by_place(spark, monkeypatch):
    """Texts are cut up once before strings are compared, also where rows share a key or are equal."""
    plans, saved = {}, suffixes.saved

    def noted(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, job)

    monkeypatch.setattr(suffixes, "saved", noted)
    rng = np.random.default_rng(5)
    shared, *ends = ("".join(rng.choice(list("abcdefgh"), n)) for n in (150, 70, 90, 110))
    texts = [(7, shared + ends[0]), (7, ends[1] + shared), (None, ends[2] + shared + ends[0][:20]), (None, None), (7, "short"), (9, ends[1]), (9, ends[1])]
    out = suffixes.without_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string"), size=100)
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept).decode()) for r in out.collect())
    # The third text goes on like the first one after the shared string.
    want = [(7, 220, 170, ends[0][20:]), (7, 240, 150, ends[1]), (None, 280, 170, ends[2]), (None, 0, 0, ""), (7, 5, 0, "short"), (9, 90, 0, ends[1]), (9, 90, 0, ends[1])]
    assert got == Counter(want)
    assert "MapInArrow" in plans["suffix-pieces"] and "MapInArrow" not in plans["suffix-repeats"]


def test_only_texts_with_repeats_are_searched(monkeypatch):
    texts = [b"", b"abcdefghij" * 3, b"0123456789klmnopqrst", b"", b"abcdefghij" * 2]
    (part,) = parts(pa.array(texts, pa.binary()))
    chosen, pieces, rows = suffixes.pieces_of(part, 12)
    held = [[{"piece": int(p), "first": 0, "last": int(n)} for p, n in zip(pieces.view(np.int64)[rows == r], (chosen.highs - chosen.lows)[rows == r])] or None for r in range(5)]
    held[1] = None
    searched = []
    monkeypatch.setattr(suffixes, "pieces_of", lambda part, size, own=suffixes.pieces_of: searched.append(part.data.tobytes()) or own(part, size))
    known = pa.array(held, pa.list_(pa.struct({"piece": pa.int64(), "first": pa.int32(), "last": pa.int32()})))
    assert suffixes.repeated_bytes(part, known, 12).tolist() == [False] * 30 + [True] * 40
    assert searched == [texts[2] + texts[4]]
    assert not suffixes.repeated_bytes(part, pa.nulls(5, known.type), 12).any() and len(searched) == 1


def test_a_common_phrase_brings_no_pieces_together():
    rng = np.random.default_rng(3)
    phrase, passage = (rng.integers(97, 123, n, dtype=np.uint8).tobytes() for n in (60, 450))
    around = [rng.integers(97, 123, 300, dtype=np.uint8).tobytes() for _ in range(120)]
    for shared, meets in ((phrase, False), (passage, True)):
        (part,) = parts(pa.array([a + shared + b for a, b in zip(around[::2], around[1::2])], pa.binary()))
        chosen, _, rows = suffixes.pieces_of(part, 400)
        seeds = chosen.seeds.tolist()
        assert (len({*seeds}) < len({*zip(seeds, rows.tolist())})) == meets


@pytest.mark.parametrize("text", [b"banana" * 9 + b"\x00\x00ab", b"a" * 70, b"x", bytes(range(256)) * 3])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffixes.suffix_array(data)
    want = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == want
    shared = suffixes.common_prefixes(data, order)
    for n, (a, b) in enumerate(zip(want, want[1:]), 1):
        common = next((i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
        assert shared[n] == common


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 64, 150, dtype=np.uint64)
    flips = np.array([[1 << int(b) for b in rng.choice(64, 3, replace=False)] for _ in range(150)], np.uint64)
    prints = np.unique(np.concatenate((prints, prints ^ flips[:, 0], prints ^ flips[:, 1] ^ flips[:, 2])))
    i, j = close_pairs(prints, radius)
    a, b = np.triu_indices(len(prints), 1)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
    assert set(zip(i.tolist(), j.tolist())) == set(zip(a[near].tolist(), b[near].tolist()))


def brute_fingerprint(text: bytes) -> int:
    words = text.lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, rows):
    rows = [r for r in rows if r[0] is not None]
    prints = {key: brute_fingerprint(text) for key, text in ordered(rows)}
    label = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed, label[a] = changed or least < label[a], min(label[a], least)
    out = near_duplicates(docs.filter("doc_id is not null")).distinct().collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {k: (f"{prints[k]:016x}", label[k]) for k in prints}
    kept = one_per_group(docs.filter("doc_id is not null"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_empty_tables(none):
    assert without_repeats(none).count() == 0
    assert suffixes.without_repeated_bytes(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert one_per_group(none).count() == 0
