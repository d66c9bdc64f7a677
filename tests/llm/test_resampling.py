"""Importance resampling against plain counting."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import resampling
from ledgerloom.llm.jobs import draw_benchmark_like
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def plain_features(text: str | None) -> tuple[int, Counter]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().translate(LOWER))
    runs = words + [a + b" " + b for a, b in zip(words, words[1:])]
    return len(words), Counter(zlib.crc32(r) % 10000 for r in runs)


def plain_draw(docs: list[tuple], target: list[str]) -> list[tuple]:
    """doc_id, n_features, weight, score and rank of every (doc_id, text)."""
    t = sum((plain_features(x)[1] for x in target), Counter())
    found = [(key, *plain_features(text)) for key, text in docs]
    s = sum((f for _, _, f in found), Counter())
    most, everything = t.total() + 10000, s.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * everything / ((s[b] + 1) * most))) for b in range(10000)]
    rows = []
    for key, words, counts in found:
        weight = sum(gain[b] * n for b, n in counts.items()) // max(1, counts.total())
        h = int(sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): n for n, r in enumerate(able[: len(able) * 25 // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, x) for x in r])


@pytest.mark.parametrize("stretch", [1 << 20, 700])  # the shorter one cuts the long texts
def test_odd_rows_match_plain_counting(docs, rows, monkeypatch, stretch):
    monkeypatch.setattr(resampling, "PART_BYTES", stretch)
    target = docs.filter("doc_id < 9").select("text")
    scores = resampling.scored(docs, target)
    assert set(docs.columns) < set(scores.columns) and scores.columns.count("n_words") == 1
    out = resampling.draw(scores).select("doc_id", "n_features", "weight", "score", "rank").collect()
    want = plain_draw([r[:2] for r in rows], [r[1] for r in rows if r[0] is not None and r[0] < 9])
    assert ordered(out) == ordered(want)


def test_empty_tables(docs, none):
    assert resampling.draw(resampling.scored(none, docs)).count() == 0
    assert resampling.draw(resampling.scored(docs, none)).count() == docs.count()


def test_documents_are_drawn_as_counted(spark):
    root = data_dir("odd")
    texts = [r.text for r in read_table(spark, root, "benchmark").collect()]
    want = plain_draw([tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()], texts)
    out = draw_benchmark_like(spark, root)
    assert {kind for _, kind in out.dtypes} == {"bigint"}
    assert ordered(out.drop("n_words").collect()) == ordered(want)


def test_longer_runs(spark):
    text = "b a b a c " * 3
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    words = text.split()
    runs = Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    assert dict(enumerate(resampling.bucket_counts(docs, "text", 4, 50))) == {b: runs[b] for b in range(50)}
    assert resampling.scored(docs, docs, longest=4).select(F.sum("n_features")).first()[0] == runs.total()
