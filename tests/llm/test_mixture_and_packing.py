"""Shards, source mixtures and packed sequences: their laws hold on odd rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import mixing, packing
from ledgerloom.llm.jobs import mix_documents
from ledgerloom.llm.saved import saved
from ledgerloom.llm.sharding import interleave_shards
from tests.conftest import data_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_shard_matches_the_mixture(docs, none):
    out = interleave_shards(docs.drop("text"), 7).collect()
    assert len(out) == docs.count()
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    for source, n in Counter(r.source for r in out).items():
        share = Counter(r.shard for r in out if r.source == source)
        assert all(abs(share[s] - n / 7) < 2 for s in range(7))
    again = interleave_shards(docs.repartition(2).drop("text"), 7)
    assert sorted((str(r.doc_id), r.shard, r.slot) for r in again.collect()) == sorted((str(r.doc_id), r.shard, r.slot) for r in out)
    assert interleave_shards(none, 7).count() == 0


def expected_targets(sizes: dict, share: float) -> dict:
    """Share by weight; stop at twice the size; reshare the excess until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    stopped: dict = {}
    while True:
        rest = share * sum(sizes.values()) - sum(stopped.values())
        level = rest / (sum(w for s, w in weight.items() if s not in stopped) or 1)
        above = {s: 2.0 * sizes[s] for s in order if s not in stopped and level * weight[s] > 2 * sizes[s]}
        if not above:
            return {s: stopped.get(s, level * weight[s]) for s in order}
        stopped |= above


def mixed(df):
    sized = saved(df.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "test-mix")
    return mixing.with_copies(sized, mixing.fit_mixture(sized.withColumnRenamed("doc_id", "key")), "source", "doc_id", F.col("size"))


def test_mixture_reaches_its_targets(spark, docs, none):
    many = spark.range(6000).selectExpr(
        "id as doc_id", "concat('s', if(id % 3 = 0, 0, id % 8)) as source", "repeat('w ', cast(1 + pmod(hash(id), 90) * pmod(hash(id, 1), 9) as int)) as text"
    )
    for df, tolerance in ((many, 0.002), (docs, None)):
        out = mixed(df).collect()
        sizes, taken, target = defaultdict(int), defaultdict(int), {}
        for r in out:
            sizes[r.source] += r.size
            taken[r.source] += r.copies * r.size
            target[r.source] = r.target
            assert 0 <= r.copies <= 2
        assert target == pytest.approx(expected_targets(dict(sizes), 1.5))
        largest = max(r.size for r in out)
        for source, words in taken.items():
            assert abs(words - target[source]) <= (tolerance * target[source] if tolerance else largest)
    assert mixed(none).count() == 0


def closest(sizes: list[int], target: float) -> float:
    """The least distance from the target that whole copies from 0 to 2 can reach."""
    sums = {0}
    for size in sizes:
        sums = {s + n * size for s in sums for n in (0, 1, 2)}
    return min(abs(s - target) for s in sums)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_every_source_comes_near_its_target(spark, sf):
    sources = defaultdict(list)
    for r in mix_documents(spark, data_dir(sf)).collect():
        assert r.taken in (0, r.size, 2 * r.size)
        sources[r.source].append(r)
    for source, members in sources.items():
        target = members[0].target
        off = abs(sum(r.taken for r in members) - target)
        assert off <= 0.01 * target or len(members) < 12 and off <= closest([r.size for r in members], target) + 0.01 * target, source


def test_pieces_are_the_tokenizers_and_fill_their_sequences(docs, none):
    from tokenizers import Tokenizer

    tokenizer, capacity = Tokenizer.from_file(TOKENIZER), 256
    pieces = saved(packing.token_pieces(docs, TOKENIZER, capacity).withColumn("item", F.monotonically_increasing_id()), "test-pieces")
    placed = pieces.join(packing.pack(pieces, capacity), "item").collect()
    by_doc = defaultdict(list)
    for r in docs.filter("doc_id is not null").distinct().collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        by_doc[r.doc_id] = [np.array(ids[i : i + capacity], "<u4").tobytes() for i in range(0, len(ids), capacity)]
    for r in placed:
        assert r.start == r.piece * capacity and r.length * 4 == len(r.ids)
        assert r.doc_id is None or by_doc[r.doc_id][r.piece] == bytes(r.ids)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    assert len(sequences) <= 1.02 * sum(r.length for r in placed) / capacity + 1
    empty = packing.token_pieces(none, TOKENIZER).withColumn("item", F.monotonically_increasing_id())
    assert packing.pack(empty).count() == 0


def test_chunks_encoded_together_keep_their_own_ids():
    class Recorded:
        """The tokenizer, and how many characters it was given."""

        def __init__(self, own):
            self.own, self.given = own, 0

        def encode(self, text, **options):
            self.given += len(text)
            return self.own.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            self.given += sum(map(len, texts))
            return self.own.encode_batch_fast(texts, **options)

    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.ChunkIds(file.read())
    encoder.tokenizer = tokenizer = Recorded(encoder.tokenizer)
    # Made-up chunks: accents, symbols of several tokens, a special token's text, first characters without a token.
    plain = ["Thing,", "it's", "\u00c9t\u00e9", "e\u0301t", "\U0001f600x", "\u0130x", "\u4e2d\u6587", "\u0338a", "1234", "'s", "a<|endoftext|>b"]
    for chunks in (plain, [*plain, "\u00a0x", "\u2003"]):
        tokenizer.given = 0
        found = encoder.encode_chunks([c.encode() for c in chunks])
        if chunks is plain:
            assert tokenizer.given < sum(len(c) + 1 for c in chunks)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.own.encode(c, add_special_tokens=False).ids for c in chunks]


def test_packing_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 200)
    items = saved(spark.range(2000).selectExpr("id as item", "cast(1 + pmod(hash(id), 100) as bigint) as length"), "test-items")
    out = packing.pack(items, 100).join(items, "item").collect()
    assert len(out) == 2000
    ends = defaultdict(list)
    for r in out:
        ends[r.sequence_id].append((r.offset, r.length))
    for parts in ends.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(ends) <= 1.05 * sum(r.length for r in out) / 100
