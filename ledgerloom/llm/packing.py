"""Pack token sequences by hierarchical best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.buffers import Part, numbered, parts, words
from ledgerloom.llm.saved import saved

KNOWN_CHUNKS = 700_000  # remembered per worker, twice over; forgetting them only costs time
CHUNKS_AT_ONCE = 20  # longer texts take the tokenizer more time for each of their words
GROUP_ITEMS = 100_000
NEARLY_FULL = 0.995


class ChunkIds:
    """Token ids of texts, remembering those of each chunk between white space.

    The tokenizer must treat white space as a separator that yields no tokens
    of its own, so that a text's ids are its chunks' ids in a row.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk.  They are encoded as one text, which is faster, and cut where a chunk's first character went."""
        texts = [c.decode() for c in chunks]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        cuts, at = [], 0
        for text in texts:
            cuts.append(found.char_to_token(at))
            at += len(text) + 1
        if None in cuts:  # a first character that yields no token
            return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        data = np.array(found.ids, "<u4").tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(cuts, [*cuts[1:], len(found.ids)])]

    def learnt(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of chunks that are not known, which they are from now on; the oldest ones are forgotten."""
        ids = list(map(self.older.get, chunks))
        new = [i for i, own in enumerate(ids) if own is None]
        for at in range(0, len(new), CHUNKS_AT_ONCE):
            some = new[at : at + CHUNKS_AT_ONCE]
            for i, own in zip(some, self.encode_chunks([chunks[i] for i in some])):
                ids[i] = own
        if len(self.known) + len(chunks) > KNOWN_CHUNKS:
            self.older, self.known = self.known, {}
        self.known.update(zip(chunks, ids))
        return ids

    def __call__(self, part: Part) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a part in a row, and where each text's begin."""
        found = words(part)
        vocabulary, chunk = numbered(part.data, found)
        chunks = vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, chunks))
        missing = [i for i, own in enumerate(ids) if own is None]
        for i, own in zip(missing, self.learnt([chunks[i] for i in missing])):
            ids[i] = own
        placed = pa.array(ids, pa.large_binary()).take(pa.array(chunk))
        _, ends, data = placed.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(chunk) + 1] // 4
        return np.frombuffer(data or b"", "<u4")[: ends[-1]], ends[found.first]


LOADED: dict[str, ChunkIds] = {}  # the worker's tokenizer, kept between tasks


def chunk_ids(tokenizer_json: str) -> ChunkIds:
    if tokenizer_json not in LOADED:
        LOADED.clear()
        LOADED[tokenizer_json] = ChunkIds(tokenizer_json)
    return LOADED[tokenizer_json]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as token ids, ended by ``end_id`` and cut only if longer than ``capacity``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose white space
    yields no tokens.  Returns ``key``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit).  A null text counts as empty, which is ``end_id`` alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_ids(definition)
        for batch in batches:
            for part in parts(batch.column(1)):
                row, piece, start, length, ids = [], [], [], [], []
                found, bounds = encode(part)
                for i in range(part.rows):
                    whole = found[bounds[i] : bounds[i + 1]].tobytes() + end
                    for n, cut in enumerate(range(0, len(whole), 4 * capacity)):
                        ids.append(whole[cut : cut + 4 * capacity])
                        row.append(part.first + i)
                        piece.append(n)
                        start.append(cut // 4)
                        length.append(len(ids[-1]) // 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["key", "piece", "start", "length", "ids"],
                )

    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = dict(narrow.dtypes)["key"]
    return narrow.mapInArrow(run, f"key {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each item, longest first into the fullest bin that still holds it.

    Open bins are stacked by free space, and the set of free spaces in use is
    one integer, whose lowest bit from an item's length up is the best fit.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_spaces = made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = free_spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            chosen = stacks[free].pop()
            if not stacks[free]:
                free_spaces ^= 1 << free
        else:
            free, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - free
        if free > length:
            stacks[free - length].append(chosen)
            free_spaces |= 1 << (free - length)
    return bins, offsets


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for items of ``length`` 1 to ``capacity``.

    ``items`` has a unique long ``item``.  Each round deals the items into
    groups of about ``GROUP_ITEMS`` and packs every group by best fit.
    Nearly full bins are done; the others are the items of the next round,
    in fewer groups, until one group is left or a round hardly merges any.
    No group grows with the table.  A sequence bears the id of its first item.
    """
    whole = items.filter(F.col("length") >= capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = items.filter(F.col("length") < capacity).select("item", "length")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        ids, lengths = table.column("item").to_numpy(), table.column("length").to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        heads = np.empty(bins.max() + 1, np.int64)
        heads[bins[offsets == 0]] = ids[offsets == 0]
        fill = np.bincount(bins, lengths).astype(np.int64)
        return pa.table({"item": ids, "sequence_id": heads[bins], "offset": offsets, "filled": fill[bins]})

    rounds, count = [], left.count()
    while count:
        groups = -(-count // GROUP_ITEMS)
        dealt = left.withColumn("part", F.pmod(F.xxhash64("item", F.lit(len(rounds))), F.lit(groups)))
        placed = saved(
            dealt.groupBy("part").applyInArrow(fit, "item bigint, sequence_id bigint, offset bigint, filled bigint"), "packed"
        )
        rounds.append(placed)
        left = placed.filter((F.col("offset") == 0) & (F.col("filled") < capacity * NEARLY_FULL)).select(
            F.col("sequence_id").alias("item"), F.col("filled").alias("length")
        )
        before, count = count, left.count()
        if groups == 1 or count > 0.99 * before:
            break
    if not rounds:
        return whole
    result = rounds[0].select("item", "sequence_id", "offset")
    for later in rounds[1:]:
        moved = later.select(F.col("item").alias("was"), F.col("sequence_id").alias("into"), F.col("offset").alias("shift"))
        result = result.join(moved, F.col("sequence_id") == F.col("was"), "left").select(
            "item", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return result.union(whole)
