"""Remove byte strings that occur more than once, by suffix arrays over shards of shared text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.buffers import CODES, Anchors, Part, Stretches, anchors, covered, mixed, parts
from ledgerloom.llm.passages import in_row
from ledgerloom.llm.saved import saved

SEED_BYTES = 32
SHARD_BYTES = 1 << 21


def first_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : len(data) + i]
    return keys


def stable_order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Like ``argsort``, equal keys in their given order, for keys of so many bits.

    Sorting numbers that carry their own place is many times faster than
    sorting places, so that is done where both fit in one number.
    """
    places = len(keys).bit_length()
    if bits + places > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << places | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << places) - 1)


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes in order, by Larsson-Sadakane refinement.

    A suffix's rank is the place where its group of equal beginnings starts.
    Groups are sorted by the rank of what follows the part already compared,
    which doubles each time; suffixes alone in their group are left out.
    With ``depth``, suffixes that share so many bytes stay in text order.
    """
    count, compared = len(data), min(5, depth or 5)
    keys = first_eight(data) >> np.uint64(8 * (8 - compared))
    order = stable_order(keys, 8 * compared)
    new = np.ones(count, bool)
    new[1:] = np.diff(keys[order]) != 0
    rank = np.empty(count, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    places = np.arange(count)
    while True:
        group = rank[order[places]]
        new = np.ones(len(places), bool)
        new[1:] = np.diff(group) != 0
        places = places[~(new & np.append(new[1:], True))]
        if not len(places) or compared == depth:
            return order
        step = compared if depth is None else min(compared, depth - compared)
        members = order[places]
        group, ahead = rank[members], members + step
        new = np.ones(len(places), bool)
        new[1:] = np.diff(group) != 0
        # Past the end the shorter suffix comes first.
        follows = np.where(ahead < count, rank[np.minimum(ahead, count - 1)], count - 1 - ahead) + step
        width = int(count + step).bit_length()
        keys = (np.cumsum(new) - 1) << width | follows
        arranged = stable_order(keys, width + int(new.sum()).bit_length())
        order[places] = members = members[arranged]
        new[1:] = np.diff(keys[arranged]) != 0
        rank[members] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        compared += step


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it (Kasai).

    In text order a suffix shares at least one byte less than its predecessor
    did.  It shares exactly that when their neighbours follow each other too,
    so only the other suffixes are compared, eight bytes at a time, and the
    rest follow by counting down.
    """
    count = len(data)
    before = np.empty(count, np.int64)
    before[order[1:]], before[order[:1]] = order[:-1], -1
    at = np.arange(count)
    follows = (at > 0) & (before > 0)
    follows[follows] = (data[at[follows] - 1] == data[before[follows] - 1]) & (before[at[follows] - 1] == before[follows] - 1)
    heads = np.flatnonzero(~follows)
    keys = np.concatenate((first_eight(data), np.zeros(1, np.uint64)))
    shared = np.zeros(count, np.int64)
    open_ = heads[before[heads] >= 0]
    while len(open_):
        a, b = open_ + shared[open_], before[open_] + shared[open_]
        room = count - np.maximum(a, b)
        apart = keys[np.minimum(a, count)] ^ keys[np.minimum(b, count)]
        equal = np.full(len(open_), 8)
        for i in range(8):  # the first differing byte, from the last to the first
            equal[(apart >> np.uint64(8 * i) & np.uint64(255)) != 0] = 7 - i
        shared[open_] += np.minimum(equal, room)
        open_ = open_[(equal == 8) & (room > 8)]
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(shared[last] - (at - last), 0)[order]


def window_strings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[starts]).view(f"S{size}").ravel()


class Shard:
    """Pieces of text joined to one string, with its suffix array."""

    def __init__(self, pieces: list[bytes], size: int):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = size
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.ends = np.cumsum(lengths)
        self.whole = np.ones(len(self.data), bool)  # places that start a whole window of their piece
        tails = self.ends[:, None] - np.arange(1, size)
        self.whole[tails[tails >= 0]] = False
        order = suffix_array(self.data, size)
        self.shared = common_prefixes(self.data, order)
        self.places = np.flatnonzero(self.whole[order])
        self.sorted = order[self.places]

    def repeated(self) -> np.ndarray:
        """The whole windows that occur twice in the shard."""
        hit = np.zeros(len(self.data), bool)
        # Between two windows the least common prefix counts, over the suffixes that stand there.
        least = np.minimum.reduceat(np.append(self.shared, 0), self.places + 1)[:-1]
        equal = np.flatnonzero(least >= self.size)
        hit[self.sorted[equal]] = hit[self.sorted[equal + 1]] = True
        return hit

    def found(self, other: Shard) -> np.ndarray:
        """The whole windows that occur in ``other``, by binary search in its suffix array."""
        hit = np.zeros(len(self.data), bool)
        known = window_strings(other.data, other.sorted, self.size)
        starts = np.flatnonzero(self.whole)
        for at in range(0, len(starts), 1 << 16):
            wanted = window_strings(self.data, starts[at : at + (1 << 16)], self.size)
            near = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit[starts[at : at + (1 << 16)]] = known[near] == wanted
        return hit

    def runs(self, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, first and last place in it of every run of windows."""
        edge = np.diff(hit.astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        piece = np.searchsorted(self.ends, first, "right")
        start = np.append(0, self.ends)[piece]
        return piece, first - start, last - start


def pieces_of(part: Part, size: int) -> tuple[Anchors, np.ndarray, np.ndarray]:
    """Anchors of a part, the content hash of each run of windows, and its row."""
    stretches = Stretches(CODES[part.data])
    chosen = anchors(stretches, part.offsets, size, min(size, max(SEED_BYTES, size // 4)))
    rows = np.searchsorted(part.offsets, chosen.lows, "right") - 1
    return chosen, mixed(stretches.raw(chosen.lows, chosen.highs + size)), rows


def repeated_starts(chosen: Anchors, pieces: np.ndarray, rows: np.ndarray, known: pa.ListArray) -> np.ndarray:
    """Window starts named by (piece, first, last) lists, wherever the piece occurs in its row."""
    sizes = known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = known.flatten()
    wanted = in_row(flat.field("piece").to_numpy(zero_copy_only=False).view(np.uint64), np.repeat(np.arange(len(sizes)), sizes))
    own = in_row(pieces, rows)
    order = np.argsort(own)
    left, right = np.searchsorted(own[order], wanted), np.searchsorted(own[order], wanted, "right")
    run = np.repeat(np.arange(len(wanted)), right - left)
    place = chosen.lows[order[counted(left, right - left)]]
    first = place + flat.field("first").to_numpy(zero_copy_only=False)[run]
    last = place + flat.field("last").to_numpy(zero_copy_only=False)[run]
    return np.unique(counted(first, last - first + 1))


def repeated_bytes(part: Part, known: pa.ListArray, size: int) -> np.ndarray:
    """Which bytes of a part lie in repeated strings; texts without a known one are not searched."""
    holds = known.is_valid().to_numpy(zero_copy_only=False)
    sizes = np.diff(part.offsets)
    searched = np.repeat(holds, sizes)
    some = Part(0, int(holds.sum()), part.data[searched], np.append(0, np.cumsum(sizes[holds])))
    gone = np.zeros(len(part.data), bool)
    if some.rows:
        gone[searched] = covered(repeated_starts(*pieces_of(some, size), known.drop_null()), size, len(some.data))
    return gone


def counted(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``sizes`` long."""
    sizes = sizes.astype(np.int64)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def without_repeated_bytes(docs: DataFrame, size: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``size``-byte string which occurs anywhere else.

    Other places in the same document count, overlapping ones too, and all
    copies are cut, the first included; strings are judged on the input and
    never cross documents.  Returns ``key``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal cut runs), ``kept`` (binary) and ``kept_sha256``, one
    row per input row.  A null text is empty.  Keys are longs; rows that share
    one are texts of their own.

    Suffix arrays over everything would compare mostly text that is unique.
    So the windows of a text are first winnowed: neighbours that choose the
    same anchor form a piece, and only pieces whose anchor occurs elsewhere can
    hold a repeat.  An anchor has a quarter of ``size``, ``SEED_BYTES`` at least,
    so that a common phrase alone brings no pieces together.  Equal pieces are
    counted, not compared.  Different pieces with one anchor meet in a shard,
    one copy each, where a suffix array and its common prefixes show the strings
    they share.  An anchor with more than ``SHARD_BYTES`` of different text is
    dealt over several shards, which are then searched for each other's strings.
    """
    texts = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        F.col(key).isNull().alias("no_key"),
    ).withColumn("row", F.xxhash64("doc", "text"))  # rows that share a key have places of their own

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                chosen, pieces, rows = pieces_of(part, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(part.first + rows)),
                        pa.array(chosen.seeds.view(np.int64)),
                        pa.array(pieces.view(np.int64)),
                        pa.array((chosen.lows - part.offsets[rows]).astype(np.int32)),
                        pa.array((chosen.highs - chosen.lows).astype(np.int32)),
                    ],
                    ["row", "seed", "piece", "start", "last"],
                )

    placed = saved(texts.select("row", "text").mapInArrow(cut_up, "row bigint, seed bigint, piece bigint, start int, last int"), "suffix-pieces")
    pieces = saved(placed.groupBy("seed", "piece", "last").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min_by("start", "row").alias("start")), "suffix-distinct")
    varied = (
        pieces.groupBy("seed")
        .agg(F.count(F.lit(1)).alias("kinds"), F.sum(F.col("last") + size).alias("bytes"))
        .filter("kinds > 1")
        .select("seed", F.ceil(F.col("bytes") / SHARD_BYTES).cast("int").alias("tiles"), "bytes")
    )
    compared = saved(pieces.join(varied, "seed").select("row", "start", "last", "piece", "seed", "tiles"), "suffix-compared")
    shards = (compared.agg(F.sum(F.col("last") + size)).first()[0] or 0) // (SHARD_BYTES // 2) + 1
    split = F.col("tiles") > 1
    tile = F.when(split, F.pmod(F.xxhash64("piece"), F.col("tiles"))).otherwise(-1).cast("int")
    others = F.when(split, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(F.lit(-1)))
    dealt = compared.select(
        "row", "start", "last", "piece", F.when(split, F.col("seed")).otherwise(F.pmod(F.xxhash64("seed"), F.lit(shards))).alias("shard"), tile.alias("tile"), F.explode(others).alias("other")
    )
    strings = texts.join(dealt, "row").select(
        "piece",
        F.substring("text", F.col("start") + 1, F.col("last") + size).alias("text"),
        "shard",
        F.least("tile", "other").alias("lo"),
        F.greatest("tile", "other").alias("hi"),
        "tile",
    )

    def compare(table: pa.Table) -> pa.Table:
        sides: dict[int, dict[int, bytes]] = {}
        for piece, text, tile in zip(*(table.column(c).to_pylist() for c in ("piece", "text", "tile"))):
            sides.setdefault(tile, {})[piece] = text
        shards = {tile: Shard(list(side.values()), size) for tile, side in sides.items()}
        out = []
        for tile, shard in shards.items():
            others = [s for t, s in shards.items() if t != tile]
            piece, first, last = shard.runs(shard.found(others[0]) if others else shard.repeated())
            names = np.fromiter(sides[tile], np.int64, len(sides[tile]))
            out.append(pa.table({"piece": names[piece], "first": first.astype(np.int32), "last": last.astype(np.int32)}))
        return pa.concat_tables(out)

    strings_found = strings.groupBy("shard", "lo", "hi").applyInArrow(compare, "piece bigint, first int, last int")
    copies = pieces.filter("n > 1").select("piece", F.lit(0).alias("first"), "last")
    repeats = saved(copies.union(strings_found).distinct(), "suffix-repeats")
    known = (
        placed.select("row", "piece").distinct().join(repeats, "piece").groupBy("row").agg(F.collect_list(F.struct("piece", "first", "last")).alias("known"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                here = batch.slice(part.first, part.rows)
                gone = repeated_bytes(part, here.column(3), size)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                first = part.offsets[:-1]
                first = first[first < len(gone)]
                opens[first] = gone[first]
                sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[part.offsets]) for x in (gone, opens)]
                texts = [part.data[a:b][~gone[a:b]].tobytes() for a, b in zip(part.offsets[:-1], part.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [here.column(0), here.column(2), pa.array(np.diff(part.offsets)), *map(pa.array, sums), pa.array(texts, pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                    ["doc", "no_key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
                )

    return (
        texts.join(known, "row", "left")
        .select("doc", "text", "no_key", "known")
        .mapInArrow(cut, "doc bigint, no_key boolean, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
        .select(F.when(~F.col("no_key"), F.col("doc")).alias(key), "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
    )
