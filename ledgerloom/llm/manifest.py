"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are hashed where they are read.  Their digests become the leaves of one
tree per group, and the groups' roots the leaves of a last tree.  Trees are
kept as blocks of at most ``FANOUT ** LIFTS`` leaves, each built in one task;
the roots of blocks are the leaves of the next tier, so no task sees more than
a block.

A block stores its nodes in van Emde Boas order: the upper half of its levels
first, then the subtrees below, each laid out in the same way.  A path from
leaf to root then touches few stretches of memory, whatever their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import number_rows
from ledgerloom.llm.saved import saved

FANOUT = 8
LIFTS = 3  # levels above the leaves of a block
BLOCK = FANOUT**LIFTS
ADDED = ("subroot", "root", "proof_sha256", "folded_root", "verified")
PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def nodes_of(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


@cache
def places(levels: int, depth: int) -> np.ndarray:
    """Where the nodes ``depth`` steps below the root stand in a tree of ``levels`` levels, left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return places(upper, depth)
    lower = levels - upper
    subtrees = np.arange(FANOUT**upper)[:, None] * nodes_of(lower)
    return (nodes_of(upper) + subtrees + places(lower, depth - upper)).ravel()


def lifts(block: int, count: int) -> int:
    """Levels above the leaves of a block.  Only a block that stands alone may need fewer than all."""
    return LIFTS if block else next(n for n in range(LIFTS + 1) if FANOUT**n >= count)


def built(leaves: list[str], height: int) -> bytes:
    """The nodes of a block; every run of ``FANOUT`` nodes, or what is left of one, has its digest above it."""
    out = np.zeros((nodes_of(height + 1), 32), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        out[places(height + 1, depth)[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [digest("".join(level[i : i + FANOUT])) for i in range(0, len(level), FANOUT)]
    return out.tobytes()


def siblings(nodes: bytes, count: int, height: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, what stands left and right of it and of the nodes above it in their runs."""
    block = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    paths: list[list[tuple[str, str]]] = [[]]
    for depth in range(1, height + 1):
        width = -(-count // FANOUT ** (height - depth))
        level = block[places(height + 1, depth)[:width]].tobytes().hex()
        runs = [level[i : i + 64 * FANOUT] for i in range(0, len(level), 64 * FANOUT)]
        paths = [[(run[:i], run[i + 64 :]), *above] for run, above in zip(runs, paths) for i in range(0, len(run), 64)]
    return paths


def build_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    block, leaves = table.column("block")[0].as_py(), table.column("leaf").to_pylist()
    height = lifts(block, len(leaves))
    nodes = built(leaves, height)
    return pa.table({"tree": table.column("tree")[:1], "block": [block], "count": [len(leaves)], "leaf": [nodes[:32].hex()], "nodes": pa.array([nodes], pa.binary())})


def tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, tier by tier, until each tree has one block.

    ``leaves`` has ``tree``, ``at`` (the place in the tree, gapless from 0)
    and ``leaf``.  In the result ``leaf`` is the root of a block.
    """
    out = []
    while True:
        blocks = leaves.select("tree", F.expr(f"at div {BLOCK}").alias("block"), "at", "leaf").groupBy("tree", "block")
        out.append(saved(blocks.applyInArrow(build_block, "tree string, block bigint, count bigint, leaf string, nodes binary"), "manifest-blocks"))
        if not out[-1].filter("block > 0").limit(1).count():
            return out
        leaves = out[-1].select("tree", F.col("block").alias("at"), "leaf")


def paths_down(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way up from every leaf of the lowest of ``blocks``, a list of tiers.

    ``above`` has ``tree``, ``subroot`` and ``path``, the way up from each
    tree's root.  In the result ``block`` is the leaf's place: what is a leaf
    here is a block one tier further down.
    """
    step = pa.struct([("left", pa.string()), ("right", pa.string())])
    schema = pa.schema([("tree", pa.string()), ("subroot", pa.string()), ("block", pa.int64()), ("path", pa.list_(step))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = siblings(row["nodes"], row["count"], lifts(row["block"], row["count"]))
                ways = [[{"left": left, "right": right} for left, right in path] + row["path"] for path in own]
                first = row["block"] * BLOCK
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["tree"]] * len(own), pa.string()),
                        pa.array([row["subroot"]] * len(own), pa.string()),
                        pa.array(range(first, first + len(own)), pa.int64()),
                        pa.array(ways, pa.list_(step)),
                    ],
                    schema=schema,
                )

    paths = above.select("tree", "subroot", F.lit(0).cast("bigint").alias("block"), "path")
    for tier in reversed(blocks):
        joined = tier.join(paths, ["tree", "block"]).select("tree", "subroot", "block", "count", "nodes", "path")
        paths = joined.mapInArrow(run, f"tree string, subroot string, block bigint, path {PATH}")
    return paths


@dataclass
class Manifest:
    """The digests of a table: its root, the leaves with their rows, and their blocks with the way up from each."""

    root: str | None
    leaves: DataFrame
    blocks: DataFrame


def encoded(value: Column) -> Column:
    """A value as ``<bytes>:<text>``, a null as ``-``, so that no two rows of values look alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[encoded(v) for v in values]), 256)


def build_manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> Manifest:
    """Build the manifest of ``rows``, which bear their digest in ``leaf``.

    Each ``group`` has a tree of its own, with the leaves in order of ``key``
    (null first; repeated keys in order of their digests), and the trees
    follow each other by group, null first.  One changed, added, lost or moved
    row changes the root.  The root of an empty table is None.  Pass digests
    and keys only, not the rows' contents.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = saved(rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), tree.alias("tree")), "manifest-rows")
    leaves = saved(number_rows(hashed, ["key", "leaf"], by=["tree"], name="at"), "manifest-leaves")
    blocks = tiers(leaves)
    roots = blocks[-1].select(F.col("tree").alias("of"), F.col("leaf").alias("subroot"))
    trees = saved(number_rows(roots, ["of"], name="at"), "manifest-trees")
    last = tiers(trees.select(F.lit("").alias("tree"), "at", F.col("subroot").alias("leaf")))
    top = last[-1].select("leaf").first()
    end = last[-1].select("tree", F.lit("").alias("subroot"), F.array().cast(PATH).alias("path"))
    ways = paths_down(last, end).select(F.col("block").alias("at"), "path")
    above = trees.join(ways, "at").select(F.col("of").alias("tree"), "subroot", "path")
    return Manifest(top and top["leaf"], leaves, blocks[0].join(paths_down(blocks[1:], above), ["tree", "block"]))


def verified(manifest: Manifest, claimed: str = "leaf") -> DataFrame:
    """Check every row of a manifest by the digest that a copy of the table has for it.

    ``claimed`` names the column of the manifest's rows with that digest; a
    null one fails.  Adds, replacing such columns: ``subroot``, ``root``,
    ``proof_sha256`` (a digest of all siblings on the way up, so that two
    parties can compare their proofs), ``folded_root`` (the root that follows
    from the claimed digest and the siblings) and ``verified``.
    """
    def run(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        paths = siblings(block["nodes"], block["count"], lifts(block["block"], block["count"]))
        upper = [(step["left"], step["right"]) for step in block["path"]]
        upper_text = "".join(left + right for left, right in upper)
        proofs, folded = [], []
        for at, node in zip(rows.column("at").to_pylist(), rows.column("claimed").to_pylist()):
            own = paths[at % BLOCK]
            proofs.append(digest("".join(left + right for left, right in own) + upper_text))
            for left, right in [*own, *upper] if node else []:
                node = digest(left + node + right)
            folded.append(node)
        found = {"subroot": pa.array([block["subroot"]] * len(folded), pa.string()), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())}
        return pa.table({"row": rows.column("row"), **found})

    keep = [F.col(f"row.{c}") for c in manifest.leaves.select("row.*").columns if c not in ADDED]
    own = manifest.leaves.select("tree", F.expr(f"at div {BLOCK}").alias("block"), "at", F.col(f"row.{claimed}").alias("claimed"), F.struct(*keep).alias("row"))
    schema = own.select("row").schema.add("subroot", "string").add("proof_sha256", "string").add("folded_root", "string")
    checked = own.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(run, schema)
    root = F.lit(manifest.root).cast("string")
    return checked.select("row.*", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
