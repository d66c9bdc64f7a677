"""Merkle manifests against a plain recursive tree."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from ledgerloom.llm import manifest
from ledgerloom.llm.jobs import verify_documents
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes and each node's siblings on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at):
            path.append(("".join(runs[i // 8][: i % 8]), "".join(runs[i // 8][i % 8 + 1 :])))
        nodes, at = [digest("".join(r)) for r in runs], [i // 8 for i in at]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> dict:
    """(key, leaf) to subroot, root and way up, for (key, group, leaf)."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted(((k, leaf) for k, of, leaf in rows if of == g), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for g in groups]
    trees = [climb([leaf for _, leaf in m]) for m in members]
    root, upper = climb([t[0] for t in trees])
    return {row: (subroot, root, path + over) for m, (subroot, paths), over in zip(members, trees, upper) for row, path in zip(m, paths)}


def fold(node: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        node = digest(left + node + right)
    return node


@pytest.mark.parametrize("levels", range(1, 7))
def test_places_cover_a_block_once(levels):
    found = [p for depth in range(levels) for p in manifest.places(levels, depth).tolist()]
    assert sorted(found) == list(range((8**levels - 1) // 7))
    assert [len(manifest.places(levels, d)) for d in range(levels)] == [8**d for d in range(levels)]


@pytest.mark.parametrize("count", [1, 2, 8, 9, 64, 65, 511, 512])
def test_blocks_return_what_was_stored(count):
    leaves = [digest(str(i)) for i in range(count)]
    height = manifest.lifts(0, count)
    nodes = manifest.built(leaves, height)
    root, paths = climb(leaves)
    assert nodes[:32].hex() == root
    assert manifest.siblings(nodes, count, height) == paths


def test_trees_of_several_tiers(spark, monkeypatch):
    # Groups of 1 to 1500 rows, repeated keys, and one null group and key.
    sizes = {"a": 1500, "b": 513, "c": 512, "d": 1, "ü": 70, "Z": 9}
    rows = [(i if i else None, g, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [(5, None, digest("x")), (5, "b", digest("y"))] + [(g, f"g{g}", digest(str(g))) for g in range(600)]
    table = spark.createDataFrame([(*r, "old", r[2] if i % 7 else digest("other")) for i, r in enumerate(rows)], "doc_id int, lang string, leaf string, root string, claimed string")
    built = manifest.build_manifest(table)
    want = plain_manifest(rows)
    out = manifest.verified(built, "claimed").collect()
    assert len(out) == len(rows)
    for r in out:
        subroot, root, path = want[(r.doc_id, r.leaf)]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, digest("".join(a + b for a, b in path)))
        assert r.folded_root == fold(r.claimed, path)
        assert r.verified == (r.claimed == r.leaf) == (r.folded_root == built.root)


def test_empty_table_and_missing_claims(spark):
    table = spark.createDataFrame([(1, "a", digest("x"), None)], "doc_id int, lang string, leaf string, claimed string")
    assert manifest.build_manifest(table).root == digest("x")
    assert [r.verified for r in manifest.verified(manifest.build_manifest(table), "claimed").collect()] == [False]
    none = manifest.build_manifest(table.limit(0))
    assert none.root is None and manifest.verified(none).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_altered_documents_are_found(spark, sf):
    def leaf(r, text):
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.lang, r.n_chars, text)]
        return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    docs = read_table(spark, data_dir(sf), "documents").collect()
    want = plain_manifest([(r.doc_id, r.lang, leaf(r, r.text)) for r in docs])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = []
    for r in docs:
        text = r.text.translate(lower) if r.text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 else r.text
        subroot, root, path = want[(r.doc_id, leaf(r, r.text))]
        found = fold(leaf(r, text), path)
        expected.append((r.doc_id, leaf(r, r.text), subroot, root, digest("".join(a + b for a, b in path)), found, found == root))
    assert sorted(map(tuple, verify_documents(spark, data_dir(sf)).collect())) == sorted(expected)
