"""Manifests against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from snowfold.llm import manifest
from snowfold.llm.manifest import build_manifest, fold, leaf_hash


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings in a row."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        proofs = [p + (nodes[a ^ 1] if a ^ 1 < len(nodes) else "") for p, a in zip(proofs, at, strict=True)]
        at = [a // 2 for a in at]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, siblings) of (doc_id, lang, text)."""
    groups: dict[str | None, list] = {}
    for key, lang, text in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, lang, text)))
        groups.setdefault(lang, []).append((key is not None, key or 0, leaf, key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: plain_tree([row[2] for row in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return [
        (row[3], row[2], trees[name][0], root, lower + upper)
        for name, upper in zip(names, above, strict=True)
        for row, lower in zip(sorted(groups[name], key=lambda r: r[:3]), trees[name][1], strict=True)
    ]


def built(spark, rows: list[tuple]):
    # The extra columns have names that the operator uses inside.
    given = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, slot int, tree int").repartition(5)
    hashed = given.withColumn("hash", leaf_hash(["doc_id", "lang", "text"]))
    found = build_manifest(hashed, key="doc_id", group="lang", leaf="hash")
    return found.withColumn("siblings", F.array_join(F.flatten(F.transform("steps", lambda s: F.array(s.left, s.right))), ""))


ODD = [
    *((i * 37 % 501 - 40, "en", f"text {i}") for i in range(501)),
    *((i << 40, "de", "same text") for i in range(9)),
    (1, "fr", None), (1 << 62, "é", ""), (-(1 << 62), "é", "x"), (2, "z", "y"), (5, None, "none"),
    # Missing and repeated keys, with equal and with different rows.
    *((None, "en", f"no key {i % 3}") for i in range(7)), *((8, "en", f"again {i % 4}") for i in range(9)),
]


@pytest.mark.parametrize("levels", [10, 2])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BROADCAST_GROUPS", 10 * (levels > 5))
    found = built(spark, ODD).withColumn("folded", fold("leaf", "steps")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in found) == sorted((str(r[0]), *r[1:]) for r in plain_manifest(ODD))
    assert all(r.folded == r.root for r in found)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17])
def test_small_trees(spark, monkeypatch, size):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    rows = [(i, "en", "t") for i in range(size)]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in built(spark, rows).collect()) == plain_manifest(rows)


def test_no_rows(spark):
    assert built(spark, []).count() == 0
