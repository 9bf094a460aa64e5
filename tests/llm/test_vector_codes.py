"""Vector codes against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from snowfold.llm import part_trie
from snowfold.llm.part_trie import nearest_entries
from snowfold.llm.vector_codes import compress

SCHEMA = "vec_id long, embedding array<double>, label int, k int, code int"


def plain_codes(rows: list[tuple]) -> list[tuple]:
    """(vec_id, code, error, label_error, codebooks_sha256) of usable (vec_id, components, label)."""
    whole = [(k, [math.floor(1024 * x) for x in v], label) for k, v, label in sorted(rows, key=lambda r: r[:2])]
    quarter = len(whole[0][1]) // 4
    parts = [[v[i * quarter : i * quarter + quarter] for _, v, _ in whole] for i in range(4)]
    books = [[list(p) for p in part[:256]] for part in parts]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for part, book in zip(parts, books, strict=True):
            chosen = [nearest(p, book)[1] for p in part]
            for i in set(chosen):
                own = [p for p, c in zip(part, chosen, strict=True) if c == i]
                book[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(part[i], book) for part, book in zip(parts, books, strict=True)] for i in range(len(whole))]
    errors = [sum(d for d, _ in f) for f in found]
    totals = {label: sum(e for e, (_, _, other) in zip(errors, whole, strict=True) if other == label) for _, _, label in whole}
    totals = {label: total if total < 1 << 63 else None for label, total in totals.items()}
    return [(k, "".join(f"{c:02x}" for _, c in f), e, totals[label], digest) for (k, _, label), f, e in zip(whole, found, errors, strict=True)]


@pytest.mark.parametrize(("count", "scale"), [(700, 1.0), (5, 1.0), (300, 1e7)])
def test_codes_equal_the_plain_version(spark, count, scale):
    rng = np.random.default_rng(count)
    centers = rng.normal(size=(9, 12)) * scale
    rows = [(i * 3, np.round(centers[i % 9] + 0.1 * scale * rng.normal(size=12), 2).tolist(), i % 5 or None) for i in range(count)]
    rows += [rows[2], (9999, rows[1][1], 3)]
    unusable = [(1, None, 1), (2, [None] * 12, 1), (4, [float("nan")] * 12, 1), (5, [float("inf"), *[0.0] * 11], 1), (7, [], 1), (8, [1.0] * 8, 1)]
    given = spark.createDataFrame([(*r, 1, 2) for r in [*rows, *unusable]], SCHEMA).repartition(4)
    assert sorted(tuple(r) for r in compress(given).collect()) == sorted(plain_codes(rows))


@pytest.mark.parametrize("leaves", [1, 7, 256])
def test_the_trie_finds_the_nearest_entries(monkeypatch, leaves):
    monkeypatch.setattr(part_trie, "LEAVES", leaves)
    rng = np.random.default_rng(leaves)
    parts, book = np.unique(rng.integers(-2, 3, (2000, 5)), axis=0), rng.integers(-2, 3, (40, 5))
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    entries, found = nearest_entries(parts, book)
    assert (entries == distances.argmin(axis=1)).all() and (found == distances.min(axis=1)).all()


def test_no_vectors(spark):
    assert compress(spark.createDataFrame([], SCHEMA)).count() == 0
