"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from snowfold.llm import fingerprints
from snowfold.llm.fingerprints import fingerprint, fingerprint_groups, meeting_keys
from snowfold.llm.golay import near_codewords


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_word_is_near_its_codewords():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    place, index = near_codewords(words)
    assert set(np.bincount(place)) == {1, 6}
    changed = words ^ (1 << np.arange(3000) % 23) ^ (1 << np.arange(3000) % 19)
    other_place, other = near_codewords(changed)
    keys, other_keys = set(zip(place, index, strict=True)), set(zip(other_place, other, strict=True))
    assert {p for p, _ in keys & other_keys} == set(range(3000))


@pytest.mark.parametrize("equal_blocks", [1, 2])
def test_close_fingerprints_always_meet(equal_blocks):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 64, 20_000, np.uint64)
    flips = np.zeros_like(prints)
    for _ in range(4):
        flips |= np.uint64(1) << rng.integers(0, 64, len(prints), np.uint64)
    met = set(zip(*(a.tolist() for a in meeting_keys(prints, equal_blocks)), strict=True))
    met &= set(zip(*(a.tolist() for a in meeting_keys(prints ^ flips, equal_blocks)), strict=True))
    assert {place for place, _ in met} == set(range(len(prints)))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b\tc", "a b c d", "É é A b c d E f", "x y " * 3000])
def test_fingerprint_of_odd_texts(text, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_HASHES", 1000)
    assert fingerprint(text) == plain_fingerprint(text)


def near_copies() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    rows: list[tuple[int | None, str | None]] = []
    for topic in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(300)]
        for copy in range(6):
            rows.append((len(rows) + 10, " ".join(w if rng.random() > 0.0012 * copy else "changed" for w in words)))
    return [*rows, rows[3], (3, None), (4, ""), (None, rows[8][1]), (None, "all alone here")]


@pytest.mark.parametrize(("cell_members", "small_group"), [(20_000, 16), (1, 2)])
def test_groups_equal_brute_force(spark, monkeypatch, cell_members, small_group):
    monkeypatch.setattr(fingerprints, "CELL_MEMBERS", cell_members)
    monkeypatch.setattr(fingerprints, "SMALL_GROUP", small_group)
    rows = near_copies()
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group, strict=True) if h == g and k is not None), default=None) for g in group}
    expected = sorted((str(k), f"{p:016x}", str(least[g])) for (k, _), p, g in zip(rows, prints, group, strict=True))
    # The extra columns have names that the operator uses inside.
    given = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, fingerprint int, cell int").repartition(3)
    found = fingerprint_groups(given)
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found.collect()) == expected
    assert len({e[2] for e in expected}) < 30


def test_no_documents(spark):
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
