"""Fingerprints and groups against a plain calculation over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from reelrank.llm import simhash
from reelrank.llm.components import connected_components

SCHEMA = "doc_id long, text string, value string, fingerprint int"


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int, int]], radius: int) -> dict[int, int]:
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, x in rows:
            for j, y in rows:
                if (x ^ y).bit_count() <= radius and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def made_up_docs() -> list[tuple]:
    """Made-up texts: near copies, exact copies, odd white space, and rows without text or words."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(60):
        text = draw.choices(words, k=draw.choice([1, 2, 3, 40, 400]))
        rows.append(" ".join(text))
        if i % 3 == 0 and len(text) > 300:
            for _ in range(4):
                near = list(text)
                near[draw.randrange(len(near))] = "CHANGED"
                rows.append("\t".join(near))
    rows += [None, "", " \n\t ", "Ünï\x85code \xa0 İ x", rows[0], rows[0].upper()]
    return [(i, t, "other", 1) for i, t in enumerate(rows)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_docs()
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    groups = plain_groups(prints, 3)
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints
    }
    assert len(set(groups.values())) < len(rows) - 10


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(f"word{i % 97}" for i in range(5000))
    monkeypatch.setattr(simhash, "TEXT_BLOCK_BYTES", 1000)
    assert simhash.fingerprint_of(text.encode(), 3) % 2**64 == plain_fingerprint(text)


def test_close_pairs_connect_what_lies_within_the_radius():
    draw = np.random.default_rng(3)
    for radius in (1, 3, 4):
        centres = draw.integers(0, 2**63, 12)
        sizes = np.array([70, 40, 9, 1, 1])
        values = draw.choice(centres, sizes.sum())
        for _ in range(3):
            values = values ^ (np.int64(1) << draw.integers(0, 63, len(values)))
        root = np.arange(len(values))
        for a, b in simhash.close_pairs(values, sizes, radius):
            assert (int(values[a]) ^ int(values[b])).bit_count() <= radius
            root[root == root[b]] = root[a]
        start = 0
        for size in sizes:
            part = range(start, start + size)
            expected = plain_groups([(i, int(values[i])) for i in part], radius)
            assert all((root[i] == root[j]) == (expected[i] == expected[j]) for i in part for j in part)
            start += size


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "value long"), 2)
    components = {r.component for r in connected_components(links).collect()}
    assert components == {min(values)}


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x", 1), (2, "a b c d", "x", 1), (1, "a b c d", "x", 1), (3, None, "x", 1), (None, "a b c d", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 3]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0
