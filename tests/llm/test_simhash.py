"""Fingerprints and near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from basketry.llm import simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """doc_id -> smallest doc_id reachable over at most two differing bits."""
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if b < a and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs(make_documents, clashing):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "Ä ä\xa0b")]
    for i in range(40):
        base = [rng.choice(words) for _ in range(150)]
        for copy in range(rng.randint(1, 5)):
            edited = list(base)
            for _ in range(copy):
                edited[rng.randrange(150)] = rng.choice(words)
            rows.append((i * 10 + copy, " ".join(edited)))
    found = {r.doc_id: r for r in simhash.simhash_groups(clashing(make_documents(rows))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_crowded_quarters_lose_no_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(3)
    prints = {0}
    for start in rng.integers(0, 2**63, 12).tolist():
        for _ in range(25):
            value = start
            for bit in rng.integers(0, 64, rng.integers(0, 5)).tolist():
                value ^= 1 << bit
            prints.add(value)
    prints = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame(
        [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "first_id long, bits long")
    links = simhash.near_links(table).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links)
    groups = {r.node: r.component for r in simhash.connected_components(simhash.near_links(table)).collect()}
    assert {i: groups.get(i, i) for i in prints} == plain_groups(prints)


def test_one_document_of_each_group_stays(make_documents, clashing):
    text = "some words that are repeated in full by another document of this table"
    documents = clashing(make_documents(
        [(5, text), (3, text), (3, text), (9, "something else entirely"), (None, text), (12, None)]))
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r[0]) for r in kept.collect()) == ["12", "3", "9", "None"]
    assert simhash.one_per_group(make_documents([])).count() == 0
