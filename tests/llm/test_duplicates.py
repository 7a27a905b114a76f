"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from eventide.llm import exact_dedup, simhash
from eventide.llm.components import component_roots


def test_exact_duplicates(documents, odd_documents, no_documents):
    copies = documents([(i, t) for i, t in enumerate(["a b", "ab", "a  b", "abc", "ab\n", "a b ", "", None, " "], 20)])
    docs = odd_documents.unionByName(copies)
    groups = {}
    for row in docs.collect():
        text = re.sub(r"[\x20\x09-\x0D]", "", row.text or "")
        groups.setdefault(text, []).append((-len(row.text or ""), row.doc_id))
    expected = sorted((doc_id, min(rows)[1], len(rows), doc_id == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
                      for text, rows in groups.items() for _, doc_id in rows)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    kept = exact_dedup.keep_owners(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(rows)[1] for rows in groups.values()})
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("keep", [exact_dedup.keep_owners, simhash.keep_one_per_group])
def test_repeated_and_unnamed_rows_stay_once(documents, keep):
    rows = [(1, "one text of its own")] * 3 + [(2, "one text of its own"), (3, "quite another text here"), (None, None), (None, None),
                                               (None, "a text without an id"), (None, "a text without an id")]
    kept = keep(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, ""), (0, "a text without an id"), (1, "one text of its own"), (3, "quite another text here")]


@pytest.mark.parametrize("held", [1, 1 << 20])
def test_owners_survive_spilling(documents, monkeypatch, held):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", held)
    docs = documents([(i, f"text {i % 7}") for i in range(60)])
    assert sorted((r.keep_id, r.group_size) for r in exact_dedup.text_owners(docs).collect()) == \
        [(i, 9 if i < 4 else 8) for i in range(7)]


def test_trie_keeps_prefixes_apart():
    rng, trie, expected = random.Random(3), exact_dedup.PatriciaTrie(), {}
    for i in range(3000):
        text = bytes(rng.choices(b"ab", k=rng.randrange(12)))
        owner = (-rng.randrange(3), i)
        trie.add(text, owner)
        expected.setdefault(text, []).append(owner)
    assert {text: (owner, copies) for text, owner, copies in trie.drain()} == \
        {text: (min(owners), len(owners)) for text, owners in expected.items()}


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(documents, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 5)  # several trees per shard
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(900)]
    near = []
    for i in range(40):  # near copies of one text, a word or two changed
        words = base.copy()
        words[rng.randrange(900)] = "changed"
        near.append((1000 - i, " ".join(words)))
    docs = odd_documents.unionByName(documents(near + [(2000 + i, f"other text {i} of its own") for i in range(20)]))
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint & 0xFFFFFFFFFFFFFFFF, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert len({c for i, (_, c) in got.items() if 960 < i <= 1000}) < 40
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(no_documents).count() == 0


def test_component_roots_on_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 200), (200, 250)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(links, "low long, high long"), "test_roots").collect()))
    assert roots == {i: 1 for i in range(2, 61)} | {100 + i: 100 for i in range(1, 50)} | {250: 200, 300: 200}
