"""The similarity join, connected components and shards."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from daybook.llm import jaccard_join, shards
from daybook.llm.components import connected_components


def shingle_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def smallest_reachable(nodes, links):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return component


def test_divide_skip_counts_like_a_full_merge():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lists = [np.flatnonzero(rng.random(60) < rng.choice([0.05, 0.5, 0.9])) for _ in range(12)]
        counts = np.bincount(np.concatenate(lists).astype(int), minlength=60)
        for least in (1, 4, 9, 12):
            assert jaccard_join.divide_skip(lists, least) == {
                int(i): int(counts[i]) for i in np.flatnonzero(counts >= least)
            }


def test_frequent_shingles_are_counted_in_full(spark):
    docs = spark.createDataFrame([("again " * 50_000,)] * 2, "text string")
    assert jaccard_join.shingle_counts(docs).max() == 2 * 49_996


def test_near_duplicates_equal_brute_force(spark, words, odd_docs):
    rng = random.Random(9)
    texts = []
    passage = words(40)
    for _ in range(12):
        base = words(rng.choice([3, 8, 60, 150])).split()
        texts.append(" ".join(base))
        for _ in range(6):  # copies with a few words replaced, some just beyond the limit
            copy = list(base)
            for _ in range(rng.randint(0, max(len(base) // 25, 1))):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy).upper())
        texts.append(f"{passage} {words(40)}")
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = jaccard_join.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    sets = {r["doc_id"]: shingle_sets(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert links and {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found if r["doc_id"] is not None)


def test_near_duplicates_of_nothing(no_docs):
    assert jaccard_join.near_duplicates(no_docs).collect() == []


def test_components_of_paths_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + rng.randint(1, 30)) for _ in range(30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(nodes, links)
    assert len(found) == len(nodes)


def test_shards_are_balanced_and_gapless(spark, words, odd_docs, no_docs):
    rows = [(i, "copied text " * 9 if i % 3 else words(i % 40)) for i in range(600)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = shards.assign_shards(docs, 8).collect()
    assert len(found) == docs.count()
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    longest = max(r["size"] for r in found)
    assert all(abs(s - sum(sizes) / 8) <= longest for s in sizes)
    for shard in range(8):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.assign_shards(no_docs).collect() == []
