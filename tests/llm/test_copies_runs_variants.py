"""Exact copies, repeated runs and spelling variants against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm import exact_copies, repeated_runs, spelling_variants
from daybook.llm.texts import ascii_lower


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep_largest", [True, False])
@pytest.mark.parametrize("least_bytes", [1 << 20, 100])  # the second deals copies to several parts
def test_copy_groups_equal_brute_force(spark, words, odd_docs, keep_largest, least_bytes):
    copied, rng = [words(30), "ÄPFEL und Birnen", "", words(2000)], random.Random(4)
    texts = [t.upper() if rng.random() < 0.3 and t.isascii() else t for t in rng.choices(copied, k=300)]
    rows = [(100 + i, t) for i, t in enumerate([*texts, "äpfel und birnen", "Äpfel und birnen"])]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    groups: dict = {}
    for row in docs.collect():
        groups.setdefault(lowered(row["text"]), []).append(row["doc_id"])
    expected, choose = Counter(), max if keep_largest else min
    for text, ids in groups.items():
        keep = choose((i for i in ids if i is not None), default=None)
        left = True
        for doc_id in ids:
            kept = left and doc_id == keep
            left = left and not kept
            digest = hashlib.sha256(text.encode()).hexdigest()
            expected[doc_id, keep, len(ids), kept, digest] += 1
    assert Counter(map(tuple, exact_copies.copy_groups(docs, keep_largest, least_bytes).collect())) == expected


def test_no_documents(spark, no_docs):
    assert exact_copies.copy_groups(no_docs).isEmpty()
    assert spelling_variants.group_variants(spelling_variants.word_counts(no_docs)).isEmpty()


def test_only_ascii_letters_are_lowered(spark):
    text = "ABCxyz ÄÖ İI ẞ"
    assert spark.range(1).select(ascii_lower(F.lit(text))).first()[0] == lowered(text)


def runs_by_definition(words):
    """All maximal repetitions, by comparing every word with that one period earlier."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        begin = None
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                begin = i if begin is None else begin
            elif begin is not None:
                stretch = words[begin - period : i]
                smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
                if len(stretch) >= max(6, 4 * period) and not smaller:
                    found.append((begin - period, len(stretch), period))
                begin = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(8)
    for _ in range(1500):
        text = []
        while len(text) < rng.choice([0, 7, 40, 120]):
            part = rng.choices("ab" if rng.random() < 0.5 else "abcdef", k=rng.randint(1, 14))
            text += (part * 6)[: rng.randint(1, 6 * len(part))]
        assert repeated_runs.find_runs(text) == runs_by_definition(text)


def test_collapsed_texts(spark, odd_docs):
    rows = [(50, "so it was a b a b a b a b a and\tno no no no no no more"), (51, "la " * 50_000)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = docs.select("doc_id", "text", repeated_runs.collapse_runs("text").alias("f")).collect()
    by_id = {r["doc_id"]: r["f"] for r in found}
    assert len(found) == docs.count()
    assert [tuple(r) for r in by_id[50]["runs"]] == [(3, 9, 2), (13, 6, 1)]
    assert by_id[50]["collapsed"] == "so it was a b and no more"
    assert [tuple(r) for r in by_id[51]["runs"]] == [(0, 50_000, 1)] and by_id[51]["collapsed"] == "la"
    for row in found:
        if row["doc_id"] not in (50, 51):
            assert row["f"]["runs"] == [] and row["f"]["collapsed"] == " ".join((row["text"] or "").split())


def near_by_definition(words):
    """Near words, by writing every word with a placeholder for one letter."""
    found = {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            shorter = w[:i] + w[i + 1 :]
            if shorter in found:
                found[w].add(shorter)
                found[shorter].add(w)
    masked: dict = {}
    for w in words:
        for i in range(len(w)):
            masked.setdefault((w[:i], w[i + 1 :]), []).append(w)
    for alike in masked.values():
        for w in alike:
            found[w].update(a for a in alike if a != w)
    return found


def test_variants_equal_brute_force(spark):
    rng = random.Random(6)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 12)))
        for _ in range(rng.randint(1, 8)):
            counts[word] = rng.choice([3, 4, 6, 8, 20, 50, 1000])
            at, letter = rng.randrange(len(word) + 1), rng.choice("abcé")
            edited = rng.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word[:at] + word[at + 1 :]])
            word = edited if len(edited) >= 5 else word
    near = near_by_definition(counts)
    best = {w: min(ns, key=lambda v: (-counts[v], v)) for w, ns in near.items() if ns}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    expected = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        expected[word] = (n, len(near[word]), form.get(word), counts.get(form.get(word)), root)
    found = spelling_variants.group_variants(spark.createDataFrame([*counts.items()], "word string, n long"))
    assert {r["word"]: tuple(r)[1:] for r in found.select("word", "n", "n_near", "form", "form_n", "root").collect()} == expected
    assert found.count() == len(expected)


def test_words_of_texts(spark, odd_docs):
    rows = [(60 + i, "Größe GRößE größe, Four four-letters éclair's") for i in range(3)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {*map(tuple, spelling_variants.word_counts(docs).collect())} == {("größe", 9), ("letters", 3), ("éclair", 3)}
