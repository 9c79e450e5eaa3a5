"""Toxicity, languages and quality rules."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from daybook.llm import language_profiles, quality_rules, toxicity
from daybook.llm.folds import sample_texts


def test_toxicity_learns_stems_and_their_misspellings(words):
    rng = random.Random(4)
    # "Grumble" words stand for insults in this made-up corpus.
    texts = [words(20) for _ in range(1600)]
    toxic = np.array([i % 2 for i in range(1600)])
    endings = ["", "r", "rs", "d", "ing"]
    texts = [f"{t} grumble{rng.choice(endings)} {words(5)}" if y else t for t, y in zip(texts, toxic)]
    model = toxicity.train(texts[:1200], toxic[:1200], 0.5)
    odds = toxicity.word_odds(model.weights)
    assert odds["grumbleness"] > 0 and odds["grumbel"] > np.median([odds[w] for w in words(50).split()])

    def predicted(text):
        found = {*text.lower().split()}
        return model.bias + sum(map(odds.__getitem__, found)) / len(found) > 0

    right = [predicted(t) == y for t, y in zip(texts[1200:], toxic[1200:])]
    assert np.mean(right) > 0.9


def test_toxicity_reads_texts_without_spaces_to_their_end(words):
    # "Grumble" stands for an insult, far behind the start of made-up texts that are one word each.
    clean = [words(60).replace(" ", "") for _ in range(400)]
    insulting = [f"{t}grumblegrumble{words(5).replace(' ', '')}" for t in clean[::-1]]
    answers = np.array([0] * 300 + [1] * 300)
    model = toxicity.train(clean[:300] + insulting[:300], answers, 0.5)
    odds = toxicity.word_odds(model.weights)
    scores = [[sum(odds[w] for w in toxicity.distinct_words(t)) for t in texts[300:]] for texts in (clean, insulting)]
    assert np.mean(scores[1]) > np.mean(scores[0]) + 1
    pieces = toxicity.distinct_words("".join(map(chr, range(0x4E00, 0x4E00 + 101))))
    assert all(any(chr(c) + chr(c + 4) == p[i] + p[i + 4] for p in pieces for i in range(len(p) - 4))
               for c in range(0x4E00, 0x4E00 + 97))


def test_toxicity_learns_from_few_toxic_texts_among_many_clean_ones(words):
    # "Grumble" stands for an insult in this made-up corpus.
    texts = [f"{words(20)} grumble" if i < 39 else words(20) for i in range(2040)]
    model = toxicity.train(texts, np.arange(2040) < 40, 40 / 2040)
    odds = toxicity.word_odds(model.weights)
    assert odds["grumble"] > max(odds[w] for w in words(500).split())


def test_toxicity_of_odd_texts_and_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(no_docs, labels)
    scores = odd_docs.select(toxicity.score("text", model).alias("s")).collect()
    assert [r["s"] for r in scores] == [0.5] * odd_docs.count()


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    common = {"en": "the of and to in is that was for it", "de": "der die und das nicht ist ein zu mit auf"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=20)), lang) for i in range(60) for lang in common]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles.fit(docs.where("doc_id < 30"), rows=20)
    found = docs.where("doc_id >= 30").select("lang", language_profiles.predict("text", profiles).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang_pred"] and 0 <= r["f"]["score"] <= 1 for r in found)
    odd = odd_docs.select("text", language_profiles.predict("text", profiles).alias("f")).collect()
    assert all((r["f"]["lang_pred"] == "und") == (not (r["text"] or "").strip()) for r in odd)
    nothing = language_profiles.fit(no_docs)
    assert language_profiles.identify("some text", nothing) == ("und", 0.0)


def test_every_language_gets_a_profile(spark):
    # Made-up languages, each with ten letters of its own.
    letters = {f"l{k:03}": [chr(0x4E00 + 10 * k + i) for i in range(10)] for k in range(230)}
    rows = [(k, " ".join(found), lang) for k, (lang, found) in enumerate(letters.items())]
    profiles = language_profiles.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert profiles.languages == sorted(letters)
    assert all(language_profiles.identify(text, profiles)[0] == lang for _, text, lang in rows)


def plain_counts(text):
    words = (text or "").encode().split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines, earlier = (text or "").split("\n"), set()
    duplicates = 0
    for line in lines:
        if line.encode().split():
            duplicates += line in earlier
            earlier.add(line)
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(covered)


def test_text_counts_equal_plain_ones(odd_docs):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", "é", " ", "\n", "#", "a b c ", " "], k=30)) for _ in range(500)]
    for text in [*texts, None, "", "\n \n", "a b c a b c\na b c a b c"]:
        assert quality_rules.count_text(text) == plain_counts(text), text
    found = odd_docs.select("text", quality_rules.text_counts("text").alias("c")).collect()
    assert all(tuple(r["c"]) == plain_counts(r["text"]) for r in found)


def test_rules_find_the_planted_thresholds():
    rng = np.random.default_rng(1)
    values = {name: rng.random(2000) for name in quality_rules.FEATURES}
    bad = (values["symbol_share"] > 0.8) | ((values["repeat_share"] > 0.6) & (values["n_words"] <= 0.3))
    rules = quality_rules.learn_rules(values, bad)
    caught = np.zeros(2000, bool)
    for rule in rules:
        caught |= np.all([c.holds(values) for c in rule], axis=0)
    assert np.mean(caught == bad) > 0.97
    assert quality_rules.learn_rules(values, np.zeros(2000, bool)) == []


def test_languages_with_long_texts_only_and_many_copies(spark):
    texts = [("de", "der Hund und die Katze schlafen " * 900), ("en", "the dog and the cat are asleep " * 900)]
    texts += [("en", "the birds are singing in the trees")] * 500 + [(None, "x"), ("fr", None), ("fr", "")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, lang string, text string")
    sample = sample_texts(docs, "lang", 10, 1000).collect()
    assert Counter(r["lang"] for r in sample) == {"de": 1, "en": 2}
    assert max(len(r["text"]) for r in sample) == 1000
    profiles = language_profiles.fit(docs, max_chars=1000)
    assert language_profiles.identify("die Katze und der Hund", profiles)[0] == "de"
