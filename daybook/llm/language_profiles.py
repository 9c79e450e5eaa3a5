"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams (one to three letters, words
marked off by spaces) in order of frequency.  A text's own most frequent
n-grams are compared with every profile: each n-gram adds the difference of
its two ranks, or the profile's length if the profile lacks it, and the
language with the smallest total wins.

Profiles are learnt from a bounded sample of labelled texts; any text is
compared whole.  Texts that are null or have no letter are ``und`` with score
0, as is everything when no labelled text exists.  Ties go to the language
that comes first in the alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from daybook.llm.folds import sample_texts

UNKNOWN = "und"
PROFILE_LENGTH = 400
_CODE_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """``grams``: all n-grams of the profiles, sorted.

    The ``k``-th is in the profiles of ``holders[starts[k]:starts[k + 1]]``, numbers
    of ``languages``, and has the ``ranks`` at the same places there.
    """

    languages: list[str]
    grams: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters of a text, as numbers, and their counts."""
    codes = letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    codes = codes[(codes != 32) | np.append(True, codes[:-1] != 32)]  # one space between words
    bits = np.uint64(_CODE_BITS)
    pairs = codes[:-1] << bits | codes[1:]
    triples = pairs[:-1] << bits | codes[2:]
    # A space alone and three characters around a single space say nothing of a word.
    return np.unique(
        np.concatenate([codes[codes != 32], pairs, triples[codes[1:-1] != 32]]), return_counts=True
    )


def most_frequent(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The ``length`` most frequent n-grams, by falling count, equal counts by number."""
    return grams[np.lexsort((grams, -counts))[:length]]


def profile(texts: list[str]) -> np.ndarray:
    """The most frequent n-grams of a language's texts."""
    found = [gram_counts(t) for t in texts]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return most_frequent(grams, np.bincount(place, np.concatenate([c for _, c in found])))


def combine(profiles: dict[str, np.ndarray]) -> LanguageProfiles:
    """All languages' profiles in one index by n-gram."""
    names = sorted(profiles)
    sizes = [len(profiles[n]) for n in names]
    every = np.concatenate([np.zeros(0, np.uint64), *(profiles[n] for n in names)])
    order = np.argsort(every, kind="stable")
    grams, starts = np.unique(every[order], return_index=True)
    ranks = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
    return LanguageProfiles(
        names, grams, np.append(starts, len(every)), np.repeat(np.arange(len(names)), sizes)[order], ranks[order]
    )


def fit(docs: DataFrame, rows: int = 400, max_chars: int = 20_000) -> LanguageProfiles:
    """Profiles from up to ``rows`` texts of every ``lang``, of longer ones from ``max_chars`` characters.

    ``docs`` has ``text`` and ``lang``.  Only the finished profiles are collected.
    """
    sample = sample_texts(docs, "lang", rows, max_chars)

    def learn(group: pa.Table) -> pa.Table:
        grams = profile(group["text"].to_pylist()).astype(np.int64)
        return pa.table({"lang": group["lang"][:1], "grams": pa.array([grams], pa.list_(pa.int64()))})

    learnt = sample.groupBy("lang").applyInArrow(learn, "lang string, grams array<long>").toArrow()
    profiles = zip(learnt["lang"].to_pylist(), learnt["grams"].to_pylist())
    return combine({lang: np.array(grams, np.uint64) for lang, grams in profiles})


def identify(text: str | None, profiles: LanguageProfiles) -> tuple[str, float]:
    """A text's language, and how far it is ahead of the second (0 to 1)."""
    if not text or not profiles.languages:
        return UNKNOWN, 0.0
    grams, counts = gram_counts(text)
    if (grams == 32 << _CODE_BITS | 32).all() or not len(grams):
        return UNKNOWN, 0.0
    own = most_frequent(grams, counts)
    place = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = np.flatnonzero(profiles.grams[place] == own)
    starts = profiles.starts[place[known]]
    sizes = profiles.starts[place[known] + 1] - starts
    entries = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    near = PROFILE_LENGTH - np.abs(profiles.ranks[entries] - np.repeat(known, sizes))
    away = PROFILE_LENGTH * len(own) - np.bincount(profiles.holders[entries], near, len(profiles.languages))
    best = int(away.argmin())
    if len(away) == 1:
        return profiles.languages[0], 1 - float(away[0]) / (PROFILE_LENGTH * len(own))
    second = float(np.partition(away, 1)[1])
    return profiles.languages[best], (second - float(away[best])) / second if second else 0.0


def predict(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Language and score of a text column, as a struct ``lang_pred, score``."""

    @arrow_udf("struct<lang_pred: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        found = [identify(t, profiles) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            names=["lang_pred", "score"],
        )

    return language(text)
