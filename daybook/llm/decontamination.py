"""Find test items in training texts by BM25 and verify what is found.

The test items are indexed by their pairs of adjacent words: for each pair the
items that hold it, in blocks with their highest score.  Every text is cut
into overlapping passages, and every passage is a query for all items that
score above their threshold, a share of what the item scores with itself.
Block-max WAND skips items whose blocks can't reach it, and passages whose
best possible score is too low are not searched at all.  An item found is
kept if enough of its question and of its answer, its last quarter, occur
around the passage.  Large test sets are indexed and searched in blocks of items.

Words are lower-cased and end at white space.  Whole texts are searched; null
and empty ones match nothing, nor do items of fewer than two words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.session import checkpoint_dir

PASSAGE, STEP = 64, 32
BLOCK = 16
# Test items indexed at a time, which bounds the memory an index takes.
BLOCK_ITEMS = 100_000
K1, B = 1.2, 0.75


@dataclass
class Posting:
    """The items that hold one pair, in order, with their scores and each block's highest."""

    items: list[int]
    scores: list[float]
    block_best: list[float]
    best: float


class ItemIndex:
    """Inverted index of test items ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], share: float = 0.5) -> None:
        self.ids = [i for i, _ in items]
        texts = [t.lower().split() for _, t in items]
        self.words = {w: k for k, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        self.items = [self.pairs(t)[1] for t in texts]
        codes = np.concatenate([*self.items, np.zeros(0, np.int64)])
        self.codes = np.unique(codes)
        holds: list[dict[int, int]] = [{} for _ in self.codes]
        for item, pairs in enumerate(self.items):
            for term in np.searchsorted(self.codes, pairs).tolist():
                holds[term][item] = holds[term].get(item, 0) + 1
        mean = max(len(codes) / max(len(items), 1), 1)
        self.postings = []
        self.thresholds = np.zeros(len(items))
        for found in holds:
            rarity = log(1 + (len(items) - len(found) + 0.5) / (len(found) + 0.5))
            scores = [
                rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(self.items[i]) / mean))
                for i, n in found.items()
            ]
            self.thresholds[list(found)] += scores
            blocks = [max(scores[k : k + BLOCK]) for k in range(0, len(scores), BLOCK)]
            self.postings.append(Posting([*found], scores, blocks, max(scores)))
        # A passage is sure to hold as much as a step of an item that is longer.
        sizes = np.array([max(len(p), 1) for p in self.items])
        self.thresholds *= share * np.minimum(1, STEP / sizes) if items else 1
        self.least = min((t for t in self.thresholds if t > 0), default=float("inf"))
        self.best = np.array([p.best for p in self.postings])

    def pairs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the pairs of adjacent words that are both known."""
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        return places, ids[places] * (len(self.words) + 1) + ids[places + 1]

    def search(self, terms: list[int]) -> dict[int, float]:
        """Items whose score for a passage with these terms reaches their threshold."""
        found: dict[int, float] = {}
        end = len(self.ids)
        cursors = [[self.postings[t].items[0], 0, self.postings[t]] for t in terms]
        while cursors:
            cursors.sort(key=lambda c: c[0])
            possible, pivot = 0.0, end
            for item, _, posting in cursors:
                possible += posting.best
                if possible >= self.least:
                    pivot = item
                    break
            if pivot == end:
                break
            before = [c for c in cursors if c[0] <= pivot]
            target = pivot
            if cursors[0][0] == pivot:
                if sum(p.block_best[at // BLOCK] for _, at, p in before) >= self.least:
                    score = sum(p.scores[at] for _, at, p in before)
                    if score >= self.thresholds[pivot]:
                        found[pivot] = score
                target = pivot + 1
            for cursor in before:
                posting = cursor[2]
                cursor[1] = at = bisect_left(posting.items, target, cursor[1])
                cursor[0] = posting.items[at] if at < len(posting.items) else end
            cursors = [c for c in cursors if c[0] < end]
        return found

    def matches(self, text: str | None, overlap: float) -> list[tuple[int, float, float, float]]:
        """Verified items of a text: id, score, overlap of question and of answer."""
        words = (text or "").lower().split()
        places, codes = self.pairs(words) if words else (np.zeros(0, int),) * 2
        if not len(places) or not len(self.codes):
            return []
        terms = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(terms, len(self.codes) - 1)] == codes
        places, terms, codes = places[known], terms[known], codes[known]
        steps = np.bincount(places // STEP, self.best[terms], len(words) // STEP + 2)
        verified: dict[int, tuple[float, float, float]] = {}
        for k in np.flatnonzero(steps[:-1] + steps[1:] >= self.least).tolist():
            first, last = np.searchsorted(places, [k * STEP, k * STEP + PASSAGE])
            for item, score in self.search(np.unique(terms[first:last]).tolist()).items():
                if item in verified and verified[item][0] >= score:
                    continue
                pairs = self.items[item]
                near = np.searchsorted(places, [k * STEP - len(pairs), k * STEP + PASSAGE + len(pairs)])
                held = np.isin(pairs, codes[near[0] : near[1]])
                answer = max(len(pairs) // 4, 1)
                question = held[:-answer].mean() if len(pairs) > answer else held.mean()
                if question >= overlap and held[-answer:].mean() >= overlap:
                    verified[item] = score, float(question), float(held[-answer:].mean())
        return [(self.ids[item], *values) for item, values in sorted(verified.items())]


def build_index(items: DataFrame) -> ItemIndex:
    """Index of one block of test items."""
    return ItemIndex(sorted((r["item_id"], r["text"]) for r in items.collect()))


def item_blocks(items: DataFrame, size: int = BLOCK_ITEMS) -> list[DataFrame]:
    """The distinct items of a test set with ``item_id`` and ``text``, in blocks of about ``size``."""
    rows = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = ceil(rows.count() / size)
    if blocks <= 1:
        return [rows]
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [rows.where(number == k) for k in range(blocks)]


def leaked_items(text: Column | str, index: ItemIndex, overlap: float = 0.6) -> Column:
    """Test items found in a text column, as an array of structs."""

    @arrow_udf(
        "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
    )
    def leaks(texts: pa.Array) -> pa.Array:
        names = ["item_id", "score", "question_overlap", "answer_overlap"]
        found = [[dict(zip(names, m)) for m in index.matches(t, overlap)] for t in texts.to_pylist()]
        fields = [(names[0], pa.int64()), *((n, pa.float64()) for n in names[1:])]
        return pa.array(found, pa.list_(pa.struct(fields)))

    return leaks(text)


def find_leaks(docs: DataFrame, items: DataFrame, size: int = BLOCK_ITEMS) -> DataFrame:
    """``doc_id`` of every text that holds a test item, with the item and its scores."""

    def search(block: DataFrame) -> DataFrame:
        leaks = leaked_items("text", build_index(block))
        return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")

    return _search_blocks(search, item_blocks(items, size))


def without_leaks(docs: DataFrame, items: DataFrame, size: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item."""
    blocks = item_blocks(items, size)
    if len(blocks) == 1:
        return docs.where(F.size(leaked_items("text", build_index(blocks[0]))) == 0)
    # Two hashes stand for a text, so that rows without a usable id are served too.
    hashes = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]

    def search(block: DataFrame) -> DataFrame:
        leaks = F.size(leaked_items("text", build_index(block))) > 0
        return docs.where(leaks).select(hashes[0].alias("_hash"), hashes[1].alias("_hash2"))

    found = _search_blocks(search, blocks).distinct()
    return docs.join(found, (hashes[0] == found["_hash"]) & (hashes[1] == found["_hash2"]), "left_anti")


def _search_blocks(search: Callable[[DataFrame], DataFrame], blocks: list[DataFrame]) -> DataFrame:
    """What ``search`` finds for all blocks; of several, each is done before the next is indexed."""
    if len(blocks) == 1:
        return search(blocks[0])
    checkpoint_dir(blocks[0].sparkSession)
    return reduce(DataFrame.unionByName, [search(block).checkpoint() for block in blocks])
