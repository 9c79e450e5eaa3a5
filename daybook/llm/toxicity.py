"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams and itself; each falls in one of a
fixed number of buckets, and every bucket has an embedding.  A text is the
average of its distinct words, a word the average of its buckets, and a softmax over
that average gives the probability that the text is toxic.  Embeddings and
softmax are trained together in numpy on a bounded sample.  A misspelt word
that was never seen shares most n-grams, and so most of its vector, with the
word it comes from.  Words end at white space; longer ones than usual, such as
whole sentences in scripts without spaces, count as several.

Whole texts are scored.  Null, empty and blank texts get the share of toxic
texts in the training labels; so does everything when no label of one of the
two classes exists.
"""

from __future__ import annotations

import ctypes
import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.folds import sample_per_class
from daybook.llm.remembered import Remembered, memory_of

BUCKETS = 1 << 20
# Small samples are gone through more often, to make so many steps.
LEAST_STEPS = 300
# Buckets found in fewer texts are not learnt.
FEWEST_TEXTS = 5
# Shorter texts count as having so many words, the rest of them neutral.
LEAST_WORDS = 16
# Longer words are cut into overlapping pieces, so that every n-gram is in one of them.
LONGEST_WORD, OVERLAP = 24, 4
# Words remembered per worker; twice as many, some 150 MB, before old ones go.
CACHE_ENTRIES = 500_000


def distinct_words(text: str | None) -> set[str]:
    """The lower-cased words of a text, long ones in pieces."""
    words = {*(text or "").lower().split()}
    if words and max(map(len, words)) > LONGEST_WORD:
        for word in [w for w in words if len(w) > LONGEST_WORD]:
            words.remove(word)
            starts = range(0, len(word) - OVERLAP, LONGEST_WORD - OVERLAP)
            words.update(word[k : k + LONGEST_WORD] for k in starts)
    return words


def subwords(word: str) -> list[int]:
    """Buckets of a word's character n-grams (3 to 5, with its ends marked) and of itself."""
    marked = f"<{word}>"
    grams = [marked]
    for n in (3, 4, 5):
        grams += [marked[i : i + n] for i in range(len(marked) - n + 1)]
    return [crc32(g.encode()) % BUCKETS for g in grams]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each bucket adds to the log odds; ``bias``: the log odds without words."""

    weights: np.ndarray
    bias: float
    prior: float


def word_odds(weights: np.ndarray) -> Remembered:
    """Log odds of words."""
    return Remembered(lambda word: float(weights[subwords(word)].mean()), CACHE_ENTRIES)


def _telling(found: np.ndarray, in_toxic: np.ndarray, toxic: np.ndarray, common: float, evidence: float) -> np.ndarray:
    """Buckets to learn, from the numbers of all and of toxic texts that hold each."""
    share = toxic.mean()
    away = np.abs(in_toxic - found * share) / np.sqrt(np.maximum(found, 1) * share * (1 - share))
    return np.flatnonzero((found >= FEWEST_TEXTS) & ((found >= common * len(toxic)) | (away >= evidence)))


def _bags(
    texts: list[str], toxic: np.ndarray, common: float, evidence: float
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The buckets to learn; of each text, which of these and their shares."""
    known: dict[str, np.ndarray] = {}
    bags = []
    found, in_toxic = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for text, answer in zip(texts, toxic):
        words = distinct_words(text)
        for word in words:
            if word not in known:
                known[word] = np.array(subwords(word), np.int32)
        parts = [known[w] for w in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        buckets, place = np.unique(np.concatenate(parts), return_inverse=True)
        shares = np.bincount(place, np.repeat(1 / sizes, sizes)) / max(len(words), LEAST_WORDS)
        bags.append((buckets, shares.astype(np.float32)))
        found[buckets] += 1
        in_toxic[buckets] += answer
    used = _telling(found, in_toxic, toxic, common, evidence)
    rank = np.full(BUCKETS, -1, np.int32)
    rank[used] = np.arange(len(used))
    for k, (buckets, shares) in enumerate(bags):
        learnt = rank[buckets] >= 0
        bags[k] = rank[buckets[learnt]], shares[learnt]
    return used, bags


def train(
    texts: list[str], toxic: np.ndarray, share: float, common: float = 0.02, evidence: float = 3.0,
    dims: int = 8, epochs: int = 8, batch: int = 64, rate: float = 0.05, decay: float = 0.01, seed: int = 7,
) -> ToxicityModel:
    """Fit embeddings and softmax by Adam on ``texts``; ``share`` of all texts are toxic.

    Learnt are the buckets found in the share ``common`` of the texts, and rarer ones
    that toxic texts hold more or less often than chance explains, by ``evidence``
    standard deviations.  The others tell nothing of the classes and stay at zero.
    """
    pairs = [(t, int(y)) for t, y in zip(texts, toxic) if t.split()]
    answers = np.array([y for _, y in pairs])
    none = ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, share)
    if len({*answers.tolist()}) < 2:
        return none
    used, bags = _bags([t for t, _ in pairs], answers, common, evidence)
    filled = [k for k, (buckets, _) in enumerate(bags) if len(buckets)]
    bags, answers = [bags[k] for k in filled], answers[filled]
    if len({*answers.tolist()}) < 2:
        return none
    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, 0.1, (len(used), dims)).astype(np.float32),
        rng.normal(0, 1, (dims, 2)).astype(np.float32),
        np.zeros(2, np.float32),
    ]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(max(epochs, LEAST_STEPS * batch // len(bags))):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            sizes = [len(bags[r][0]) for r in rows]
            starts = np.cumsum([0, *sizes])[:-1]
            buckets = np.concatenate([bags[r][0] for r in rows])
            shares = np.concatenate([bags[r][1] for r in rows])
            embeddings, softmax, bias = params
            means = np.add.reduceat(embeddings[buckets] * shares[:, None], starts)
            logits = means @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), answers[rows]] -= 1
            error /= len(rows)
            back = np.repeat(error @ softmax.T, sizes, axis=0) * shares[:, None]
            grads = [
                np.stack([np.bincount(buckets, d, len(used)) for d in back.T], axis=1),
                means.T @ error,
                error.sum(axis=0),
            ]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            params[0] *= 1 - rate * decay
    embeddings, softmax, bias = params
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = embeddings @ (softmax[:, 1] - softmax[:, 0])
    # The sample holds the classes in other shares than the corpus does.
    shift = math.log(share / (1 - share)) - math.log(answers.mean() / (1 - answers.mean()))
    return ToxicityModel(weights, float(bias[1] - bias[0]) + shift, share)


def return_free_memory() -> None:
    """Give memory that training has freed back to the system, if the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def fit(
    docs: DataFrame, labels: DataFrame, rows: int = 2000, max_chars: int = 20_000
) -> ToxicityModel:
    """Train on up to ``rows`` labelled texts of each class, of up to ``max_chars`` characters.

    ``docs``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``toxic`` (0 or 1).
    """
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().where("toxic in (0, 1)").collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    sample = sample_per_class(docs, labels, "toxic", [0, 1], rows, max_chars).toArrow()
    model = train(sample["text"].to_pylist(), sample["toxic"].to_numpy(), share)
    del sample
    return_free_memory()
    return model


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic."""

    @arrow_udf("double")
    def toxicity(batches: pa.Array) -> pa.Array:
        odds = _word_odds(model)
        learnt = model.weights.any()
        scores = []
        for text in batches.to_pylist():
            words = distinct_words(text) if learnt else ()
            if words:
                value = model.bias + sum(map(odds.__getitem__, words)) / max(len(words), LEAST_WORDS)
                scores.append(1 / (1 + math.exp(-max(-50.0, min(50.0, value)))))
            else:
                scores.append(model.prior)
        return pa.array(scores, pa.float64())

    return toxicity(F.col(text) if isinstance(text, str) else text)


def _word_odds(model: ToxicityModel) -> Remembered:
    """The worker's store for this model; one is kept at a time."""
    key, memory = hash(model.weights.tobytes()), memory_of("toxicity")
    if key not in memory:
        memory.clear()
        memory[key] = word_odds(model.weights)
    return memory[key]
