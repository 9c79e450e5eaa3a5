"""Exact near-duplicate groups: link texts whose word shingles overlap by 80 %.

Two texts of ``x`` and ``y`` distinct shingles are linked when at least
``4 * (x + y) / 9`` shingles occur in both.  Finding these is a T-occurrence
search: every shingle has an inverted list of the texts that hold it, and those
found on enough lists of a query are wanted.  DivideSkip merges only the short
lists through a heap and looks candidates up in the long ones by binary search
(:func:`divide_skip`).

What keeps the search small without losing a link:

* Texts with equal shingle sets are one entry.
* Two linked texts share one of their rarest fifth of shingles, whatever order
  defines "rarest".  The order comes from a table of counts of fixed size over
  the whole corpus; only these shingles are put in lists, and only lists with
  two texts or more matter.
* On each list all texts are first searched from the most typical one.  That
  links nearly all of a large group of near copies.  Then only texts on lists
  whose members are not yet connected are searched against the others.
* Pairs whose sizes or parity bitmaps rule out a link are dropped inside the join
  that finds them, and are never searched.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A
text of fewer than five words has all of them as its only shingle; null texts
and those without words have none and link with nothing.  Documents without an
id are returned, but link with nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from math import log2
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from daybook.llm.components import connected_components
from daybook.llm.remembered import memory_of
from daybook.session import checkpoint_dir, scratch_dir

WORDS = 5
# Table of shingle counts: 4 million counters of four bytes, summed in chunks.
COUNTER_BITS, CHUNK = 22, 8192
MOST_COUNTED = np.iinfo(np.uint32).max
BITMAP = 1024
# So many ids of texts to reread are broadcast (16 MB); more are joined by shuffling.
MOST_BROADCAST = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def least_overlap(x: np.ndarray | int, y: np.ndarray | int) -> np.ndarray | int:
    """Common shingles that texts of ``x`` and ``y`` need: 100 * both >= 80 * either."""
    return (4 * (x + y) + 8) // 9


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's shingles, with repeats."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    rolled = hashes[: len(words) - size + 1] + np.uint64(size)
    for k in range(1, size):
        rolled = rolled * _STEP + hashes[k : len(words) - size + 1 + k]
    rolled = (rolled ^ rolled >> np.uint64(31)) * _MIX
    return rolled ^ rolled >> np.uint64(29)


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of the corpus fall on each of a fixed number of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory_of("shingles")
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            hashes = [shingles(t) for t in batch.column(0).to_pylist()]
            if hashes:
                counts += np.bincount(counter(np.concatenate(hashes)), minlength=len(counts))
        rows = np.minimum(counts, MOST_COUNTED).astype(np.uint32).reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rows)), pa.int32()),
             pa.array([pa.compress(r.tobytes(), codec="zstd", asbytes=True) for r in rows], pa.binary())],
            names=["chunk", "counts"],
        )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = np.zeros(CHUNK, np.int64)
        for batch in batches:
            for part in batch.column("counts").to_pylist():
                summed += np.frombuffer(pa.decompress(part, 4 * CHUNK, codec="zstd", asbytes=True), np.uint32)
            chunk = batch.column("chunk")[:1]
        counts = np.minimum(summed, MOST_COUNTED).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([chunk, pa.array([counts.tobytes()])], names=["chunk", "counts"])

    summed = (
        docs.select("text").mapInArrow(count, "chunk int, counts binary")
        .groupBy("chunk").applyInArrow(total, "chunk int, counts binary").collect()
    )
    counts = np.zeros(1 << COUNTER_BITS, np.uint32).reshape(-1, CHUNK)
    for row in summed:
        counts[row["chunk"]] = np.frombuffer(bytes(row["counts"]), np.uint32)
    return counts.reshape(-1)


def shingle_index(text: Column | str, counts: np.ndarray) -> Column:
    """A text's entry for the search.

    ``n``: distinct shingles; ``set_id``: hash of the set; ``typical``: how common its
    shingles are; ``rare`` and ``common``: the shingles to put in lists, the latter
    being on more lists than an average counter explains; ``bits``: parity bitmap.
    """
    frequent = int(8 * counts.mean() + 1000)

    @arrow_udf(
        "struct<n: long, set_id: long, typical: long, rare: array<long>, common: array<long>, bits: array<long>>"
    )
    def index(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            own = np.unique(shingles(text))
            found = counts[counter(own)]
            order = np.lexsort((own, found))[: len(own) - (4 * len(own) + 4) // 5 + 1]
            listed, often = own[order].view(np.int64), found[order] > frequent
            parity = np.bincount((own % np.uint64(BITMAP)).astype(np.int64), minlength=BITMAP) & 1
            rows.append((
                len(own), np.uint64(xxh3_64_intdigest(own.tobytes())).astype(np.int64),
                int(found.mean()) if len(own) else 0, listed[~often], listed[often],
                np.packbits(parity.astype(np.uint8)).view(np.int64),
            ))
        columns = list(zip(*rows)) or [[]] * 6
        hashes = pa.list_(pa.int64())
        types = [pa.int64(), pa.int64(), pa.int64(), hashes, hashes, hashes]
        return pa.StructArray.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types)],
            names=["n", "set_id", "typical", "rare", "common", "bits"],
        )

    return index(text)


def shingle_set(text: Column | str) -> Column:
    """Sorted distinct shingle hashes of a text, as bytes, with the set's id."""

    @arrow_udf("struct<set_id: long, hashes: binary>")
    def hashed(texts: pa.Array) -> pa.Array:
        sets = [np.unique(shingles(t)).tobytes() for t in texts.to_pylist()]
        ids = np.array([xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(ids), pa.array(sets, pa.binary())], names=["set_id", "hashes"])

    return hashed(text)


def divide_skip(lists: list[np.ndarray], least: int) -> dict[int, int]:
    """Entries found on ``least`` or more of the sorted ``lists``, with the number of lists.

    Short lists are merged through a heap; entries found there often enough are
    looked up in the long lists by binary search.
    """
    lists = sorted((x for x in lists if len(x)), key=len)
    if len(lists) < least:
        return {}
    skipped = min(int(least / (0.0085 * log2(len(lists[-1]) + 1) + 1)), least - 1)
    short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
    merged = heapq.merge(*(x.tolist() for x in short))
    counted = [(entry, sum(1 for _ in run)) for entry, run in groupby(merged)]
    counted = [(entry, n) for entry, n in counted if n >= least - skipped]
    entries = np.array([entry for entry, _ in counted], np.int64)
    counts = np.array([n for _, n in counted], np.int64)
    for k, probed in enumerate(long):
        place = np.minimum(np.searchsorted(probed, entries), len(probed) - 1)
        counts += probed[place] == entries
        still = counts >= least - (len(long) - k - 1)
        entries, counts = entries[still], counts[still]
    return dict(zip(entries.tolist(), counts.tolist()))


def search(query: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the shingle sets ``others`` are linked with ``query``."""
    sizes = np.array([len(o) for o in others])
    least = least_overlap(len(query), sizes)
    hashes = np.concatenate(others)
    owner = np.repeat(np.arange(len(others)), sizes)
    place = np.minimum(np.searchsorted(query, hashes), len(query) - 1)
    held = query[place] == hashes
    place, owner = place[held], owner[held]
    order = np.argsort(place, kind="stable")
    lists = np.split(owner[order], np.flatnonzero(np.diff(place[order])) + 1)
    linked = np.zeros(len(others), bool)
    for other, common in divide_skip(lists, int(least.min())).items():
        linked[other] = common >= least[other]
    return linked


def _linked(query_id: Column, query: Column, other: Column) -> Column:
    """Whether pairs of shingle sets are linked; neighbouring rows of one query are searched together."""

    @arrow_udf("boolean")
    def linked(ids: pa.Array, queries: pa.Array, others: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
        results = []
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            sets = [np.frombuffer(o, np.uint64) for o in others[start:end].to_pylist()]
            results.append(search(np.frombuffer(queries[start].as_py(), np.uint64), sets))
        return pa.array(np.concatenate(results) if results else np.zeros(0, bool))

    return linked(query_id, query, other)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and parity bitmaps allow a link; columns are ``n_`` and ``bits_`` with ``a`` or ``b``.

    Linked texts differ in at most a ninth of their shingles taken together, and
    every bit that differs takes one of these.
    """
    n, m = F.col(f"n_{a}"), F.col(f"n_{b}")
    words = [[F.get(f"bits_{end}", F.lit(k)) for end in (a, b)] for k in range(BITMAP // 64)]
    differ = reduce(add, (F.bit_count(x.bitwiseXOR(y)) for x, y in words))
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & (9 * differ <= n + m)


def _sizes_and_bits(sets: DataFrame, end: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}"))


def _search_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The linked ones among pairs ``a, b`` of set ids."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = wanted.join(sets.select("set_id", "first_id"), "set_id").select(F.col("first_id").alias("doc_id"))
    wanted = wanted.distinct().checkpoint()
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, "doc_id", "left_semi").select(shingle_set("text").alias("s")).select("s.*")
    texts.write.parquet(f"{folder}/sets")
    hashed = spark.read.parquet(f"{folder}/sets").dropDuplicates(["set_id"])
    found = (
        pairs.join(hashed.select(F.col("set_id").alias("b"), F.col("hashes").alias("other")), "b")
        .join(hashed.select(F.col("set_id").alias("a"), F.col("hashes").alias("query")), "a")
    )
    found.select("a", "b", _linked("a", "query", "other").alias("linked")).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links").where("linked").select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included.  ``docs`` has ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    index = shingle_index("text", shingle_counts(docs))
    docs.select("doc_id", index.alias("i")).select("doc_id", "i.*").write.parquet(f"{folder}/index")
    entries = spark.read.parquet(f"{folder}/index")

    # One entry per set of shingles.  The shingles to list go straight into the lists.
    linkable = entries.where("n > 0 and doc_id is not null")
    same = [F.any_value(c).alias(c) for c in ("n", "typical", "bits")]
    linkable.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *same).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    def listed(kind: str) -> DataFrame:
        once = linkable.where(F.size(kind) > 0).groupBy("set_id").agg(F.any_value(kind).alias(kind))
        return once.select(F.explode(kind).alias("shingle"), "set_id")

    # Inverted lists, without those that hold a single text.  Frequent shingles are on
    # longer lists, so they are kept without gathering their lists in one place.
    on_list = Window.partitionBy("shingle")
    rare = (
        listed("rare")
        .withColumn("shared", F.min("set_id").over(on_list) != F.max("set_id").over(on_list))
        .where("shared").drop("shared")
    )
    rare.unionByName(listed("common")).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    # From each list's most typical text to all others.
    rank = F.shiftleft(F.least("typical", F.lit(2**31 - 1)), 32) + F.shiftrightunsigned("set_id", 32)
    ranked = lists.join(sets.select("set_id", rank.alias("rank")), "set_id")
    heads = ranked.groupBy("shingle").agg(F.max_by("set_id", "rank").alias("head"), F.count("*").alias("length"))
    heads.write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads").where("length > 1")
    lists.join(heads, "shingle").where("set_id != head").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    pairs = members.select(F.col("head").alias("a"), F.col("set_id").alias("b")).distinct()
    pairs = pairs.join(_sizes_and_bits(sets, "b"), "b").join(_sizes_and_bits(sets, "a"), "a")
    pairs = pairs.where(_may_link("a", "b")).select("a", "b")
    links = _search_pairs(pairs, sets, docs, f"{folder}/from-heads")
    groups = connected_components(links)

    # Then the texts not connected with the head of a list, against all others on it.
    # Lists of two are done with.
    own_groups = groups.select(F.col("node").alias("set_id"), "component")
    head_groups = groups.select(F.col("node").alias("head"), F.col("component").alias("head_component"))
    (
        members.where("length > 2").join(own_groups, "set_id", "left").join(head_groups, "head", "left")
        .select(
            "shingle", F.col("set_id").alias("b"), F.coalesce("component", "set_id").alias("component"),
            F.coalesce("head_component", "head").alias("head_component"),
        )
        .write.parquet(f"{folder}/grouped")
    )
    grouped = spark.read.parquet(f"{folder}/grouped")
    mixed = grouped.where("component != head_component").select("shingle").distinct()
    members = grouped.join(mixed, "shingle", "left_semi").join(_sizes_and_bits(sets, "b"), "b")
    apart = members.where("component != head_component").select(
        "shingle", F.col("component").alias("component_a"),
        F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("bits_b").alias("bits_a"),
    )
    rest = (
        apart.join(members, "shingle").where("component != component_a")
        .where("component = head_component or a < b").where(_may_link("a", "b"))
        .select("a", "b").distinct()
    )
    more = _search_pairs(rest, sets, docs, f"{folder}/rest")
    groups = connected_components(links.unionByName(more))

    # Name every component by its smallest document.
    named = groups.join(sets.select(F.col("set_id").alias("node"), "first_id"), "node")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(F.col("node").alias("set_id"), F.col("component_id").alias("linked_id"))
    named = sets.select("set_id", "first_id").join(named, "set_id", "left").select(
        "set_id", F.coalesce("linked_id", "first_id").alias("named_id")
    )
    return entries.select("doc_id", "n", "set_id").join(named, "set_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("named_id"))
        .otherwise(F.col("doc_id")).alias("component_id"),
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that a document with a smaller id makes redundant.

    Rows that share an id stay or go together.
    """
    checkpoint_dir(docs.sparkSession)
    redundant = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct().checkpoint()
    if redundant.count() <= MOST_BROADCAST:
        redundant = F.broadcast(redundant)
    return docs.join(redundant, "doc_id", "left_anti").select(docs.columns)
