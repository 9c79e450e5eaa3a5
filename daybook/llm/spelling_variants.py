"""Group the spelling variants of a corpus' words.

Two words are near if one letter inserted, deleted or replaced makes one of the
other.  They are found by asymmetric chunks.  The shorter word is cut into two
disjoint chunks, one of which the edit leaves whole; the longer one is looked
up by its positional grams, among which that chunk stands in the same place or
one letter on.  Chunks such as common endings are in very many words, so the
join also asks for the letters of the other chunk, but for the pair with the
edit.  No list of words with one key is thus longer than there are pairs of
letters.  What the join finds is verified by edit distance.

A word's form is its most frequent near word, if that is clearly more frequent.
Following forms leads to the word's root.

Words are runs of the letters A to Z and U+00C0 to U+00FF in whole texts, with A
to Z in lower case.  Null and empty texts have none; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import ascii_lower
from daybook.session import checkpoint_dir

LETTER = r"[a-zÀ-ÿ]"


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: the words of all texts that are long and frequent enough."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"{LETTER}{{{least_letters},}}"), F.lit(0))
    return (
        docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


def _chunks(word: Column, length: Column, shift: int) -> Column:
    """Keys by which words of ``length`` letters and those ``shift`` letters longer meet.

    ``word`` is one of the latter.  There is a key for every pair of letters that may
    hold the edit: the chunk without that pair, whole, and the rest of the other.
    """
    half = F.floor(length / 4).cast("int") * 2  # even, so that no pair lies in both chunks

    def key(pair: Column) -> Column:
        begin = 2 * pair
        before, after = F.substring(word, F.lit(1), begin), F.substring(word, begin + 3 + shift, length)
        inner = half - begin - 2  # letters of the first chunk behind the pair
        first = begin < half
        return F.struct(
            length.alias("length"),
            pair.alias("pair"),
            F.when(first, F.substring(after, inner + 1, length)).otherwise(F.substring(before, F.lit(1), half))
            .alias("chunk"),
            F.when(first, F.concat(before, F.substring(after, F.lit(1), inner)))
            .otherwise(F.concat(F.substring(before, half + 1, length), after)).alias("rest"),
        )

    return F.transform(F.sequence(F.lit(0), F.floor((length - 1) / 2).cast("int")), key)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (``word, n``) with each of its near words."""
    length = F.length("word")
    cut = words.select(F.explode(_chunks(F.col("word"), length, 0)).alias("key"), "word", "n")

    def looked_up(shift: int) -> DataFrame:
        keys = _chunks(F.col("word"), length - shift, shift)
        found = words.where(length > shift).select(
            F.explode(keys).alias("key"), F.col("word").alias("longer"), F.col("n").alias("longer_n")
        )
        one_edit = (F.col("word") != F.col("longer")) & (F.levenshtein("word", "longer", 1) == 1)
        on = [F.col(f"cut.key.{k}") == F.col(f"found.key.{k}") for k in ("length", "pair", "chunk", "rest")]
        return cut.alias("cut").join(found.alias("found"), [*on, one_edit])

    same = looked_up(0).select("word", F.col("longer").alias("near"), F.col("longer_n").alias("near_n"))
    both_ways = F.explode(F.array(
        F.struct("word", F.col("longer").alias("near"), F.col("longer_n").alias("near_n")),
        F.struct(F.col("longer").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    ))
    # An inserted letter can be found by several keys, a replaced one by one only.
    other = looked_up(1).select(both_ways.alias("pair")).select("pair.*").distinct()
    return same.unionByName(other)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``), which form no circles."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # Each round doubles the steps that are followed.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").checkpoint()
        done = roots.where(F.col("further").isNotNull()).isEmpty()
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
        if done:
            return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of every word in ``words`` (``word, n``).

    ``form`` is the near word with the largest ``n``, of equal ones the first in code-point
    order, if that ``n`` is ``times`` (2 or more) the word's or more; otherwise null.
    """
    checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    frequent = -F.col("best.n") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
