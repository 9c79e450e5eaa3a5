"""Token totals by source, language and tokenizer, kept up to date by changes.

Totals are additive, so a batch of changes is counted by itself: a new
document adds its tokens, a deleted one takes them away, and a revised one, or
one counted by a new tokenizer version, does both.  A batch stores only its
few signed sums.  Committing it twice has no further effect, so a restarted
job can simply run again.

Whole texts are counted; a null text has no tokens.  A null source or
language is a group of its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.bpe import load_tokenizer
from daybook.sources.batches import commit_batch

GROUP = ["tokenizer", "source", "lang"]


def count_tokens(text: Column | str, path: str) -> Column:
    """Number of tokens of a text column."""

    @arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encode = load_tokenizer(path).encode
        return pa.array([len(encode(t or "")) // 4 for t in texts.to_pylist()], pa.int64())

    return tokens(text)


def signed_sums(docs: DataFrame, sign: int, tokenizers: dict[str, str]) -> DataFrame:
    """Documents, characters and tokens of ``docs`` by group, times ``sign``.

    ``tokenizers`` gives the file of each tokenizer version to count by.
    """
    counted = [
        docs.select(
            F.lit(version).alias("tokenizer"), "source", "lang",
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            count_tokens("text", path).alias("tokens"),
        )
        for version, path in tokenizers.items()
    ]
    rows = counted[0]
    for more in counted[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*GROUP).agg(
        (sign * F.count("*")).alias("documents"),
        (sign * F.sum("chars")).alias("chars"),
        (sign * F.sum("tokens")).alias("tokens"),
    )


def commit_changes(
    ledger: str, batch: str, tokenizers: dict[str, str],
    added: DataFrame | None = None, removed: DataFrame | None = None,
) -> bool:
    """Commit a batch of changes to the ledger folder; False if it had been committed before.

    ``added`` holds new documents and the new state of revised ones, ``removed``
    deleted documents and the old state of revised ones; both have ``source``,
    ``lang`` and ``text``.
    """
    parts = [signed_sums(d, sign, tokenizers) for d, sign in ((added, 1), (removed, -1)) if d is not None]
    if not parts:
        raise ValueError("a batch needs added or removed documents")
    return commit_batch(_summed(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])), ledger, batch)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current totals of every group that has documents."""
    return _summed(spark.read.parquet(ledger)).where("documents != 0 or tokens != 0")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("documents", "chars", "tokens")))
