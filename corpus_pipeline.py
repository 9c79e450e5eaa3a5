"""Clean a corpus for language-model training and turn it into tokens.

Documents that are toxic go, one of each group of near duplicates stays, those
that hold benchmark items go, secrets are masked, and what is left is encoded.
Every stage takes the documents its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, decontamination, jaccard_join, secrets, toxicity
from daybook.llm.queries import TOXIC
from daybook.llm.texts import tune_for_long_texts
from daybook.llm.tokenizer_files import tokenizer_path
from daybook.session import path_exists, scratch_dir
from daybook.sources.batches import commit_batch
from daybook.sources.tables import read_table, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that count as toxic; those without words stay, as do all when no model could be learnt."""
    tune_for_long_texts(spark)
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    if not model.weights.any():
        return docs
    blank = F.trim(F.coalesce("text", F.lit(""))) == ""
    return docs.where(blank | (toxicity.score("text", model) < TOXIC))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return jaccard_join.first_of_each_group(docs)


def remove_leaked_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask every secret in the texts; all documents stay."""
    ratios = secrets.train(secrets.labelled_samples(docs))
    spans = max(docs.columns, key=len) + "_spans"  # longer than any column's name, so not taken
    masked = docs.withColumn(spans, F.concat(*secrets.secret_spans(F.col("text"), ratios)))
    masked = masked.withColumn("text", secrets.redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tune_for_long_texts(spark)
    path = tokenizer_path()
    # Executors hold much memory after the stages before, so workers remember half as much as usual.
    tokens = bpe.encode_and_decode("text", path, bpe.CACHE_ENTRIES // 2).alias("tokens")
    return docs.select("doc_id", "source", "lang", "text", tokens).select(
        "doc_id", "source", "lang",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").alias("n_tokens"),
        F.col("tokens.decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_leaked_tests),
    ("secret scan", mask_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Each stage's result is written under ``out_dir``, by default a new folder
    beside the checkpoints, and read back for the next.  A run that was stopped
    goes on behind its last finished stage when it is given the same ``out_dir``;
    other documents need a folder of their own.
    """
    out_dir = out_dir or scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        result = f"{number}-{name.replace(' ', '-')}"
        path = os.path.join(out_dir, f"batch={result}")
        if not path_exists(spark, path):
            commit_batch(stage(spark, docs, tables_dir), out_dir, result)
        docs = spark.read.parquet(path)
    return docs
