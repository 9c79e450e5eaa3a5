"""The operators of this package, each applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    bpe, decontamination, exact_copies, jaccard_join, language_profiles, quality_rules, secrets, shards,
    surrogates, token_ledger, toxicity,
)
from daybook.llm.folds import held_out
from daybook.llm.tokenizer_files import tokenizer_path
from daybook.session import scratch_dir
from daybook.sources.tables import read_table

# From this score on a text counts as toxic.
TOXIC = 0.3
FEWEST_WORDS = 50


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document's token ids and of the text they decode to."""
    path = tokenizer_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", bpe.encode_and_decode("text", path).alias("tokens")).select("doc_id", "tokens.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "daybook") -> DataFrame:
    """Every document with its personal data replaced by surrogates drawn with ``key``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document of its group of near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language_profiles.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language_profiles.predict("text", profiles).alias("found")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def token_totals(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Token totals by source and language after all documents are committed to a ledger.

    A ledger given by its folder keeps earlier batches; by default a new one is begun.
    """
    ledger = ledger or scratch_dir(spark, "token-ledger")
    docs = read_table(spark, tables_dir, "documents")
    token_ledger.commit_changes(ledger, "documents", {"byte_bpe_50k": tokenizer_path()}, added=docs)
    return token_ledger.totals(spark, ledger)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the fixed and the learnt rules."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality_rules.fit(docs, read_table(spark, tables_dir, "labels"))
    counted = docs.select("doc_id", quality_rules.text_counts("text").alias("counts")).select("doc_id", "counts.*")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rule = quality_rules.rule_number(rules)
    return counted.select("*", failed.alias("base_failed"), (~failed & (rule == 0)).alias("kept"), rule.alias("rule"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shards.assign_shards(read_table(spark, tables_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a checksum of those found by patterns, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secrets.train(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, ratios).select("doc_id", "pattern_spans", "random_spans")

    def count_of(kind: int) -> Column:  # a second parameter of the lambda would be the span's index
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count_of(k).alias(f"n_{kind}") for k, kind in enumerate(secrets.PATTERNS)),
        F.sha2(secrets.span_list(F.col("pattern_spans")), 256).alias("base_sha256"),
        secrets.span_list(F.array_sort(F.concat("pattern_spans", "random_spans"))).alias("spans"),
    )


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts, the largest ``doc_id``."""
    return exact_copies.copy_groups(read_table(spark, tables_dir, "documents"), keep_largest=True)
