"""Byte-pair encoding and the token ledger."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from daybook.llm import bpe, token_ledger
from daybook.llm.tokenizer_files import tokenizer_path
from daybook.session import scratch_dir
from tests.llm.conftest import ODD_TEXTS


def test_ids_equal_the_tokenizers_library():
    own = bpe.load_tokenizer(tokenizer_path())
    theirs = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(1)
    # Made-up text of characters that pieces are cut at.
    parts = [*"aeth ñßé", "'s", "'re", " ", "  ", "\n", "\t ", "\x85", "12", "½", "!?", "<|endoftext|>", "日本", "🙂"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids, text
        assert own.decode(ids) == text


def test_odd_texts_round_trip(odd_docs):
    path = tokenizer_path()
    encoded = odd_docs.select("text", bpe.encode("text", path).alias("ids"))
    rows = encoded.select("text", "ids", bpe.decode("ids", path).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all(r["text"] == r["back"] for r in rows)
    assert [r["ids"] for r in rows if r["text"] == ""] == [[]]


def test_encoding_and_decoding_at_once_equals_both_steps(odd_docs):
    path = tokenizer_path()
    both = bpe.encode_and_decode("text", path)
    rows = odd_docs.select("text", bpe.encode("text", path).alias("ids"), both.alias("both")).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all((r["both"]["ids"], r["both"]["decoded"]) == (r["ids"], r["text"]) for r in rows)


def test_ledger_follows_changes_and_ignores_repeated_batches(spark, words):
    ledger, tokenizers = scratch_dir(spark, "ledger"), {"v1": tokenizer_path()}
    schema = "source string, lang string, text string"
    docs = [(s, "en", words(30)) for s in ("a", "a", "b", None)]
    old, new = spark.createDataFrame(docs[:1], schema), spark.createDataFrame([("a", "en", words(50))], schema)
    assert token_ledger.commit_changes(ledger, "1", tokenizers, added=spark.createDataFrame(docs, schema))
    assert not token_ledger.commit_changes(ledger, "1", tokenizers, added=spark.createDataFrame(docs, schema))
    assert token_ledger.commit_changes(ledger, "2", tokenizers, added=new, removed=old)
    assert token_ledger.commit_changes(ledger, "3", tokenizers, removed=spark.createDataFrame(docs[2:3], schema))
    encode = bpe.load_tokenizer(tokenizer_path()).encode
    left = [docs[1], docs[3], *map(tuple, new.collect())]
    expected = {
        s: (sum(x[0] == s for x in left), sum(len(encode(x[2])) // 4 for x in left if x[0] == s)) for s in ("a", None)
    }
    found = {r["source"]: (r["documents"], r["tokens"]) for r in token_ledger.totals(spark, ledger).collect()}
    assert found == expected
