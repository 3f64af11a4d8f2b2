"""Prefix-by-prefix encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecast.llm import jobs
from quotecast.llm.word_bpe import Merges, decoded, token_ids, word_bpe


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_documents(spark, sf001, library):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {}
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
        want[doc_id] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
    assert {r[0]: tuple(r)[1:] for r in jobs.word_tokens(spark, sf001).collect()} == want


def test_invented_strings(path, library):
    """Few letters make many merges compete; many letters test the rules for case and composition."""
    pick, bpe = Random(7), word_bpe(path)
    some = [chr(c) for c in [*range(9, 127), *range(0xA0, 0x250), *range(0x300, 0x3FF), *range(0x4E00, 0x4E40), *range(0x1F600, 0x1F620)]]
    texts = ["".join(pick.choice(some if n % 3 else "aehinorst") for _ in range(pick.randrange(70))) for n in range(20_000)]
    texts += ["a" * 5000, "ha" * 3000, "<|endoftext|>x<|startoftext|>", "<|endoftext|", "!" * 999, "的" * 500, "x" * 100_000]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert bpe.encode(text).tolist() == want.ids, text[:100]


def test_odd_rows(spark, path, library):
    texts = [None, "", " \n\t ", "same", "same", "Long text " * 60_000]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, ids string")
    got = rows.select(F.col("text").alias("was"), token_ids("text", path).alias("found")).select("was", "found", decoded("found", path))
    for text, ids, back in got.collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert back == library.decode(ids, skip_special_tokens=False)
    assert rows.limit(0).select(token_ids("text", path)).count() == 0
    assert spark.range(1).select(decoded(F.lit(None).cast("array<int>"), path)).first()[0] is None


def test_vocabularies_with_two_ways_to_a_token_are_refused():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "ab", "aba", "ba"])}
    with pytest.raises(ValueError, match="two merges"):
        Merges(vocabulary, [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "ba")], "</w>")
