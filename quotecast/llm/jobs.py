"""The corpus operators applied to a folder of tables: each job takes (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import (exact_dedup, filter_audit, language_id, line_dedup, mixing, packing, quality, secret_scan, simhash,
                           suffix_dedup, warc, word_bpe)
from quotecast.llm.common import stored
from quotecast.session import work_path
from quotecast.tables import read_table

# One document in so many is never learned from, so that accuracy can be measured on it.
FOLDS = 4
HELD_OUT_FOLD = 2


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    order = quality.cascade_order(quality.sample_texts(docs))
    judged = docs.select("doc_id", quality.judge("text", order).alias("q"))
    return judged.select("doc_id", *[F.col(f"q.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads once, and list the records read back."""
    path = work_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archive(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    # Only responses have payloads; the other records are read by their headers.
    headers = ", ".join(c for c in warc.COLUMNS.split(", ") if not c.startswith("payload "))
    responses = warc.read_archive(spark, path).where("record_type = 'response'")
    revisits = warc.read_archive(spark, path, headers).where("record_type = 'revisit'")
    records = responses.unionByName(revisits, allowMissingColumns=True)

    def number(c: str) -> Column:
        return F.regexp_extract(c, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")

    response = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("bigint").alias("payload_bytes"),
        F.when(response, warc.sha1_base32(F.col("payload")))
        .otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    rows = stored(mixing.measured(docs).select(F.col("doc.doc_id").alias("doc_id"), "source", "size", "place"))
    return mixing.mix(rows, mixing.mixing_plan(rows)).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = suffix_dedup.without_repeats(docs)
    # A cut may fall inside a character, of which nothing readable is left then.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the later copies of passages of three lines or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of three folds in four."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify("text", model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.ambiguous")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as pieces of token sequences, neighbours in content packed together."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_folder or os.environ["TOKENIZER_DIR"])


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The secrets in every document.

    A job that runs again and again names its ``ledger``, so that only texts
    new to it are scanned; without one, all texts are.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, ledger or work_path(spark, "secret_ledger", uuid.uuid4().hex),
                                     columns=["doc_id"])
    findings = F.col("findings")

    def count(kind: str) -> Column:
        return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def spans(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter(findings, lambda f: f["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc.doc_id", *[count(k) for k in secret_scan.BASE_KINDS],
                        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans(findings).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the near-duplicate group that each belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order, and how many good and toxic documents."""
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def word_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token ids with word ends, and what these decode to, both as digests."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = read_table(spark, folder, "documents").select("doc_id", word_bpe.round_trip("text", path).alias("t"))
    spelled = F.array_join(F.col("t.ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("t.ids").cast("bigint").alias("n_tokens"), F.sha2(spelled.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))
