"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder with ``documents`` or ``pages``
and applies one operator to the whole table. Results are digests and counts
that stay small beside the texts they describe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.llm import (bpe, credentials, filter_audit, language, line_rules, main_text, near_duplicates,
                           order_minhash, packing, source_mix, suffix_dedup, vector_codes, warc)
from orbitlake.session import new_work_dir
from orbitlake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document; the class id is its least document id."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the BPE ids of every document, and digest of the decoded text."""
    vocabulary = bpe.WordVocabulary(tokenizer_file("word_bpe_49k.json"))
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them, chosen by id, is held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document.

    The edited copy ends with the beginning of the next document by descending
    id instead of its own last third, which shows how fingerprints follow edits.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = order_minhash.with_signature(docs, "text", "signature")
    paired = order_minhash.with_next(signed, "doc_id", {"next_text": "text", "next_signature": "signature"},
                                     F.xxhash64("text"))
    size = F.char_length("text")
    replaced = F.floor(size / 3).cast("int")
    edited = paired.select(
        "doc_id", size.cast("long").alias("n_chars"), "signature", "next_signature",
        F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
        .alias("edited"))
    both = order_minhash.with_signature(edited, "edited", "edited_signature")
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        order_minhash.fingerprint(F.col("signature")).alias("fingerprint"),
        order_minhash.fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        order_minhash.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return line_rules.judge(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in token sequences of 2,048."""
    vocabulary = packing.ByteVocabulary(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), vocabulary)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document: those of fixed patterns and inferred ones."""
    docs = read_table(spark, folder, "documents")
    model = credentials.learn(docs)
    found = docs.select("doc_id", credentials.found_spans(F.col("text"), model).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != credentials.INFERRED)
    return found.select("doc_id", *map(count, credentials.KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new web archive and list its records as read back."""
    archive = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document loses to strings repeated in the corpus, and digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffix_dedup.without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source of the documents, in every order."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, with a digest of the codebooks."""
    coded, codebooks = vector_codes.compressed(read_table(spark, folder, "embeddings"))
    listed = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.withColumn("codebooks_sha256", F.sha2(F.lit(listed).cast("binary"), 256))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of 1.5 times the words of all documents, whose sources weigh 3, 1 and 2 in turn."""
    return source_mix.mixed(read_table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5)
