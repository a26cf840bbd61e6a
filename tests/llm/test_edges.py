"""Every operator on empty tables and on odd rows: NULL, empty, long, repeated, clashing columns."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitlake.llm import (bpe, credentials, language, line_rules, main_text, near_duplicates, order_minhash, packing,
                           queries, suffix_dedup, warc)
from orbitlake.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, length int, bands int"
LONG = "word " * 60_000
# Made up for the test.
ROWS = [(1, None, "en", "a"), (2, "", "en", None), (3, "one two", None, "a"), (3, "one two", None, "a"),
        (None, "no id here", "en", "a"), (5, LONG, "en", "b"), (6, " \n\t ", "en", "b"), (7, "12345 !!", None, None)]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = [(*r, 0, "x", 1, 2) for r in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, DOCS).coalesce(2)


def test_classes_cover_all_rows(docs):
    found = near_duplicates.near_duplicates(docs)
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all(r.class_id == r.doc_id for r in rows)


def test_one_of_each_drops_only_copies(docs):
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == max(0, docs.count() - 1)


def test_encoding_round_trip_of_nothing(docs):
    vocabulary = bpe.WordVocabulary(queries.tokenizer_file("word_bpe_49k.json"))
    rows = bpe.encode_texts(docs, vocabulary).collect()
    assert len(rows) == docs.count()
    assert all(r.decoded == "" and not r.ids for r in rows if r.doc_id in (1, 2, 6))


def test_language_of_odd_texts(docs):
    model = language.fit(docs)
    rows = {r.doc_id: r.p for r in docs.select("doc_id", language.predicted(F.col("text"), model).alias("p")).collect()}
    for doc_id in {1, 2, 6, 7} & rows.keys():
        assert (rows[doc_id].lang, rows[doc_id].score, rows[doc_id].rejected) == ("und", 0, True)


def test_signatures_of_odd_texts(docs):
    signed = order_minhash.with_signature(docs, "text", "signature")
    following = order_minhash.with_next(signed, "doc_id", {"after": "signature"}, F.xxhash64("text"))
    rows = following.select("doc_id", order_minhash.likeness(F.col("signature"), F.col("after")).alias("x")).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.x <= 1 for r in rows)


def test_rules_on_odd_texts(docs):
    rows = line_rules.judge(docs).collect()
    assert len(rows) == docs.count()
    assert not any(r.kept for r in rows)


def test_packing_odd_texts(docs):
    vocabulary = packing.ByteVocabulary(queries.tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs, vocabulary)).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(r.sequence_id is not None for r in rows)


def test_pieces_that_fit_nowhere(spark):
    rows = packing.pack(spark.createDataFrame([(None,), (0,), (9,), (3,)], "length long"), capacity=8).collect()
    assert sorted((r.length or -1, r.sequence_id is None) for r in rows) == [(-1, True), (-1, True), (3, False), (9, True)]


def test_credentials_of_odd_texts(docs):
    model = credentials.learn(docs)
    rows = docs.select("text", credentials.found_spans(F.col("text"), model).alias("s"),
                       credentials.redacted(F.col("text"), model).alias("r")).collect()
    assert all(r.s == [] and r.r == r.text for r in rows)


def test_repeats_in_odd_texts(docs):
    rows = suffix_dedup.without_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id for r in rows if r.n_spans} == ({5} if rows else set())
    assert all(bytes(r.kept) == (r.text or "").encode() for r in rows if not r.n_spans)


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, None, "<p>x"), (1, "u v", "<p>x"), (2, "", "")]])
def test_archive_of_odd_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_work_dir(spark, "test")
    warc.write_archive(pages, folder)
    back = warc.read_archive(spark, folder).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in back) == sorted(
        (r[0] or 0, len(r[2] or "")) for r in rows)


def test_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("plain",), ("<script>x",), ("<p>a<br>b<p>c &lt;d&gt;",)], "h string")
    assert [r[0] for r in pages.select(main_text.extracted(F.col("h"))).collect()] == [
        "", "", "plain", "", "a b\n\nc <d>"]


def test_very_long_white_space_is_encoded_as_by_the_library():
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), packing.ByteVocabulary(path).encoder()
    for text in ("a" + " " * 60_000 + "b", " " * 60_000, "x" + "\n" * 50_001 + "<|endoftext|>y", "\t" * 50_000 + " z" + " " * 70_000 + "　"):
        assert packing.token_ids(text, encoder) == library.encode(text, add_special_tokens=False).ids
    assert sum(map(len, encoder.decode_batch([packing.token_ids("a" + " " * 1_000_000 + "b", encoder)]))) == 1_000_002


def test_columns_named_like_the_runs(spark):
    rows = spark.createDataFrame([(1, "x" * 300, 5, 6)], "doc_id long, text string, starts int, ends int")
    kept = suffix_dedup.without_repeats(rows)
    assert kept.columns == ["doc_id", "text", "starts", "ends", "kept", "n_spans"]
    assert [(r.starts, r.ends, r.n_spans, len(r.kept)) for r in kept.collect()] == [(5, 6, 1, 0)]


def test_pages_of_one_id_with_different_html(spark):
    """Only the page whose html another one has refers to it."""
    copied, own = "<p>" + "a" * 2000, "<p>" + "b" * 2000
    pages = spark.createDataFrame([(1, None, copied), (1, None, own), (2, None, copied), (None, None, copied), (None, None, own)],
                                  "page_id long, url string, html string")
    where = new_work_dir(spark, "test")
    warc.write_archive(pages, where)
    rows = warc.read_archive(spark, where).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in rows) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0)]
