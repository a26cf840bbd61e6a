"""Operators against brute force, reference libraries, round trips and held-out labels."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitlake.llm import (bpe, components, credentials, line_rules, main_text, near_duplicates, order_minhash,
                           packing, queries, suffix_dedup, warc)
from orbitlake.session import new_work_dir


def folder(name="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def text_of(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def test_encoding_equals_the_library():
    path = queries.tokenizer_file("word_bpe_49k.json")
    vocabulary, library = bpe.WordVocabulary(path), Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = "aaab ceè'stlm  \n\tΣσςİ12३Ⅳ½!?=_-#\x1c\x85\xa0日本é😀\0"
    texts = ["", "a" * 99, "<|endoftext|>", "x<|endoftext|>y", "<|EndOfText|>", "=" * 3000, "it's THE"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = vocabulary.encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == expected
    assert vocabulary.decode(got) == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_pieces_equal_the_library_and_fill_sequences(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{folder()}/documents.parquet")
    rows = packing.pack(packing.token_pieces(docs, packing.ByteVocabulary(path))).collect()
    ids = collections.defaultdict(dict)
    places = collections.defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        places[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == packing.CAPACITY)
    for r in docs.collect():
        joined = np.concatenate([ids[r.doc_id][s] for s in sorted(ids[r.doc_id])])
        assert joined.tolist() == [*library.encode(r.text, add_special_tokens=False).ids, 0]
    for taken in places.values():
        taken.sort()
        assert [o for o, _ in taken] == [sum(n for _, n in taken[:i]) for i in range(len(taken))]
        assert sum(taken[-1]) <= packing.CAPACITY
    assert len(places) <= 1.02 * sum(r.length for r in rows) / packing.CAPACITY + 1


def test_best_fit_equals_piece_by_piece():
    rng = random.Random(5)
    for _ in range(50):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 80))), reverse=True)
        rooms = []
        for n in lengths:
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 20) - n)
        plan = packing.best_fit(collections.Counter(lengths), 20)
        counts, used = collections.Counter(lengths), set()
        for i, (length, rank, first, each, _) in enumerate(plan.tolist()):
            until = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
            used |= {first + n // each for n in range(until - rank)}
        assert len(used) == len(rooms)


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder("sf0.01")).join(docs, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert found.where("rejected").count() == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    a = text_of(rng, words, 400)
    parts = a.split()
    moved = " ".join(parts[200:] + parts[:200][::-1])
    rows = [(0, a, a), (1, a, a.replace(parts[50], "new", 1)), (2, a, text_of(rng, words, 400)), (3, a, moved)]
    frame = spark.createDataFrame(rows, "i int, a string, b string")
    frame = order_minhash.with_signature(order_minhash.with_signature(frame, "a", "x"), "b", "y")
    like = [r[0] for r in frame.orderBy("i").select(order_minhash.likeness(F.col("x"), F.col("y"))).collect()]
    assert like[0] == 1 and like[1] > 0.8 and like[2] < 0.1 and like[3] < 0.6


def test_occurrences_are_numbered(spark):
    packed = [(7 << 34) | i for i in range(9)] + [(9 << 34) | 3]
    frame = spark.createDataFrame([(packed,)], "p array<long>")
    got = frame.select(F.transform("p", lambda x, i: order_minhash.occurrence(F.col("p"), x, i))).first()[0]
    assert got == [*range(9), 0]


def test_next_row_by_descending_key(spark):
    keys = random.Random(3).sample(range(10**12), 700)
    frame = spark.createDataFrame([(k, str(k)) for k in keys], "k long, t string")
    got = {r.k: r.n for r in order_minhash.with_next(frame, "k", {"n": "t"}, F.col("t")).collect()}
    keys.sort(reverse=True)
    assert got == {a: str(b) for a, b in zip(keys, keys[1:] + keys[:1])}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(60):
        base = text_of(rng, words, rng.randint(20, 300)).split()
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 60))):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in [*range(100, 140), 200]}


@pytest.mark.parametrize("shard_bytes", [4 << 20, 3000])
def test_repeats_equal_brute_force(spark, shard_bytes):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdefgé \n") for _ in range(n))
    passages = [some(n) for n in (150, 199, 200, 230, 600)]
    texts = ["".join(rng.choice([some(rng.randint(0, 250)), rng.choice(passages)]) for _ in range(rng.randint(1, 6)))
             for _ in range(50)] + ["a" * 450, "xy" * 170, "", "q"]
    texts += [texts[0], texts[1][3:]]
    length = suffix_dedup.LENGTH
    data = [t.encode() for t in texts]
    times = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    spans = {r.text_key: r for r in suffix_dedup.repeated_bytes(docs, shard_bytes=shard_bytes).collect()}
    for r in docs.withColumn("k", suffix_dedup.text_key(F.col("text"))).collect():
        gone, got = np.zeros(len(data[r.i]), bool), np.zeros(len(data[r.i]), bool)
        for at in range(len(gone) - length + 1):
            gone[at:at + length] |= times[data[r.i][at:at + length]] > 1
        if r.k in spans:
            for a, b in zip(spans[r.k].starts, spans[r.k].ends):
                got[a:b] = True
        assert (gone == got).all()


def test_suffix_array_and_prefixes():
    data = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    order = suffix_dedup.suffix_array(data, 64)
    raw = data.tobytes()
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
    expected = [0] + [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]
    assert suffix_dedup.common_prefixes(data, order).tolist() == expected


def test_shared_lines_are_boilerplate(spark):
    # Made-up documents: all share a licence line, and some have little else.
    own = lambda i, n: " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(n))
    licence = "all rights to this text are held by its author and by nobody else at all"
    rows = [(i, f"{own(i, 20)}\n{licence}", "a") for i in range(40)] + [(99, f"ok then\n{licence}", "a")]
    rows += [(200 + i, f"{own(i, 12)}\nsame copy", "b") for i in [1] * 30]
    got = {r.doc_id: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all(got[i].kept and got[i].boilerplate_words == 16 for i in range(40))
    assert not got[99].kept and not got[99].base_failed
    assert got[201].kept and got[201].boilerplate_words == 0


def test_boilerplate_is_the_same_on_small_and_large_hosts(spark):
    # Made-up documents: a few of each host have little but the licence line.
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    licence = "all rights to this text are held by its author and by nobody else at all"
    rows = [(i, f"by {name(i)}\n{licence}", host) for host, first in (("small", 0), ("large", 100))
            for i in range(first, first + 12)]
    rows += [(i, " ".join(f"{name(i)}{chr(97 + k)}" for k in range(20)), "large") for i in range(1000, 4000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    kept = {r.doc_id for r in line_rules.judge(docs).where("kept").collect()}
    assert kept == set(range(1000, 4000))


def test_measures_of_a_text():
    text = "a b c d e # f\na b c d e $\n \nx y\nx y"
    words = text.encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert line_rules.measure(text)[:5] == (15, 19, 2, 1, len(inside))


def test_credentials_found_by_pattern_and_by_format():
    rng = random.Random(8)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(20)) for _ in range(300)]
    keys = ["AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)) for _ in range(300)]
    model = credentials.CredentialModel({"assign": hexes[1:], "access": keys[1:], "hex": []})
    # Made-up credentials: one after a keyword, one of each format alone.
    text = f'é password="{hexes[0]}" and {hexes[0]} or {keys[0]}, not internationalisation2 or 4761598977407687'
    spans = model.spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", f'password="{hexes[0]}'), ("inferred", hexes[0]), ("access", keys[0])]
    assert credentials.redact(text, model, "*") == 'é *" and * or *, not internationalisation2 or 4761598977407687'


def test_archive_round_trip_is_deterministic(spark):
    pages = spark.read.parquet(f"{folder()}/pages.parquet").select("page_id", "url", "html")
    copies = pages.where("page_id % 4 = 0").select((F.col("page_id") + 10**6).alias("page_id"), "url", "html")
    pages = pages.unionByName(copies)
    manifests = []
    for parts in (2, 5):
        folder_ = new_work_dir(spark, "test")
        manifests.append(sorted(map(tuple, warc.write_archive(pages.repartition(parts), folder_, file_bytes=9000).collect())))
    assert manifests[0] == manifests[1]
    html = {r.page_id: r.html.encode() for r in pages.collect()}
    back = warc.read_archive(spark, folder_).collect()
    assert sorted(r.page_id for r in back) == sorted(html)
    for r in back:
        data = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if len(data) >= 1000 and r.page_id + 10**6 in html:
            assert (r.record_type, r.refers_to) == ("revisit", r.page_id + 10**6)
        else:
            assert r.record_type == "response" and bytes(r.payload) == data


def test_article_without_its_surroundings():
    # A made-up page.
    page = f"""<html><head><title>t</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
      <header>site</header><nav><ul><li>menu</li></ul></nav><div class="cookie-notice">we use cookies</div>
      <article><h1>Head &amp; line</h1><p><b>First {'word ' * 30}<br>end<p>b</p><div class="ad">buy</div>
      <p>last</p><section id="comments"><p>nice</p></section></article><aside>more</aside><footer>f</footer>"""
    assert main_text.main_text(page) == f"Head & line\n\nFirst {'word ' * 30}end\n\nb\n\nlast"


def test_main_text_outside_of_articles():
    body = [f"Paragraph {i} " + "of the long story " * 12 + "ends." for i in range(4)]
    plain = "".join(f"<div>{p}</div>" for p in body)
    story = "\n\n".join(body)
    teaser = "<article><h2>Next</h2><p>Read another story</p></article>"
    assert main_text.main_text(f"<div>Home</div><nav>x</nav>{plain}<nav>x</nav><div>Top</div>") == story
    assert main_text.main_text(f"<div>Home</div><nav>x</nav>{plain}{teaser}") == story
    assert main_text.main_text(f"{teaser}{plain}<nav>x</nav>") == story
    assert main_text.main_text(f"<div>Home, news and a short note on what this site is about, for all who are new "
                               f"here</div><article>{plain}</article><div>Top</div>") == story


def test_large_shard_makes_several_files(spark):
    """Pages of one id share a shard; digests as html hardly compress."""
    digests = F.transform(F.sequence(F.lit(1), F.lit(62_500)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256))
    pages = spark.range(12).select(F.lit(1).cast("long").alias("page_id"), F.lit("http://a.example/").alias("url"),
                                   F.array_join(digests, "").alias("html"))
    files = warc.write_archive(pages, new_work_dir(spark, "test")).collect()
    assert len(files) > 1 and sum(f.records - 1 for f in files) == 12
    assert all(f.bytes <= warc.FILE_BYTES for f in files)


def test_near_duplicates_that_are_like_one_text_only(spark):
    """Many edited copies of one text, each too far from the others: the text in their midst links them."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    rows = [(500, " ".join(base))]
    for i in range(300):
        copy = list(base)
        for at in rng.sample(range(5, 195, 6), 4):
            copy[at] = f"x{i}y{at}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in found} == {0}


def test_near_duplicates_with_repeated_passages(spark):
    """A passage that is repeated in one of two texts counts once, as in their shingle sets."""
    rng = random.Random(9)
    rows = []
    for i in range(30):
        base = " ".join(f"w{i}x{rng.randrange(10**6)}" for _ in range(400))
        passage = " ".join(f"p{i}x{k}" for k in range(80))
        rows += [(2 * i, base), (2 * i + 1, base + f" {passage}" * 100)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(60)}


def test_near_duplicates_among_form_letters(spark):
    """Letters from one template are mostly just below the limit to each other; all pairs decide."""
    rng = random.Random(10)
    texts = []
    for _ in range(1200):
        words = [f"w{i}" for i in range(200)]
        for at in range(10, 200, 25):
            words[at] = f"field{at}x{rng.randrange(20)}"
        texts.append(" ".join(words))
    shingles = [{" ".join(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    known = {s: i for i, s in enumerate(sorted(set().union(*shingles)))}
    has = np.zeros((len(texts), len(known)), np.float32)
    for row, found in zip(has, shingles):
        row[[known[s] for s in found]] = 1
    both = has @ has.T
    near = both >= 0.8 * (2 * 196 - both)
    root = np.arange(len(texts))
    while (least := np.where(near, root, len(texts)).min(axis=1)).tolist() != root.tolist():
        root = least
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(set(root.tolist())) > 100 and [got[i] for i in range(len(texts))] == root.tolist()
