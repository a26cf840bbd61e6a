"""Filter interactions against a walk through every order, document by document."""

import collections
import itertools
import random
import re

from pyspark.sql import functions as F

from orbitlake.llm import filter_audit

DOCS = "doc_id long, text string, source string, digest string, failed int"
LABELS = "doc_id long, quality int, toxic int, part string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text, earlier):
    words = WORD.findall(text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text), "E": earlier}.items() if fails}


def walked(docs, labels):
    marks = {r[0]: r[1:3] for r in labels}
    least = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    parts = collections.defaultdict(list)
    for doc_id, text, source in docs:
        fails = failures(text or "", doc_id is not None and least[text or ""] < doc_id)
        parts[source or ""].append((fails, *marks.get(doc_id, (None, None))))
    out = {}
    for part, rows in parts.items():
        shapley = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                shapley[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in r[0] for r in rows) - len(gone), sum(r[0] == {letter} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
        for (name, order, step), row in out.items():
            if name == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def rows_for_test(seed):
    rng = random.Random(seed)
    words = ["word", "Word", "it's", "é", "\x1c", "a#b", "50%", "\U0001f600", "B"]
    texts = [None, "", " \n", *("\t".join(rng.choices(words[:rng.randint(1, 9)], k=rng.choice([3, 199, 200, 300]))) for _ in range(60)),
             *(" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 5000))]
    docs = [(i if i % 17 else None, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(400)]
    docs += docs[:20] + [(7, "another text with the same id", "a")]
    return docs, [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "x") for i in range(0, 400, 2)]


def test_equals_a_walk_through_every_order(spark):
    for seed in (1, 2):
        docs, labels = rows_for_test(seed)
        found = filter_audit.audit(spark.createDataFrame([(*r, "x", 1) for r in docs], DOCS), spark.createDataFrame(labels, LABELS))
        assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == walked(docs, labels)


def test_no_documents_give_no_rows(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).isEmpty()


def test_a_full_sketch_still_gives_exact_repeats(spark, monkeypatch):
    """With far fewer cells than texts nearly all count as possible repeats."""
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 64)
    texts = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 1500).cast("string").alias("text"))
    digests = texts.select("doc_id", F.xxhash64("text").alias("digest"))
    possible, first = filter_audit.first_of_repeats(texts, digests)
    later = possible.join(first, ["doc_id", "digest"], "left_anti")
    assert sorted(r.doc_id for r in later.collect()) == list(range(1500, 2000))


def test_the_sketch_clears_most_unique_texts(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 19_000).cast("string").alias("text"))
    possible, _ = filter_audit.first_of_repeats(texts, texts.select("doc_id", F.xxhash64("text").alias("digest")))
    assert 2000 <= possible.count() < 3000
