"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from reelrank.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        known = words_of(passage)
        size = min(window, len(known))
        for i in range(len(known) - size + 1 if size and item is not None else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == known[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def made_up_tables():
    """Made-up passages, whole, cut short, in capitals or twice in a text; items of a few words, none, or repeated."""
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(30)] + ["é", "naïve"]
    passage = lambda n: draw.choices(vocabulary, k=n)
    items = [(i, " ".join(passage(draw.choice([4, 10, 11, 30])))) for i in range(2, 14)]
    items += [(2, items[0][1]), (14, ""), (15, None), (None, "w1 w2 w3"), (16, items[3][1] + " more words")]
    texts = [None, "", "--- ...", "w1"]
    for _, text in items[:12]:
        own = text.split()
        texts.append(" ".join(passage(20) + own + passage(5) + own))
        texts.append(" ".join(passage(3) + own[1:]).upper())
        texts.append("-".join(own[:9]) + " | " + " ".join(own[9:]))
    return items, [(i, t, "x", "y") for i, t in enumerate(texts)]


def check(spark):
    items, docs = made_up_tables()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.contamination_report(spark.createDataFrame(docs, "doc_id long, text string, found string, matches string"), benchmark).collect()
    for r in rows:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == plain_report(docs[r.doc_id][1], items), docs[r.doc_id]
    assert len(rows) == len(docs) and sum(r.contaminated for r in rows) > 20
    return benchmark


def test_report_equals_plain_search(spark):
    check(spark)


def test_benchmark_in_blocks_and_small_shards(spark, monkeypatch):
    monkeypatch.setattr(contamination, "INDEX_WORDS", 60)
    monkeypatch.setattr(contamination, "SHARD_BYTES", 100)
    check(spark)


def test_longest_match_and_its_place():
    index = contamination.BenchmarkIndex([("a", b" ".join(b"t%d" % i for i in range(25)))], 10)
    text = b"x y " + b" ".join(b"t%d" % i for i in range(3, 20)) + b" z"
    sizes, found = index.find([None, text])
    assert sizes == [0, 20] and found == {1: [("a", 2, 17)]}


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, "b c", 2), (None, None, 3), (2, "b c", 2)], "doc_id long, text string, found int")
    kept = contamination.drop_contaminated(docs, spark.createDataFrame([(7, "A B")], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r.found for r in kept.collect()) == [2, 2, 3]
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.drop_contaminated(docs, none).count() == 4
    assert contamination.drop_contaminated(docs.limit(0), none).count() == 0
