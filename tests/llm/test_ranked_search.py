"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from storepulse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def every_score(documents, items, most):
    counted = [(i, Counter(own)) for i, text in documents if (own := terms(text))]
    n, words = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked, found = {}, {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, own in asked.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        found[item] = [(doc_id, -score) for score, _, doc_id in sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:most]]
    return {item: best for item, best in found.items() if best}


@pytest.mark.parametrize("block, piece, short", [(4_000_000, 8192, 64), (700, 16, 4), (1, 2, 1)])
def test_same_as_scoring_everything(spark, documents, texts, monkeypatch, block, piece, short):
    """In one block or many, with all, some or no lists summed beforehand."""
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "RANGE", piece)
    monkeypatch.setattr(ranked_search, "SHORT", short)
    rng = random.Random(3)
    words = ["the", "of", "a", "Äpfel", "x9", *[f"w{i}" for i in range(60)]]
    weights = [40, 30, 20, 5, 5, *[60 / (i + 1) for i in range(60)]]
    made = [(100 + i, " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(300)]
    made += [(1000 + i, made[0][1]) for i in range(60)]  # copies, whose ties go by id
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(12)] + [(3, "THE w1, w1"), (20, None), (21, "?!"), (22, "unheard"), (None, "w1"), (23, "the")]
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    found = ranked_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), most=10)
    own = {}
    for r in sorted(found.collect(), key=lambda r: (r.item_id, r["rank"])):
        own.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(own[r.item_id])
    assert own == every_score([*texts, *made], [x for x in items if x[0] is not None], 10)


def test_items_in_blocks_and_empty_tables(spark, documents, monkeypatch):
    items = spark.createDataFrame([(i, "the committee word") for i in range(5)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.search(documents, items).collect()))
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 2)
    assert whole and sorted(map(tuple, ranked_search.search(documents, items).collect())) == whole
    assert ranked_search.search(documents.limit(0), items).count() == ranked_search.search(documents, items.limit(0)).count() == 0


def test_blocks_without_some_terms_of_an_item(spark):
    """Documents in blocks of their own, which lack the term before or after the one they have."""
    made = [(1, "b"), (2, "a b c"), (3, "c"), (4, "b b"), (5, "x")]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(made, len(made)), "doc_id long, text string")
    found = ranked_search.search(frame, spark.createDataFrame([(1, "a b c")], "item_id long, text string")).orderBy("rank").collect()
    assert [(r.doc_id, r.score) for r in found] == every_score(made, [(1, "a b c")], 50)[1]
