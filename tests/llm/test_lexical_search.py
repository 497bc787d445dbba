"""Ranked search against scoring every document for every query."""

import math
import random
import re

from cargoflow.llm import lexical_search
from cargoflow.llm.lexical_search import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, hits):
    held = {d: terms(t) for d, t in docs if terms(t)}
    n, length = len(held), sum(map(len, held.values()))
    out = set()
    for q, text in queries:
        scores = []
        for d, own in held.items():
            m = 10 + 90 * len(own) * n // length
            score = 0
            for t in set(terms(text)):
                tf, df = own.count(t), sum(t in o for o in held.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, d))
        out |= {(q, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:hits])}
    return out


def test_equals_scoring_all_documents(spark, monkeypatch):
    random.seed(8)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "東京", "I", "x9"]
    some = lambda k: " ".join(random.choices(words, [1 / (i + 1) for i in range(len(words))], k=k))
    docs = [(i, some(random.choice([1, 5, 30, 200]))) for i in range(600)]
    docs += [(600 + i, "w1, W2; w50_w51") for i in range(30)] + [(700, None), (701, ""), (702, "?!"), (703, "w7 " * 5000)]
    queries = [(i, some(random.choice([1, 4, 12]))) for i in range(12)] + [(20, None), (21, "..."), (22, "nowhere"), (23, "w1 w2 w50 w51 w1")]
    table = spark.createDataFrame([(d, t, 5) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    # Small matrices and batches, so that several of each are searched.
    monkeypatch.setattr(lexical_search, "CELLS", 8000)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 9)
    rows = [tuple(r) for r in ranked_search(table, asked).select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs, queries, 10)


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert ranked_search(docs.limit(0), asked).count() == 0 and ranked_search(docs, asked.limit(0)).count() == 0
    assert [r.doc_id for r in ranked_search(docs, asked).orderBy("rank").collect()] == [None, 1]
