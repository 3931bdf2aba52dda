"""Search with ball trees, against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from souqstar.llm import lexical_search as search

TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERMS, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, top):
    bags = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    count = sum(bool(bag) for _, bag in bags)
    total = sum(bag.total() for _, bag in bags)
    having = Counter(term for _, bag in bags for term in bag)
    result = []
    for item, query in queries:
        scores = []
        for doc_id, bag in bags:
            size = 75 + 25 * bag.total() * count // total
            score = 0
            for term in terms_of(query):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * having[term] + 1)))
                    score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * size))
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return result


def made_up(rng, count, words):
    vocabulary = [f"{rng.choice('aXé日1')}{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    return [rng.choice(" ,\n_").join(rng.choices(vocabulary, weights, k=rng.randint(*words))) for _ in range(count)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_LENGTH", 300)  # several blocks
    monkeypatch.setattr(search, "LEAF", 4)
    rng = random.Random(8)
    texts = made_up(rng, 500, (0, 60))
    texts += [None, "", "..", texts[0], texts[0], "x" * 20_000, "word " * 20_000]
    docs = [(1000 - i, text) for i, text in enumerate(texts)]
    queries = list(enumerate([*made_up(rng, 30, (1, 20)), None, "", "nowhere", texts[0], "word X word"]))
    frame = spark.createDataFrame([(*doc, "x", "y") for doc in docs], "doc_id long, text string, score string, terms string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(row) for row in search.search_documents(frame, asked, 7).orderBy("item_id", "rank").collect()]
    assert got == plain_search(docs, queries, 7)


def test_bounds_leave_out_leaves_but_no_result():
    rng = np.random.default_rng(9)
    # Two kinds of documents with different terms.
    columns = np.concatenate([rng.choice(50, 5, False) + 50 * (i % 2) for i in range(2000)])
    values = rng.integers(1, 10**9, len(columns))
    tree = search.BallTree(np.arange(0, len(columns) + 1, 5), columns, values, 100)
    queries = np.zeros((4, 100), np.int64)
    for i, query in enumerate(queries):
        query[rng.choice(50, 3, False) + 50 * (i % 2)] = 1
    best = [[] for _ in queries]
    scored = search.search_tree(tree, np.arange(2000), queries, best, 5)
    assert scored < 0.7 * len(queries) * tree.children.count(None)
    for query, found in zip(queries, best):
        scores = (query[columns] * values).reshape(-1, 5).sum(axis=1)
        assert sorted(score for score, _ in found) == np.sort(scores)[-5:].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "b"), ("q", "b"), (None, "a")], "item_id string, text string")
    assert search.search_documents(docs.limit(0), queries).collect() == []
    assert search.search_documents(docs, queries.limit(0)).collect() == []
    found = search.search_documents(docs, queries).collect()
    assert sorted((row.item_id or "", row["rank"], row.doc_id or 0) for row in found) == [("", 1, 1), ("q", 1, 0), ("q", 1, 0), ("q", 2, 1), ("q", 2, 1)]
