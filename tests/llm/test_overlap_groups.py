"""Groups by overlap of shingles, against a comparison of all pairs of made-up texts."""

import random

import numpy as np
import pytest

from souqstar.llm import overlap_groups as og

SCHEMA = "doc_id long, text string, point string, size string"


def near_texts(rng, count, words):
    """Texts in families: copies of a text with few words changed, cut off or added."""
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    while len(texts) < count:
        base = rng.choices(vocabulary, k=rng.randint(*words))
        for _ in range(rng.randint(1, 6)):
            text = list(base)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text[: len(text) - rng.randint(0, 2)] or text))
    return texts[:count]


def plain_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        before = list(label)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("load", [og.LOAD, 400])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, load):
    monkeypatch.setattr(og, "LOAD", load)  # small loads spread clusters over many tasks
    rng = random.Random(3)
    texts = near_texts(rng, 150, (1, 30)) + near_texts(rng, 150, (30, 90))
    texts += [None, "", " \n", "One Two", "one  two", "One", texts[3], texts[3].upper()]
    frame = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    got = sorted(tuple(row) for row in og.overlap_groups(frame).collect())
    assert got == plain_groups(texts)


def test_trees_link_what_overlaps():
    rng = random.Random(4)
    sets = [og.shingle_set(text) for text in near_texts(rng, 200, (40, 90))]
    rng.shuffle(sets)
    alone = np.arange(200)
    got = og.link_sets(sets[:120], sets[120:], alone)
    want = alone.copy()
    for i in range(120):
        for j in range(120, 200):
            if og.overlaps(sets[i], sets[j]):
                want[want == max(want[i], want[j])] = min(want[i], want[j])
    assert got.tolist() == want.tolist() and len(set(got.tolist())) < 200


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for size in [*range(10, 60), 200, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
            gone = rng.integers(0, size // 10 + 1)
            b = np.unique(np.concatenate([rng.permutation(a)[gone:], rng.integers(0, 1 << 64, rng.integers(0, 3), np.uint64)]))
            if og.overlaps(a, b) and a.tolist() != b.tolist():
                assert set(og.piece_keys(a).tolist()) & set(og.piece_keys(b).tolist())


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (5, text), (5, text), (7, text + " more"), (7, "something else"), (None, None), (9, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(row) for row in og.overlap_groups(frame).collect()]
    want = [(None, 38, 5), (5, 38, 5), (5, 38, 5), (7, 39, 5), (7, 1, 7), (None, 0, None), (9, 0, 9)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert og.overlap_groups(frame.limit(0)).collect() == []
