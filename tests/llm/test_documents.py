"""Quality, near copies, repeated passages and contamination on small made-up texts."""

import random
import re

import numpy as np
import pytest

from souqstar.llm import contamination, near_copies, quality, repeated_spans

SCHEMA = "doc_id long, text string, kept string, n_removed int"


def prose(rng, sentences=8):
    """Made-up sentences."""
    words = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    return " ".join(" ".join(rng.choices(words, k=rng.randint(6, 14))).capitalize() + "." for _ in range(sentences))


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(texts)], SCHEMA)


def test_text_measures_equal_plain_counts():
    text = "a b c d e f\na b c d e # g\n\n \na b c d e f\nlast é%"
    assert quality.text_measures(text) == (21, 25, 2, 1, 17)
    assert quality.text_measures(None) == quality.text_measures("") == (0, 0, 0, 0, 0)
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.text_measures(" ".join(words))[4] == len(inside)


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [prose(rng) for _ in range(160)]
    bad = [re.sub(r" ", "%% ", prose(rng)) for _ in range(160)]
    docs = frame(spark, [text for pair in zip(good, bad) for text in pair])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(400, 1), (5, None)], "doc_id long, quality int")
    model = quality.train_classifier(docs, labels)
    rows = quality.judge_texts(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([row.kept == (row.doc_id % 2 == 0) for row in rows]) > 0.95
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() < 200


def test_calibration_of_noisy_scores():
    rng = np.random.default_rng(7)
    scores = rng.normal(40, 30, 3000)  # far from what they should be
    good = (rng.random(3000) < 1 / (1 + np.exp(-(0.05 * scores - 1)))).astype(float)

    def loss(slope, offset):
        z = slope * scores + offset
        return np.mean(np.logaddexp(0, z) - good * z)

    slope, offset = quality._calibrate(scores, good, 0.0)
    assert loss(slope, offset) <= loss(1.0, 0.0) and abs(slope - 0.05) < 0.01 and abs(offset + 1) < 0.3
    assert abs(np.mean(1 / (1 + np.exp(-slope * scores - offset))) - good.mean()) < 0.01


def test_quality_of_odd_rows(spark):
    docs = frame(spark, [None, "", "one two", " ".join(map(str, range(50))), "word " * 50_000])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_classifier(docs, labels) is None
    rows = quality.judge_texts(docs, None).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [False, False, False, True, False]
    assert quality.judge_texts(docs.limit(0), None).collect() == []


def brute_groups(points, reach):
    label = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(points):
            for j, q in enumerate(points):
                if (p ^ q).bit_count() <= reach and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("reach", [0, 3, 5])
def test_grouping_equals_brute_force(reach, monkeypatch):
    monkeypatch.setattr(near_copies, "_TILE", 8)
    rng = random.Random(reach)
    centres = [rng.getrandbits(64) for _ in range(12)]
    points = sorted({rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 6))}) for _ in range(150)})
    found = near_copies.group_points(np.array(points, np.uint64), reach)
    assert found.tolist() == brute_groups(points, reach)


@pytest.mark.parametrize("max_bits", [3, 6])
def test_linked_points_across_shards(spark, monkeypatch, max_bits):
    # With 6 bits, fingerprints visit shards beyond a boundary too.
    monkeypatch.setattr(near_copies, "SHARD", 20)
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(60)]
    points = sorted({rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(300)})
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = near_copies.linked_points(spark.createDataFrame([(p,) for p in signed], "point long"), max_bits)
    groups = near_copies.connected_components(links.select("point"), links, "point", "link")
    found = {row.point: row.component for row in groups.collect()}
    label = brute_groups(points, max_bits)
    for i, p in enumerate(signed):
        for j, q in enumerate(signed):
            assert (label[i] == label[j]) == (found.get(p, p) == found.get(q, q))


def test_near_copies_keep_one_of_each(spark):
    rng = random.Random(4)
    text = prose(rng, 60)
    texts = [prose(rng), text, text, text.replace(".", " .", 1), prose(rng), None, "", " ", "two words", "TWO  words"]
    docs = frame(spark, texts)
    rows = {row.doc_id: row for row in near_copies.near_copies(docs).collect()}
    assert [rows[i].component_id for i in range(10)] == [0, 1, 1, 1, 4, 5, 5, 5, 8, 8]
    assert rows[5].fingerprint == "0" * 16
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 4, 5, 8]
    assert near_copies.near_copies(docs.limit(0)).collect() == []


def test_sentences_join_to_the_text():
    rng = random.Random(8)
    for text in [prose(rng), "a " * 100, "x" * 1000, "  Lead. Next\n\nline, " + "word, " * 40, "。！", " \n "]:
        assert "".join(repeated_spans.cut_sentences(text)) == text


def test_repeated_passages_go_and_other_texts_stay(spark):
    rng = random.Random(6)
    passage, own = prose(rng, 7), [prose(rng) for _ in range(4)]
    texts = [
        own[0],
        f"{own[1]} {passage} {own[0][:0]}Tail of its own.",
        f"Words before {passage} {own[2]}",
        own[3],
        own[3],
        None,
        "",
        "Short. Short. Short.",
        "Short. Short. Short.",
    ]
    docs = frame(spark, texts)
    done = repeated_spans.remove_repeats(docs)
    assert done.columns == [*docs.columns[:3], "n_removed"]
    rows = {row.doc_id: row for row in done.collect()}
    unchanged = [0, 1, 3, 5, 6, 7, 8]
    assert [rows[i].text for i in unchanged] == [texts[i] for i in unchanged]
    assert rows[2].text == f"Words before {own[2]}"
    assert rows[4].text == "" and rows[4].n_removed > 0
    assert repeated_spans.remove_repeats(docs.limit(0)).collect() == []


def test_passages_inside_long_sentences_go(spark):
    # Made-up words without marks or capitals, and made-up Chinese characters.
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8))) for _ in range(3000)]
    texts, middles = [], []
    for space, choices in [(" ", words)] * 60 + [("", [chr(c) for c in range(0x4E00, 0x5200)])] * 20:
        some = lambda count: rng.choices(choices, k=count)
        passage = some(51)
        texts += [space.join(some(rng.randint(1, 30)) + passage + some(rng.randint(1, 30))) for _ in range(2)]
        middles.append(space.join(passage[20:31]))
    rows = {row.doc_id: row.text for row in repeated_spans.remove_repeats(frame(spark, texts)).collect()}
    for i, middle in enumerate(middles):
        assert rows[2 * i] == texts[2 * i]
        assert middle not in rows[2 * i + 1]


@pytest.mark.parametrize("text", ["यह एक है। वह दो है॥ हाँ", "یہ ایک ہے۔ وہ دو ہے؟ ہاں", "一。二！三"])
def test_sentence_marks_of_other_scripts(text):
    assert len(repeated_spans.cut_sentences(text)) == 3


def brute_contamination(text, items):
    words, hit, found = contamination.words_of(text), set(), set()
    for item, content in items:
        test = contamination.words_of(content)
        size = min(13, len(test))
        for i in range(len(test) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == test[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), 20 * len(hit) >= len(words) > 0 < len(hit)


@pytest.mark.parametrize("block_length", [1_000_000, 300])
def test_contamination_equals_brute_force(spark, monkeypatch, block_length):
    monkeypatch.setattr(contamination, "BLOCK_LENGTH", block_length)
    rng = random.Random(9)
    letters = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(i, prose(rng, 3)) for i in range(6)] + [(6, letters(16)), (7, "Only THREE words"), (8, ""), (9, None), (6, "a b")]
    texts = [
        None,
        "",
        items[0][1].upper(),
        f"{prose(rng, 30)} {items[1][1]}",
        f"{prose(rng, 90)} only three-words! {items[2][1][:90]}",
        letters(3000),
        prose(rng),
    ]
    docs = frame(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in contamination.find_benchmark(docs, benchmark).collect():
        found = row.n_words, row.n_hit, sorted(row["items"]), row.contaminated
        assert found == brute_contamination(texts[row.row.doc_id], items)
    assert contamination.keep_clean(docs, benchmark).columns == docs.columns
    assert contamination.keep_clean(docs, benchmark.limit(0)).count() == len(texts)
