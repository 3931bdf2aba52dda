"""Judge the quality of texts by fixed rules and a trained classifier.

The rules count words, symbols, repeated lines and repeated passages, and
reject texts that are very short or mostly repeat themselves. Texts that pass
get a probability of good quality from a logistic regression on hashed n-grams
of words and characters: the features of a text are the buckets its n-grams
fall into, weighted by their share. It is trained on labelled documents and its
scores are calibrated on labelled documents that training left out, so one
fixed threshold means the same for every corpus.

A null or empty text has no words and fails the rules. A repeated row gets the
same result as the first. Without labels of both kinds there is no classifier,
and the rules alone decide.
"""

from __future__ import annotations

from collections import Counter
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.llm.texts import filter_texts, fixed_sample, map_texts, read_documents
from souqstar.sources.tables import read_table

# Words are what lies between blanks, tabs and line ends (ASCII only).
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"

# A text stays if the calibrated probability of good quality is at least this.
KEEP_AT = 0.5

# The classifier is fitted on at most so many labelled documents, none longer
# than so many characters; this bounds what the driver holds to some 100 MB.
TRAINING_ROWS = 4000
TRAINING_LENGTH = 32_000

BUCKETS = 1 << 17
CHARACTERS = 4  # bytes in a character n-gram
_SCALE = 32.0


class Classifier(NamedTuple):
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: str) -> float:
        buckets = ngram_buckets(text)
        score = _SCALE * float(self.weights[buckets].mean()) if len(buckets) else 0.0
        return float(_sigmoid(self.slope * score + self.offset))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all single words, pairs of words and character n-grams."""
    data = text.encode()
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = raw[: max(0, len(raw) - CHARACTERS + 1)].copy()
    for i in range(1, CHARACTERS if len(grams) else 0):
        grams |= raw[i : i + len(grams)] << np.uint32(8 * i)
    words = np.fromiter(map(crc32, data.split()), np.uint32)
    pairs = words[:-1] * np.uint32(0x9E3779B1) ^ words[1:]
    mixed = np.concatenate([grams, words, pairs]) * np.uint32(0x85EBCA6B)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - 17)


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and
    words inside five-word windows that occur more than once."""
    text = text or ""
    data = text.encode()
    words = data.split()
    blanks = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + WINDOW - max(covered, start)
                covered = start + WINDOW
    return len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def fails_rules(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def fit(texts: list[str], good: list[int], epochs: int = 6, held_out: int = 4) -> Classifier | None:
    """Logistic regression by adaptive gradient steps, one text at a time; every
    ``held_out``-th text is kept for the calibration. None without both classes."""
    good = np.asarray(good, float)
    if len(set(good)) < 2:
        return None
    rows = []
    for text in texts:
        buckets, counts = np.unique(ngram_buckets(text), return_counts=True)
        rows.append((buckets, (_SCALE * counts / max(1, counts.sum())).astype(np.float32)))
    weights, seen, bias = np.zeros(BUCKETS, np.float32), np.full(BUCKETS, 1e-4, np.float32), 0.0
    for _ in range(epochs):
        for i, (buckets, shares) in enumerate(rows):
            if i % held_out:
                error = _sigmoid(weights[buckets] @ shares + bias) - good[i]
                step = error * shares
                seen[buckets] += step * step
                weights[buckets] -= 0.1 * step / np.sqrt(seen[buckets])
                bias -= 0.02 * error
    kept = [i for i in range(0, len(rows), held_out)]
    scores = np.array([weights[rows[i][0]] @ rows[i][1] for i in kept])
    return Classifier(weights, *_calibrate(scores, good[kept], bias))


def _calibrate(scores: np.ndarray, good: np.ndarray, bias: float) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton's method with
    steps halved until the loss falls. Targets are pulled in a little, so that separable scores stay finite."""
    slope, offset = 1.0, bias
    if len(set(good)) < 2:
        return slope, offset
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    x = np.stack([scores, np.ones_like(scores)], 1)
    line = np.array([slope, offset])

    def loss(at: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ at).sum() - target @ (x @ at))

    for _ in range(50):
        p = _sigmoid(x @ line)
        curve = x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + 1e-6 * np.eye(2)
        change = np.linalg.solve(curve, x.T @ (p - target))
        while loss(line - change) > loss(line) and np.abs(change).max() > 1e-9:
            change /= 2
        if np.abs(change).max() <= 1e-9:
            break
        line -= change
    return float(line[0]), float(line[1])


def train_classifier(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Fit on the labelled documents whose ids hash lowest, so that the choice
    does not depend on their order or on how the table is stored."""
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = fixed_sample(docs.select("doc_id", "text"), labelled, TRAINING_ROWS)
    rows = rows.where(F.length("text") <= TRAINING_LENGTH).collect()
    rows.sort(key=lambda row: (row.place, row.doc_id, row.text))
    return fit([row.text for row in rows], [int(row.quality > 0) for row in rows])


def _judge(model: Classifier | None):
    def work(texts: list) -> list:
        rows = []
        for text in texts:
            measures = text_measures(text)
            failed = fails_rules(measures[0], measures[4])
            good = model.probability(text) if model and text else None
            rows.append((*measures, failed, good, not failed and (good is None or good >= KEEP_AT)))
        return list(zip(*rows))

    return work


def _keeps(model: Classifier | None):
    judge = _judge(model)
    return lambda texts: judge(texts)[-1]


def judge_texts(docs: DataFrame, model: Classifier | None, id_column: str = "doc_id", text_column: str = "text"):
    """Per row: id, the five measures, ``base_failed`` (by the rules), the
    probability ``good`` and the verdict ``kept``."""
    outputs = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, good double, kept boolean"
    )
    return map_texts(docs, partial(_judge, model), outputs, id_column, text_column)


def keep_good(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The rows of ``docs`` that ``judge_texts`` keeps."""
    return filter_texts(docs, partial(_keeps, model))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for all documents."""
    docs = read_documents(spark, folder)
    return judge_texts(docs, train_classifier(docs, read_table(spark, folder, "labels")))
