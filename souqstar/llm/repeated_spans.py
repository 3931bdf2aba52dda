"""Remove passages that repeat within or across documents.

Texts are cut into sentences, and every run of several consecutive sentences is
hashed. Hashes are joined over the whole corpus. Of equal runs the first one,
by document id and position, stays; sentences that any other one covers go.

A run has at least ``SENTENCES`` sentences and ``CHARACTERS`` characters, so
short phrases that many texts share stay. From each sentence the shortest such
run forwards and the shortest backwards is taken, so a repeated passage is
covered from its first whole sentence to its last. Passages are often pasted
into the middle of a sentence. A sentence therefore also begins at a word with
a capital letter, and every stretch of ``WORDS`` words in it has a cut: after its
last comma or else after the word whose hash is the smallest. The cuts are thus
the same wherever the passage stands, but for the first and last few words, and
one of ``6 * WORDS`` words always has three whole sentences. In scripts without
spaces each character counts as a word, and so does each part of a very long word.

A null or empty text stays as it is, and so does a text with a null id. Rows
that repeat an id count as one document and are cut alike. A text of which
every sentence goes becomes empty; its row stays. Equal hashes are taken for
equal runs: with 64 bits, chance makes one in a million runs collide only in
corpora of more than ten trillion sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from souqstar.llm.texts import read_documents, release
from souqstar.session import ship_package

SENTENCES = 3
CHARACTERS = 80
WORDS = 8

_stops, _wide_stops = frozenset(".!?…؟۔।॥።။។"), frozenset("。！？｡．")
_commas = frozenset(",;:،؛、，；：､")
# Thai to Burmese, Khmer, Tai, Japanese and Chinese with their marks.
_UNSPACED = (
    r"\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3001-\u312f\u31a0-\u31ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
)
_unspaced = re.compile(f"[{_UNSPACED}]").search
_words = re.compile(r"\s*\S{1,40}\s*").findall
_characters = re.compile(rf"\s*(?:[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,40}})\s*").findall


@lru_cache(1 << 16)
def _code(word: str) -> int:
    """Hash (0 if it ends in a comma) and three bits: the word ends a sentence, has white
    space after it, has a capital letter first."""
    bare = word.strip()
    last, space = bare[-1:], word[len(word.rstrip()) :]
    ends = last in _wide_stops or "\n" in space or bool(space) and last in _stops
    return (0 if last in _commas else crc32(bare.encode())) << 3 | ends << 2 | bool(space) << 1 | bare[:1].isupper()


def cut_sentences(text: str) -> list[str]:
    """Sentences with the white space after them; joined they are ``text``."""
    find = _words if text.isascii() or not _unspaced(text) else _characters
    words = find(text) or [text] * bool(text)
    codes = np.array(list(map(_code, words)), np.int64)
    cut = codes & 4 > 0
    cut[:-1] |= (codes[:-1] & 2 > 0) & (codes[1:] & 1 > 0)
    cut[-1:] = True
    if len(words) >= WORDS:
        # Of equal words in a stretch the last one counts as the smallest.
        ranks = (codes >> 3 << 31) - np.arange(len(words))
        count, sentence = len(words) - WORDS + 1, np.cumsum(cut) - cut
        least = np.minimum.reduce([ranks[i : i + count] for i in range(WORDS)])
        cut[-least[sentence[:count] == sentence[WORDS - 1 :]] & 0x7FFFFFFF] = True
    ends = [0, *(np.flatnonzero(cut) + 1).tolist()]
    return ["".join(words[start:end]) for start, end in zip(ends, ends[1:])]


def sentence_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """Hash, first sentence and sentence after the last, of each run. White space
    between words does not matter."""
    words = [b" ".join(sentence.encode().split()) for sentence in cut_sentences(text)]
    ends = [0]
    for sentence in words:
        ends.append(ends[-1] + len(sentence))
    runs, stop, start = set(), 0, 0
    for i in range(len(words)):
        # Forwards from sentence i, and backwards from it.
        while stop <= len(words) and (stop - i < SENTENCES or ends[stop] - ends[i] < CHARACTERS):
            stop += 1
        if stop <= len(words):
            runs.add((i, stop))
        while i + 1 - (start + 1) >= SENTENCES and ends[i + 1] - ends[start + 1] >= CHARACTERS:
            start += 1
        if i + 1 - start >= SENTENCES and ends[i + 1] - ends[start] >= CHARACTERS:
            runs.add((start, i + 1))
    for start, stop in runs:
        yield xxh64_intdigest(b" ".join(words[start:stop])), start, stop


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            ids, texts = batch.slice(start, 500).columns
            found = [list(sentence_runs(text)) for text in texts.to_pylist()]
            rows = np.repeat(np.arange(len(found)), list(map(len, found)))
            flat = np.array([run for runs in found for run in runs], np.uint64).reshape(-1, 3)
            span = flat[:, 1] << np.uint64(32) | flat[:, 2]
            columns = [ids.take(pa.array(rows)), pa.array(flat[:, 0].view(np.int64)), pa.array(span.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "span"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: all runs of the document of which an equal one
    comes earlier. A span is the number of its first sentence times 2**32 plus the
    number of the sentence after its last."""
    ship_package(docs.sparkSession)
    rows = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    runs = rows.mapInArrow(_runs, T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("run long, span long")]))
    place = F.struct("doc_id", "span")
    # One shuffle, so that texts are cut once.
    first = F.first(place).over(Window.partitionBy("run").orderBy("doc_id", "span"))
    later = runs.withColumn("first", first).where(F.col("first") < place)
    return later.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def _remove(text: str | None, spans: list[int] | None) -> tuple[str | None, int]:
    if not text or not spans:
        return text, 0
    sentences = cut_sentences(text)
    gone = set()
    for span in spans:
        gone.update(range(span >> 32, span & 0xFFFFFFFF))
    return "".join(sentence for i, sentence in enumerate(sentences) if i not in gone), len(gone)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            *names, spans = part.schema.names
            done = list(map(_remove, part.column("text").to_pylist(), part.column(spans).to_pylist()))
            columns = {name: part.column(name) for name in names}
            columns["text"] = pa.array([text for text, _ in done], pa.string())
            columns["n_removed"] = pa.array([count for _, count in done], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` (``doc_id``, ``text`` and any others) with
    shortened texts, and ``n_removed``, the number of sentences removed. If
    ``docs`` has a column of that name, the new one replaces it."""
    docs = docs.drop("n_removed")
    spans = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    marked = docs.join(repeated_spans(docs).withColumnRenamed("spans", spans), "doc_id", "left")
    return marked.select(*docs.columns, spans).mapInArrow(_cut, T.StructType([*docs.schema, T.StructField("n_removed", T.LongType())]))


def document_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeats(read_documents(spark, folder)).select("doc_id", "text", "n_removed")
