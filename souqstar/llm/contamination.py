"""Find benchmark texts inside training documents.

Every run of ``WINDOW`` words of a benchmark item is a test string, searched for
in all documents with the Wu-Manber method, on words instead of characters. The
search looks at the block of words that would end a test string. A table tells
how far that block lies from the end of any test string, and the search skips
as many words; a block in no test string skips almost a whole window. A block
that ends test strings selects them from a bucket, and comparing all their words
confirms an occurrence.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII; the letters A to Z count as lower case. An item of fewer words is one
test string. A document is contaminated if words inside occurrences make up at
least 5 percent of its words.

A null or empty text has no words. Repeated rows get equal results. Benchmark
rows that repeat an id count as one item; a row with a null id counts for the
words hit but is not listed. The benchmark is searched for in blocks of bounded
size, so it may be larger than memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souqstar.llm.texts import kept, read_documents, stored
from souqstar.session import ship_package
from souqstar.sources.tables import read_table

WINDOW = 13
SHARE = 20  # contaminated from one word hit in so many
BLOCK_LENGTH = 1_000_000  # characters of benchmark text searched for at once

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


class Search:
    """Wu-Manber tables for test strings of one length, in words."""

    def __init__(self, length: int, strings: dict[tuple[bytes, ...], set]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, list] = {}
        for string, items in strings.items():
            for end in range(self.block, length + 1):
                key = string[end - self.block : end]
                self.shifts[key] = min(length - end, self.shifts.get(key, self.far))
            self.buckets.setdefault(key, []).append((list(string), items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence, in order, with the items that have the string."""
        end, length, block, far, shifts = self.length, self.length, self.block, self.far, self.shifts
        while end <= len(words):
            key = tuple(words[end - block : end])
            shift = shifts.get(key, far)
            if not shift:
                window = words[end - length : end]
                for string, items in self.buckets[key]:
                    if string == window:
                        yield end - length, items
            end += shift or 1


def _searches(items: tuple[tuple[str | None, str], ...]) -> list[Search]:
    strings: dict[int, dict] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(WINDOW, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            strings.setdefault(length, {}).setdefault(words[start : start + length], set()).add(item)
    return [Search(length, found) for length, found in strings.items()]


def _search(items: tuple):
    """Adds what one block of the benchmark has in common with the texts."""

    def one(text: str | None, spans: list, found: list) -> tuple[int, list, list]:
        words, spans, found = words_of(text), list(spans), set(found)
        for search in kept(_searches, items):
            for start, ids in search.occurrences(words):
                if spans and spans[-1] >> 32 <= start <= spans[-1] & 0xFFFFFFFF:
                    spans[-1] = spans[-1] >> 32 << 32 | max(spans[-1] & 0xFFFFFFFF, start + search.length)
                else:
                    spans.append(start << 32 | start + search.length)
                found |= ids
        return len(words), spans, sorted(found - {None})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                part = whole.slice(start, 500)
                texts, spans, found = (part.column(name).to_pylist() for name in ("text", "spans", "items"))
                done = list(zip(*map(one, texts, spans, found)))
                types = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("text"), *map(pa.array, done, types)], part.schema.names
                )

    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row of ``docs``: ``row``, a struct of the columns ``keep`` (by default all but
    the text), ``text``, ``n_words``, ``n_hit`` (words inside occurrences), ``items`` (ids, as
    strings, of the items with occurring test strings) and ``contaminated``."""
    ship_package(docs.sparkSession)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_LENGTH
    found = docs.select(
        F.struct(*(keep or [c for c in docs.columns if c != "text"])).alias("row"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for block in range(blocks):
        if block:
            found = stored(found, "searched")  # a pass of its own for each block
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = found.mapInArrow(_search(tuple((row.item_id, row.text) for row in rows)), schema)
    return _summary(found)


def _summary(found: DataFrame) -> DataFrame:
    # Spans of different lengths or blocks may overlap: in order of their starts,
    # each adds the words beyond the end of all before it.
    ends = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda total, span: F.struct(
            F.greatest(total["end"], span.bitwiseAND(0xFFFFFFFF)).alias("end"),
            (
                total["hit"]
                + F.greatest(
                    F.lit(0).cast("long"),
                    span.bitwiseAND(0xFFFFFFFF) - F.greatest(total["end"], F.shiftright(span, 32)),
                )
            ).alias("hit"),
        ),
        lambda total: total["hit"],
    )
    counted = found.select("row", "text", "n_words", ends.alias("n_hit"), "items")
    return counted.withColumn("contaminated", F.expr(f"n_hit > 0 and {SHARE} * n_hit >= n_words"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that are not contaminated."""
    return find_benchmark(docs, benchmark).where("not contaminated").select("row.*", "text").select(docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents, with a digest of the items found."""
    found = find_benchmark(read_documents(spark, folder), read_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        "contaminated",
    )
