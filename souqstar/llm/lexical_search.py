"""Find the documents that match queries best by their terms.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A to Z
in lower case. A term weighs more the fewer documents have it. Within a document its
occurrences count less and less, and less in long documents. The score is the inner
product of the query's term counts with the document's term scores, in integers.

The search is exact and uses ball trees of sparse vectors. A node has the mean of its
documents and radii, the greatest distances of a document from it. Terms are dealt into
groups with a radius each, since a query has terms in few of them. Mean and radii
bound the score of all documents below the node; the bound is rounded upwards by more
than floating-point errors can amount to. For each query the node with the highest
bound is opened first. Leaves are scored in integers. Once the best bound is below
the last score that still counts, the rest of the tree is left out.

Documents are indexed once, as hashes of their terms with counts. Each task builds
trees over some thousand documents at a time and returns its best documents. Queries
are taken in blocks of bounded size, many of them in one pass over the index.

A null text has no terms. Documents without a common term are not found. Repeated
documents and queries are each treated by themselves. Among equal scores a null id
comes first. Equal 64-bit hashes are taken for equal terms.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from souqstar.llm.contamination import words_of
from souqstar.llm.texts import map_texts, read_documents, stored
from souqstar.session import ship_package
from souqstar.sources.tables import read_table

TOP = 20

# Characters of queries in one pass over the index, and in one block of it.
PASS_LENGTH, BLOCK_LENGTH = 10_000_000, 100_000
# Documents in a tree and in a leaf, and groups of terms with a radius of their own.
TREE, LEAF, GROUPS = 4096, 32, 256
_NULL = -(1 << 63)


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms, and how often each occurs."""
    counts = Counter(words_of(text))
    return np.fromiter(map(xxh64_intdigest, counts), np.uint64, len(counts)), np.fromiter(counts.values(), np.uint32, len(counts))


def _index(texts: list) -> list:
    found = list(map(term_counts, texts))
    return [
        [int(counts.sum()) for _, counts in found],
        [terms.tobytes() for terms, _ in found],
        [counts.tobytes() for _, counts in found],
    ]


def index_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``length`` (terms with repeats), ``terms`` and ``counts`` of each row, stored."""
    return stored(map_texts(docs, lambda: _index, "length long, terms binary, counts binary"), "term-index")


class Block:
    """Some queries: their terms, the weights of these, and how often each query has each."""

    def __init__(self, queries: list[tuple[int, str]]):
        self.items = [item for item, _ in queries]
        found = [term_counts(text) for _, text in queries]
        self.terms = np.unique(np.concatenate([terms for terms, _ in found]))
        self.queries = np.zeros((len(found), len(self.terms)), np.int64)
        for row, (terms, counts) in zip(self.queries, found):
            row[np.searchsorted(self.terms, terms)] = counts
        self.weights = np.zeros(len(self.terms), np.int64)


def _group_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the columns of each group of terms."""
    padded = np.zeros((len(values), -(-values.shape[1] // GROUPS) * GROUPS))
    padded[:, : values.shape[1]] = values
    return padded.reshape(len(values), -1, GROUPS).sum(axis=1)


class BallTree:
    """A tree over documents given by ``offsets`` into ``columns`` and ``values``."""

    def __init__(self, offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.offsets, self.columns, self.values, self.width = offsets, columns, values, width
        self.means, self.radii, self.children, self.leaves = [], [], [], []
        self._build(np.arange(len(offsets) - 1))
        self.means, self.radii = np.array(self.means), np.array(self.radii)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of ``docs``, and where each document's begin among them."""
        lengths = self.offsets[docs + 1] - self.offsets[docs]
        starts = np.cumsum(lengths) - lengths
        return np.repeat(self.offsets[docs] - starts, lengths) + np.arange(lengths.sum()), starts

    def _build(self, docs: np.ndarray) -> int:
        at, starts = self.entries(docs)
        columns, values = self.columns[at], self.values[at].astype(float)
        rows = np.repeat(np.arange(len(docs)), np.diff(starts, append=len(at)))
        mean = np.bincount(columns, values, self.width) / len(docs)
        # Squares of distances by group: first as if the document had no terms, then corrected.
        center = _group_sums(mean[None] ** 2)
        own = np.bincount(rows * GROUPS + columns % GROUPS, values**2, len(docs) * GROUPS).reshape(-1, GROUPS)
        cross = np.bincount(rows * GROUPS + columns % GROUPS, values * mean[columns], len(docs) * GROUPS).reshape(-1, GROUPS)
        squares = np.maximum(center + own - 2 * cross, 0) + 1e-12 * (center + own)
        number = len(self.means)
        self.means.append(mean)
        self.radii.append(np.sqrt(squares.max(axis=0)))
        self.children.append(None)
        self.leaves.append(docs)
        if len(docs) > LEAF:
            # Halve along the line from the mean to the document farthest from it.
            far = squares.sum(axis=1).argmax()
            line = np.bincount(columns[rows == far], values[rows == far], self.width) - mean
            order = np.argsort(np.bincount(rows, values * line[columns], len(docs)), kind="stable")
            self.children[number] = [self._build(docs[half]) for half in np.array_split(order, 2)]
        return number

    def scores(self, number: int, query: np.ndarray) -> np.ndarray:
        at, starts = self.entries(self.leaves[number])
        return np.add.reduceat(query[self.columns[at]] * self.values[at], starts)


def search_tree(tree: BallTree, ids: np.ndarray, queries: np.ndarray, best: list[list[tuple[int, int]]], top: int) -> int:
    """Put the documents of ``tree`` that belong there into ``best``: for each query a heap
    of scores and negated ids. Returns the number of leaves scored."""
    lengths = np.sqrt(_group_sums(queries.astype(float) ** 2))
    bounds = tree.means @ queries.T.astype(float) + tree.radii @ lengths.T
    bounds = (bounds * (1 + 1e-9) + 1).T
    scored = 0
    for query, bound, found in zip(queries, bounds.tolist(), best):
        todo = [(-bound[0], 0)]
        while todo and (len(found) < top or -todo[0][0] >= found[0][0]):
            _, number = heapq.heappop(todo)
            if tree.children[number]:
                for child in tree.children[number]:
                    heapq.heappush(todo, (-bound[child], child))
                continue
            scores = tree.scores(number, query)
            scored += 1
            least = found[0][0] if len(found) == top else 1
            for i in np.flatnonzero(scores >= max(least, 1)).tolist():
                # Ids are negated so that of equal scores the greatest id goes first.
                entry = int(scores[i]), ~int(ids[tree.leaves[number][i]])
                if len(found) < top:
                    heapq.heappush(found, entry)
                else:
                    heapq.heappushpop(found, entry)
    return scored


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids, lengths, places, terms and counts of some thousand documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TREE):
            part = batch.slice(start, TREE)
            ids = np.array([_NULL if x is None else x for x in part.column("doc_id").to_pylist()], np.int64)
            terms, counts = (part.column(name).to_pylist() for name in ("terms", "counts"))
            rows = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in counts])
            yield ids, part.column("length").to_numpy(), rows, np.frombuffer(b"".join(terms), np.uint64), np.frombuffer(b"".join(counts), np.uint32)


def _find(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are in the sorted ``vocabulary``, and their places in it."""
    places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[places] == terms)
    return known, places[known]


def _count(vocabulary: np.ndarray):
    """Number of documents with each term, from one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for _, _, _, terms, _ in _parts(batches):
            total += np.bincount(_find(vocabulary, terms)[1], minlength=len(total))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "documents"])

    return run


def _search(blocks: list[Block], count: int, length: int, top: int):
    """The best documents of one task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[[] for _ in block.items] for block in blocks]
        for ids, lengths, rows, terms, counts in _parts(batches):
            size = 75 + 25 * lengths * count // length
            for block, found in zip(blocks, best):
                known, columns = _find(block.terms, terms)
                if not len(known):
                    continue
                times = counts[known].astype(np.int64)
                values = block.weights[columns] * (1_000_000_000 * times // (1000 * times + 12 * size[rows[known]]))
                docs, starts = np.unique(rows[known], return_index=True)
                tree = BallTree(np.append(starts, len(known)), columns, values, len(block.terms))
                search_tree(tree, ids[docs], block.queries, found, top)
        for block, found in zip(blocks, best):
            made = [(item, ~key, score) for item, entries in zip(block.items, found) for score, key in entries]
            items, keys, scores = zip(*made) if made else ((), (), ())
            columns = [pa.array(items, pa.int64()), pa.array([None if x == _NULL else x for x in keys], pa.int64()), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return run


def _blocks(queries: list[tuple[int, str]]) -> list[Block]:
    blocks, some, length = [], [], 0
    for item, text in queries:
        if some and length + len(text) > BLOCK_LENGTH:
            blocks.append(Block(some))
            some, length = [], 0
        some.append((item, text))
        length += len(text)
    return [*blocks, Block(some)] if some else blocks


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each row of ``queries`` (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores rank by id."""
    spark = docs.sparkSession
    ship_package(spark)
    index = index_documents(docs.select(F.col("doc_id").cast("long"), "text"))
    count, length = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    items = queries.where("text is not null").select("item_id", "text")
    passes = 1 + int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_LENGTH
    results = []
    for number in range(passes if count else 0):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        blocks = _blocks([(i, row.text) for i, row in enumerate(rows)])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(block.terms for block in blocks)]))
        if not len(vocabulary):
            continue
        having = np.zeros(len(vocabulary), np.int64)
        counted = index.mapInArrow(_count(vocabulary), "place long, documents long").groupBy("place").agg(F.sum("documents"))
        for place, documents in counted.collect():  # at most one row for each term of the queries
            having[place] = documents
        for block in blocks:
            with_term = having[np.searchsorted(vocabulary, block.terms)].tolist()
            block.weights[:] = [math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in with_term]
        found = index.mapInArrow(_search(blocks, count, length, top), "item long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(found.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    nothing = items.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, results) if results else nothing


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
