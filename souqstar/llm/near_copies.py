"""Find near copies of texts by fingerprints that differ in few bits.

A fingerprint (SimHash) has one bit for each bit position of the hashes of a
text's word shingles: the value that most of them have there. Texts are linked
if their fingerprints differ in at most ``MAX_BITS`` bits, and linked texts,
directly or through others, form a group.

Pairs are found with vantage-point trees. A node holds a vantage point and a
radius; fingerprints within the radius go one way, the others the other way.
By the triangle inequality a branch can hold partners of a fingerprint only if
the fingerprint's distance to the vantage point is within ``reach`` of the
radius. The leaves of a tree are the shards of the distributed search, and a
fingerprint visits each shard that its reach overlaps.

On all 64 bits nearly every fingerprint lies close to every boundary, and a tree
prunes little. So the bits are cut into blocks, with a tree for each: two
fingerprints that differ in b bits differ in at most b / blocks bits of some
block, and that is the reach there. With 3 bits and 4 blocks it is 0, and each
fingerprint visits one shard a tree. Within a shard, a second tree over
all 64 bits finds the pairs exactly.

Equal fingerprints are one point of the trees, whatever their number, and a
shard returns its groups, not their pairs. A null or empty text has the
fingerprint 0 and is linked like any other. Rows with a null id form no group
of their own: they count as copies of the smallest id with a linked fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from souqstar.llm.texts import map_texts, read_documents, stored
from souqstar.operators.components import connected_components

SHINGLE = 3
MAX_BITS = 3
BLOCKS = 4
SEED = 42

# Fingerprints in a shard, where the data allow, and the most that the driver
# gets to build the trees from.
SHARD = 4000
SAMPLE = 400_000
# Fingerprints compared at once, each with each.
_TILE = 512


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    words = (text or "").encode().lower().split()
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8") if words else np.zeros(1, "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    return lambda texts: [[fingerprint(text, shingle) for text in texts]]


class Tree:
    """A vantage-point tree over one block of bits (``mask``). Leaves are
    numbered by the path to them: 1, then one bit for each step."""

    def __init__(self, mask: int, reach: int, sample: np.ndarray, leaf: int):
        self.mask, self.reach = np.uint64(mask), reach
        self.nodes: dict[int, tuple[np.uint64, int]] = {}
        self._build(1, sample & self.mask, leaf)

    def _build(self, number: int, points: np.ndarray, leaf: int) -> None:
        if len(points) <= leaf or number >> 40:
            return
        # Of a few points the one with the most even split.
        best = None
        for vantage in points[:: max(1, len(points) // 5)][:5]:
            distances = np.bitwise_count(points ^ vantage)
            radius = int(np.median(distances))
            for r in (radius - 1, radius):
                uneven = abs(2 * int((distances <= r).sum()) - len(points))
                if uneven < len(points) and (best is None or uneven < best[0]):
                    best = uneven, vantage, r, distances <= r
        if best:
            _, vantage, radius, near = best
            self.nodes[number] = vantage, radius
            self._build(2 * number, points[near], leaf)
            self._build(2 * number + 1, points[~near], leaf)

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the positions of the points that visit them."""
        block, todo = points & self.mask, [(1, np.arange(len(points)))]
        while todo:
            number, rows = todo.pop()
            if number not in self.nodes:
                yield number, rows
            elif len(rows):
                vantage, radius = self.nodes[number]
                distances = np.bitwise_count(block[rows] ^ vantage).astype(np.int16)
                todo.append((2 * number, rows[distances - self.reach <= radius]))
                todo.append((2 * number + 1, rows[distances + self.reach > radius]))


def group_points(points: np.ndarray, reach: int) -> np.ndarray:
    """For each of the distinct ``points`` the position of its group's first
    member, where points at most ``reach`` bits apart are in one group."""
    parent = list(range(len(points)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        near = np.bitwise_count(points[a][:, None] ^ points[b]) <= reach
        rows, columns = near.nonzero()
        if a is b and len(rows) == len(a):
            return
        # Each column is joined to its first row, and the rows that share a column.
        first = near.argmax(axis=0)[columns]
        joined = np.unique(first * len(a) + rows)
        some, at = np.unique(columns, return_index=True)
        for x, y in [
            *zip(a[joined // len(a)].tolist(), a[joined % len(a)].tolist()),
            *zip(b[some].tolist(), a[first[at]].tolist()),
        ]:
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)

    todo = [(np.arange(len(points)),) * 2]
    while todo:
        a, b = todo.pop()
        if not len(a) or not len(b):
            continue
        if len(a) <= _TILE and len(b) <= _TILE:
            compare(a, b)
            continue
        longer = a if len(a) >= len(b) else b
        vantage = points[longer[len(longer) // 2]]
        to_a = np.bitwise_count(points[a] ^ vantage).astype(np.int16)
        to_b = to_a if a is b else np.bitwise_count(points[b] ^ vantage).astype(np.int16)
        to_longer = to_a if longer is a else to_b
        radius = int(np.median(to_longer))
        if radius == to_longer.max():
            radius -= 1
        if radius < to_longer.min():  # all at one distance: halve by position
            half = len(longer) // 2
            parts = [longer[:half], longer[half:]]
            if a is b:
                todo += [(parts[0], parts[0]), (parts[1], parts[1]), (parts[0], parts[1])]
            else:
                todo += [(part, b) if longer is a else (a, part) for part in parts]
        elif a is b:
            near, far = a[to_a <= radius], a[to_a > radius]
            todo += [(near, near), (far, far)]
            todo.append((a[(to_a <= radius) & (to_a > radius - reach)], a[(to_a > radius) & (to_a <= radius + reach)]))
        else:
            # Partners of a point lie within reach of its distance.
            if longer is a:
                todo += [(a[to_a <= radius], b[to_b <= radius + reach]), (a[to_a > radius], b[to_b > radius - reach])]
            else:
                todo += [(a[to_a <= radius + reach], b[to_b <= radius]), (a[to_a > radius - reach], b[to_b > radius])]
    return np.array([root(i) for i in range(len(points))], np.int64)


def _route(trees: list[Tree]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for block, tree in enumerate(trees):
                for number, rows in tree.shards(points):
                    shard = np.full(len(rows), number * len(trees) + block, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(points[rows].view(np.int64))], ["shard", "point"])

    return run


def _group(reach: int):
    def run(table: pa.Table) -> pa.Table:
        points = table.column("point").to_numpy().view(np.uint64)
        first = group_points(points, reach)
        linked = np.bincount(first, minlength=len(points))[first] > 1
        shard = table.column("shard").to_numpy()[linked]
        return pa.table({"shard": shard, "first": points[first[linked]].view(np.int64), "point": points[linked].view(np.int64)})

    return run


def linked_points(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of linked fingerprints, one row per shard and member: ``link``
    (shard and first member) and ``point``. ``points`` has the distinct
    fingerprints in column ``point``."""
    total = points.count()
    shards = 1 + total // SHARD
    every = max(1, total // min(SAMPLE, 16 * shards))
    rows = points.where(F.pmod(F.xxhash64("point"), F.lit(every)) == 0).limit(2 * SAMPLE).collect()
    sample = np.array([row.point for row in rows], np.int64).view(np.uint64)
    width = 64 // BLOCKS
    leaf = max(1, len(sample) // shards)
    trees = [Tree(((1 << width) - 1) << (width * i), max_bits // BLOCKS, sample, leaf) for i in range(BLOCKS)]
    routed = points.mapInArrow(_route(trees), "shard long, point long")
    groups = routed.groupBy("shard").applyInArrow(_group(max_bits), "shard long, first long, point long")
    return groups.select(F.struct("shard", "first").alias("link"), "point")


def near_copies(
    docs: DataFrame,
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id of its group."""
    made = stored(map_texts(docs, partial(_fingerprints, shingle), "point long", id_column, text_column), "fingerprints")
    points = stored(made.groupBy("point").agg(F.min(id_column).alias("smallest")), "points")
    links = stored(linked_points(points.select("point"), max_bits), "links")
    groups = connected_components(links.select("point"), links, "point", "link")
    smallest = groups.join(points, "point").groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = groups.join(smallest, "component").select("point", "component_id")
    roots = points.join(known, "point", "left").select("point", F.coalesce("component_id", "smallest").alias("component_id"))
    return made.join(roots, "point").select(
        id_column, F.lpad(F.lower(F.hex("point")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without those whose ``doc_id`` is not the smallest of
    its group. Rows with the same id stay or go together."""
    groups = near_copies(docs, shingle, max_bits)
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_documents(spark, folder))
