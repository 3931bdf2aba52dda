"""Group documents whose sets of word shingles overlap almost fully.

Two documents are linked if the common part of their sets makes up at least
``SHARE`` percent of the union; linked documents, directly or through others, form
a group. A set holds the distinct shingles of ``SHINGLE`` words, or the whole
sequence if there are fewer words. Documents without words have an empty set and
are linked with nothing.

Sets are compared with signature trees. A leaf is one set. It holds its size, and a
bitmap with the bits that its shingles hash to. A node above holds the bitmaps of
its children combined with OR, and the range of their sizes. For two nodes the bits
in common, plus the most shingles that share a bit with others, bound the overlap
of any two sets below them. A traversal of two trees at once drops pairs of nodes
whose bound is too small, and pairs whose sets are all in one group already. Sets
that meet at the leaves are compared exactly.

What to compare comes from a join over the whole corpus. If two sets are linked, few
shingles lie in one of them only. So the hash range is cut into more pieces than
that, for each range of sizes, and linked sets are equal in some piece that is not
empty. Documents that are equal in a piece, directly or through others, form a
cluster, and each cluster gets its trees. Copies count as one set throughout. A
large cluster is spread over many tasks: first all its sets are compared with a
fixed share of them, then those that this leaves outside of the largest group with
all others.

A null text has no words. Repeated rows are copies. Rows with a null id count as
copies of the smallest id in their group. Only id and text are read, so other
columns may have any names. Equal 64-bit hashes are taken for equal shingles.
"""

from __future__ import annotations

from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from souqstar.llm.texts import map_texts, read_documents, stored
from souqstar.operators.components import connected_components
from souqstar.session import ship_package

SHINGLE = 3
SHARE = 90

# Shingles of the sets on either side of a comparison in one task.
LOAD = 1_000_000
# Children of a node, and pairs of nodes looked at together.
FANOUT = 8
PAIRS = 4096
# Pieces that may be empty in both of two linked sets.
SPARE = 1


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles."""
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE:
        words = [b" ".join(words)] if words else []
    else:
        words = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE))))
    return np.unique(np.fromiter(map(xxh64_intdigest, words), np.uint64))


@cache
def _size_ranges(size: int) -> list[tuple[int, int]]:
    """Number and greatest size of the two ranges that a set of this size is in. Each
    range overlaps the next one, so that sets that can be linked share one."""
    number, end, after = 0, 0, 1
    while end < size:
        number, end, after = number + 1, after, max(after + 1, after * 100 // SHARE)
    return [(number, end), (number + 1, after)]


def piece_keys(hashes: np.ndarray) -> np.ndarray:
    """A key for each piece of the set, for each range of sizes it is in."""
    keys = [np.zeros(0, np.uint64)]
    for number, most in _size_ranges(len(hashes)):
        # Of two linked sets of at most this size, so many shingles lie in one only.
        apart = 2 * most * (100 - SHARE) // (100 + SHARE)
        if not apart:  # only copies are linked
            continue
        pieces = apart + 1 + SPARE
        borders = np.arange(pieces, dtype=np.uint64) * np.uint64((1 << 64) // pieces)
        starts = np.searchsorted(hashes, borders)
        filled = np.diff(starts, append=len(hashes)) > 0
        sums = np.add.reduceat(hashes, starts[filled])
        names = np.flatnonzero(filled).astype(np.uint64) << np.uint64(20) | np.uint64(number)
        mixed = (sums ^ (sums >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + names * np.uint64(0xBF58476D1CE4E5B9)
        keys.append(mixed ^ (mixed >> np.uint64(32)))
        if pieces - filled.sum() > SPARE:  # sets with many empty pieces meet by themselves
            keys.append(np.array([number], np.uint64))
    return np.concatenate(keys)


def set_digest(hashes: np.ndarray) -> int:
    return int(np.uint64(xxh64_intdigest(hashes.tobytes())).view(np.int64))


def _describe(texts: list) -> list:
    sizes, digests, keys = [], [], []
    for text in texts:
        hashes = shingle_set(text)
        sizes.append(len(hashes))
        digests.append(set_digest(hashes))
        keys.append(piece_keys(hashes).view(np.int64))
    return [sizes, digests, keys]


class SignatureTree:
    """Bitmaps, sizes and bit collisions of sets (leaves) and of the nodes above."""

    def __init__(self, sets: list[np.ndarray], width: int):
        bits = np.zeros((len(sets), width // 8), np.uint8)
        sizes = np.array(list(map(len, sets)), np.int64)
        rows = np.repeat(np.arange(len(sets)), sizes)
        places = (np.concatenate(sets) & np.uint64(width - 1)).astype(np.int64)
        np.bitwise_or.at(bits, (rows, places >> 3), (1 << (places & 7)).astype(np.uint8))
        bits = bits.view(np.uint64)
        shared = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, shared)]
        while len(bits) > 1:
            bits, least, most, shared = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            bits = np.bitwise_or.reduceat(bits, starts)
            self.levels.append(
                (bits, np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts), np.maximum.reduceat(shared, starts))
            )


def _may_link(a: tuple, b: tuple, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Whether any sets below the nodes ``rows`` of a level and ``columns`` of another can be linked."""
    (bits, least, most, shared), (bits2, least2, most2, shared2) = a, b
    overlap = np.bitwise_count(bits[rows] & bits2[columns]).sum(axis=1, dtype=np.int64)
    overlap += np.minimum(shared[rows], shared2[columns])
    overlap = np.minimum(overlap, np.minimum(most[rows], most2[columns]))
    # With an overlap of x, the union has at least least + least2 - x shingles.
    enough = (100 + SHARE) * overlap >= SHARE * (least[rows] + least2[columns])
    return enough & (100 * overlap >= SHARE * np.maximum(least[rows], least2[columns]))


def overlaps(a: np.ndarray, b: np.ndarray) -> bool:
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * common >= SHARE * (len(a) + len(b) - common)


def link_sets(sets: list[np.ndarray], others: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
    """Groups of ``sets`` followed by ``others``, after linking each of ``sets`` with each
    of ``others``. ``groups`` are those known before; sets of one group are not compared."""
    groups, count = groups.copy(), len(sets)
    if not count or not others:
        return groups
    width = max(64, 1 << (4 * sum(map(len, [*sets, *others])) // (count + len(others))).bit_length())
    trees = [SignatureTree(side, width).levels for side in (sets, others)]
    top = max(map(len, trees)) - 1
    for levels in trees:
        levels += [levels[-1]] * (top + 1 - len(levels))
    todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, rows, columns = todo.pop()
        span = FANOUT**level
        may = _may_link(trees[0][level], trees[1][level], rows, columns)
        # Nodes whose sets are all in the same group have nothing to add.
        one, two = groups[:count], groups[count:]
        starts = [np.arange(0, len(side), span) for side in (one, two)]
        least, most = (np.minimum.reduceat(one, starts[0]), np.maximum.reduceat(one, starts[0]))
        least2, most2 = (np.minimum.reduceat(two, starts[1]), np.maximum.reduceat(two, starts[1]))
        same = (np.minimum(least[rows], least2[columns]) == np.maximum(most[rows], most2[columns]))
        rows, columns = rows[may & ~same], columns[may & ~same]
        if level:
            ways = np.arange(FANOUT)
            below = np.broadcast_arrays(
                (rows[:, None] * FANOUT + ways)[:, :, None], (columns[:, None] * FANOUT + ways)[:, None, :]
            )
            rows, columns = (side.reshape(-1) for side in below)
            sizes = [len(levels[level - 1][1]) for levels in trees]
            inside = (rows < sizes[0]) & (columns < sizes[1])
            rows, columns = rows[inside], columns[inside]
            todo += [(level - 1, rows[i : i + PAIRS], columns[i : i + PAIRS]) for i in range(0, len(rows), PAIRS)]
            continue
        for i, j in zip(rows.tolist(), columns.tolist()):
            x, y = groups[i], groups[count + j]
            if x != y and overlaps(sets[i], others[j]):
                groups[groups == max(x, y)] = min(x, y)
    return groups


def _link(table: pa.Table) -> pa.Table:
    """Links between the sets of one task: each set with the first one of its group."""
    points, known, left, right = (table.column(name).to_numpy() for name in ("point", "known", "left", "right"))
    sets = [shingle_set(text) for text in table.column("text").to_pylist()]
    # Other texts may have the id of the one meant.
    rows = np.array([i for i, s in enumerate(sets) if set_digest(s) == points[i]], np.int64)
    # Similar sets next to each other make tight nodes.
    rows = rows[np.lexsort(([len(sets[i]) for i in rows], [sets[i][0] for i in rows]))]
    sides = rows[left[rows]], rows[right[rows]]
    both = np.concatenate(sides)
    groups = link_sets(*([sets[i] for i in side] for side in sides), np.unique(known[both], return_inverse=True)[1])
    _, start, place = np.unique(groups, return_index=True, return_inverse=True)
    found = pa.table({"first": points[both][start[place]], "point": points[both]})
    return found.filter(pc.not_equal(found["first"], found["point"]))


def _compare(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``first``, ``point``) between the ``left`` members of each cluster and all
    its members. Both sides are dealt over a grid of tasks, so that each task gets
    about ``LOAD`` shingles of either."""
    load = F.sum(F.when(F.col("left"), F.col("size")).otherwise(0)), F.sum("size")
    grids = members.groupBy("cluster").agg(*((1 + F.floor(x / LOAD)).alias(name) for x, name in zip(load, ("rows", "columns"))))
    place = F.xxhash64("point")
    placed = members.join(grids, "cluster").withColumns(
        {"own_row": F.pmod(place, "rows"), "own_column": F.pmod(F.shiftright(place, 32), "columns")}
    )
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    kept = ["cluster", "point", "known", "id"]
    rights = placed.withColumn("row", every("rows")).select(
        *kept, "row", F.col("own_column").alias("column"), (F.col("left") & F.expr("row = own_row")).alias("left"), F.lit(True).alias("right")
    )
    lefts = placed.where("left").withColumn("column", every("columns")).where("column != own_column").select(
        *kept, F.col("own_row").alias("row"), "column", "left", F.lit(False).alias("right")
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    rows = rights.union(lefts).join(texts, F.col("id").eqNullSafe(F.col("_id"))).drop("id", "_id")
    return rows.groupBy("cluster", "row", "column").applyInArrow(_link, "first long, point long")


def _groups(links: DataFrame) -> DataFrame:
    """``point`` and ``component`` for all sets in ``links`` (``first``, ``point``)."""
    both = links.select("point", "first").union(links.select("first", "first"))
    return connected_components(both.select("point"), both, "point", "first")


def overlap_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    of its group."""
    ship_package(docs.sparkSession)
    sets = stored(map_texts(docs, lambda: _describe, "size long, point long, keys array<long>"), "shingle-sets")
    points = stored(sets.groupBy("point", "size").agg(F.min("doc_id").alias("id")), "distinct-sets")
    # One row for each different set, dealt by key once for both uses.
    once = sets.join(points.select("point", "id"), "point").where("doc_id <=> id")
    keyed = once.select("point", F.explode("keys").alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.min("point").alias("first"), F.max("point").alias("last")).where("first != last")
    # A set meets the first set of each key, and these are thereby connected with each
    # other. One link for the set and one for each of them say the same.
    met = keyed.join(shared, "key").groupBy("point").agg(F.collect_set("first").alias("firsts"))
    met = met.withColumn("first", F.array_min("firsts"))
    links = met.select("first", "point").union(met.select("first", F.explode("firsts"))).distinct()
    clusters = _groups(stored(links, "equal-pieces"))
    members = clusters.withColumnRenamed("component", "cluster").join(points, "point")
    sizes = members.groupBy("cluster").agg((1 + F.floor(F.sum("size") / LOAD)).alias("parts"))
    # In a cluster that fits one task, all sets are compared with all.
    members = stored(
        members.join(sizes, "cluster").withColumn("left", F.pmod(F.xxhash64("point", F.lit(1)), "parts") == 0), "clusters"
    )
    links = stored(_compare(members.withColumn("known", F.col("point")), docs), "links")
    groups = _groups(links)
    large = members.where("parts > 1")
    if not large.isEmpty():
        known = large.join(groups, "point", "left").withColumn("known", F.coalesce("component", "point"))
        counts = known.groupBy("cluster", "known").count()
        largest = counts.groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
        rest = known.join(largest, "cluster").withColumn("left", ~F.col("left") & F.expr("known != largest"))
        groups = _groups(links.union(stored(_compare(rest, docs), "more-links")))
    smallest = groups.join(points, "point").groupBy("component").agg(F.min("id").alias("component_id"))
    known = groups.join(smallest, "component").select("point", "component_id")
    ids = points.join(known, "point", "left").select("point", F.coalesce("component_id", "id").alias("component_id"))
    # An empty set is linked with nothing.
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.join(ids, "point").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def document_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose word shingles overlap almost fully."""
    return overlap_groups(read_documents(spark, folder))
