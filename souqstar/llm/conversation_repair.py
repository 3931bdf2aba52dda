"""Repair the order of roles in conversations with the cheapest edits.

A conversation should have no turns, or an optional system turn and then pairs of a
user's turn and an assistant's. Roles count by their initials. A turn can be kept
(letter K), given the role user or assistant (R), or deleted (D), and a turn
without text can be inserted anywhere (I). Turns that are blank, or repeat the role
and text of an earlier turn, must go. An unfinished turn, whose text does not end
in a full stop, exclamation or question mark, costs something if it stays.

The cheapest edits are found by depth-first branch-and-bound. An explicit stack
holds the edits still to try. A lower bound of what the remaining turns cost, for each
role that the repaired conversation may have last, and the best edits so far cut
off whatever cannot be better. A table of the least cost at which each turn was
reached with each last role cuts off worse ways to the same place. Of equally
cheap edits those win whose letters come first in ASCII order.

Turns are taken by ``turn``, nulls first; equal ones by role, then text. A null
role or text counts as one space, and so is blank or has no known initial. Turns
with a null ``conv_id`` are one conversation. Repeated rows are repeated turns. Other
columns are not read. While edits are searched for, a task holds about 30 bytes for
each turn of one conversation; texts only stream through.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from souqstar.session import ship_package

FINE, BLANK, DUPLICATE, UNFINISHED = range(4)
DELETE, INSERT, REROLE, STAY_UNFINISHED = 3, 2, 2, 1
_NEVER = 1 << 30

# What the repaired conversation ends with: nothing, system, user or assistant; and
# the role that an insertion or a change of role puts next.
_ENDS = " sua"
_NEXT = [2, 2, 3, 2]
_ROLES = {2: "user", 3: "assistant"}

_SPACE = " \t\n\x0b\f\r"


@cache
def _edits(initial: str, fault: int) -> list[list[tuple[str, int, int]]]:
    """For each end the edits of a turn: letter, cost and new end."""
    stay, edits = STAY_UNFINISHED * (fault == UNFINISHED), []
    for end, put in enumerate(_NEXT):
        edits.append([("D", DELETE, end)])
        if fault not in (BLANK, DUPLICATE):
            if initial == "s" and end == 0:
                edits[end].append(("K", stay, 1))
            elif initial == _ENDS[put]:
                edits[end].append(("K", stay, put))
            edits[end].append(("R", REROLE + stay, put))
    return edits


def _lower_bounds(turns: list[tuple[str, int]]) -> array:
    """The least cost of the turns from each one on, for each end."""
    bounds = array("i", bytes(16 * (len(turns) + 1)))
    least = [0, 2 * INSERT, INSERT, 0]
    bounds[-4:] = array("i", least)
    for i in range(len(turns) - 1, -1, -1):
        taken = [min(cost + least[new] for _, cost, new in edits) for edits in _edits(*turns[i])]
        one = [min(taken[end], INSERT + taken[put]) for end, put in enumerate(_NEXT)]
        least = [min(taken[end], INSERT + one[put]) for end, put in enumerate(_NEXT)]
        bounds[4 * i : 4 * i + 4] = array("i", least)
    return bounds


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns`` (initial and fault)."""
    bounds, reached = _lower_bounds(turns), array("i", [_NEVER]) * (4 * len(turns) + 4)
    best_cost, best, path = _NEVER, b"", bytearray()
    stack = [(0, 0, 0, 0, b"")]  # turn, end, cost, letters before the last one, last letter
    while stack:
        turn, end, cost, length, letter = stack.pop()
        del path[length:]
        path += letter
        place, least = 4 * turn + end, cost + bounds[4 * turn + end]
        if least > best_cost or least == best_cost and path > best[: len(path)]:
            continue
        # Edits are tried in the order of their bounds, then letters. So of two equally
        # cheap ways to a place the first is also the first in ASCII order, or neither is best.
        if cost >= reached[place]:
            continue
        reached[place] = cost
        if turn == len(turns) and end in (0, 3):
            if (cost, path) < (best_cost, best):
                best_cost, best = cost, bytes(path)
            continue
        tries = [(INSERT, "I", turn, _NEXT[end])]
        if turn < len(turns):
            tries += [(more, name, turn + 1, new) for name, more, new in _edits(*turns[turn])[end]]
        tries.sort(key=lambda t: (t[0] + bounds[4 * t[2] + t[3]], t[1]), reverse=True)
        stack += [(at, new, cost + more, len(path), name.encode()) for more, name, at, new in tries]
    return best_cost, best.decode()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 500).columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list) -> Iterator[pa.RecordBatch]:
    done = []
    for row in rows:
        done.append(row)
        if len(done) == 1000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done), types)), names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done), types)), names)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _plan(id_type: pa.DataType):
    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
            turns, faults, illegal = [], [0] * 4, 0
            first = last = None
            distinct = 0
            for _, turn, initial, fault in rows:
                if turn is not None:
                    first = turn if first is None else first
                    distinct += turn != last
                    last = turn
                illegal += bool(turns) and turns[-1][0] + initial not in ("su", "ua", "au")
                faults[fault] += 1
                turns.append((initial, fault))
            gaps = last - first + 1 - distinct if distinct else 0
            yield conversation, gaps, *faults[1:], illegal, *cheapest_edits(turns)

    types = [id_type, *[pa.int64()] * 6, pa.string()]
    return lambda batches: _batches(plans(batches), ["conv_id", *_COUNTS, "audit"], types)


def _repaired(turns: Iterator[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    end = 0
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter in "IR":
            end = _NEXT[end]
            role = _ROLES[end]
        elif letter == "K":
            end = _ENDS.index(role[0])
        if letter != "D":
            yield role, text


def _digest(id_type: pa.DataType):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
            _, plan, _, _ = next(rows)
            digest, between = hashlib.sha256(), b""
            for role, text in _repaired(((role, text) for _, _, role, text in rows), plan["audit"]):
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield conversation, *plan.values(), digest.hexdigest()

    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return lambda batches: _batches(digests(batches), names, types)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): the gaps
    in its turn numbers; how many turns are ``blank``, ``duplicate`` or ``truncated``,
    each counted for its first fault; ``illegal`` neighbours by role; ``cost`` and
    letters (``audit``) of the cheapest edits; and the digest of the repaired
    conversation. With ``conversations``, every ``conv_id`` of it has a row, also
    one without turns."""
    ship_package(turns.sparkSession)
    bare = F.rtrim("text", F.lit(_SPACE))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    # Equal hashes within a conversation are taken for equal turns.
    said = rows.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("said"), F.right(bare, F.lit(1)).alias("last"))
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", BLANK).when(again, DUPLICATE).when(~F.col("last").isin(*".!?"), UNFINISHED)
    short = said.select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), F.coalesce(fault, F.lit(FINE)).alias("fault"), "role", "said"
    )
    order = ["turn", "role", "said"]
    spark_type = turns.schema["conv_id"].dataType
    id_type, id_name = to_arrow_type(spark_type), spark_type.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS) + ", audit string"
    plans = (
        short.repartition("conv_id")
        .sortWithinPartitions("conv_id", *order)
        .select("conv_id", "turn", "initial", "fault")
        .mapInArrow(_plan(id_type), f"conv_id {id_name}, {counts}")
    )
    # Each plan comes before the turns of its conversation.
    texts = rows.select("conv_id", F.lit(None).alias("plan"), "turn", "role", F.xxhash64("role", "text").alias("said"), "text")
    first = plans.select("conv_id", F.struct(*_COUNTS, "audit").alias("plan"), *[F.lit(None).alias(c) for c in [*order, "text"]])
    repaired = (
        first.union(texts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("plan").isNull(), *order)
        .select("conv_id", "plan", "role", "text")
        .mapInArrow(_digest(id_type), f"conv_id {id_name}, {counts}, repaired_sha256 string")
    )
    if conversations is None:
        return repaired
    ids = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "_id")
    none = dict.fromkeys(_COUNTS, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        ids.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
        .select(F.col("_id").alias("conv_id"), *[F.coalesce(name, F.lit(value)).alias(name) for name, value in none.items()])
    )
