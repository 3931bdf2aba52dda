"""Repair of role orders, against a plain search. All turns are made up."""

import hashlib
import heapq
import itertools
import random
import re

from souqstar.llm.conversation_repair import BLANK, DUPLICATE, FINE, UNFINISHED, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_edits(turns):
    """All edits in the order of cost and letters, until one gives a right order of roles."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, i, made = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            return cost, letters
        if not re.fullmatch("s?(ua)*u?", made):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, letters + "I", i, made + role))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, made))
            if fault not in (BLANK, DUPLICATE):
                late = fault == UNFINISHED
                heapq.heappush(heap, (cost + late, letters + "K", i + 1, made + (initial if initial in ("s", "u", "a") else "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + late, letters + "R", i + 1, made + role))


def test_cheapest_edits_equal_a_plain_search():
    kinds = list(itertools.product("sua ", (FINE, BLANK, DUPLICATE, UNFINISHED)))
    for turns in itertools.product(kinds, repeat=2):
        assert cheapest_edits(list(turns)) == plain_edits(turns)
    rng = random.Random(5)
    for _ in range(150):
        turns = [rng.choice(kinds) for _ in range(rng.randint(0, 6))]
        assert cheapest_edits(turns) == plain_edits(turns)


def test_long_conversations_are_repaired_whole():
    turns = [("u", FINE), ("u", UNFINISHED), ("a", FINE)] * 20_000
    assert cheapest_edits(turns) == (60_000, "KDK" * 20_000)


def plain_repair(rows):
    """The expected result for one conversation, its turns in order."""
    turns, seen, counts = [], set(), [0] * 4
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = BLANK if not bare else DUPLICATE if (role, text) in seen else FINE if bare[-1] in ".!?" else UNFINISHED
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role[:1], fault))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    cost, audit = plain_edits(turns)
    made, left = [], iter(rows)
    for letter in audit:
        _, role, text = ("", "", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter in "IR":
            role = "assistant" if made and made[-1][0] == "u" else "user"
        made.append(f"{role}:{text}")
    return (gaps, *counts[1:], illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())


def test_conversations_equal_a_plain_repair(spark):
    rng = random.Random(6)
    texts = ["Fine.", "Well?  \n", "half a sentence", "", " \t\x0b", "Fine.", "é!", " "]
    rows = [
        (conversation, rng.choice([None, 1, 2, 3, 5, 9]), rng.choice(["system", "user", "assistant", "tool", " "]), rng.choice(texts), "x")
        for conversation in [None, *range(60)]
        for _ in range(rng.randint(1, 6))
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    # Equal turn numbers are put in order by role and text; leave those out whose order is not theirs.
    unique = frame.dropDuplicates(["conv_id", "turn"]).collect()
    got = repair_conversations(spark.createDataFrame(unique, SCHEMA)).collect()
    want = {}
    for row in sorted(unique, key=lambda r: (r.turn is not None, r.turn or 0)):
        want.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    assert {row.conv_id: tuple(row)[1:] for row in got} == {key: plain_repair(turns) for key, turns in want.items()}
    # With several turns of one number, all are still counted.
    assert sum(len(row.audit.replace("I", "")) for row in repair_conversations(frame).collect()) == len(rows)


def test_nulls_and_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None, "x"), (1, 0, "user", "Hi.", "x")], SCHEMA)
    every = spark.createDataFrame([(1,), (2,), (None,), (2,)], "conv_id long")
    rows = {row.conv_id: tuple(row)[1:] for row in repair_conversations(turns, every).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    # Deleting both turns costs more than an answer to the one that is fine.
    digest = hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    assert rows == {1: (0, 1, 0, 0, 1, 5, "DKI", digest), 2: nothing, None: nothing}
    assert repair_conversations(turns.limit(0)).collect() == []
