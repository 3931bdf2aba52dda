"""Byte-pair encoding as a finite-state transducer that is determinised on demand.

Byte-pair encoding repeatedly joins the adjacent pair of tokens with the lowest
rank. The result can be described without the joins: a split of a word into
tokens is the right one exactly if every two neighbours could stand side by
side, that is, if no join across their border would have come before the joins
that made them (``Vocabulary.follows``). That is a condition on neighbours, so
a finite automaton can check it while it reads bytes.

Read as a nondeterministic automaton, it guesses at each byte whether a token
begins there, and follows all guesses that are still the start of some token.
The longest of them fixes the others, which are its suffixes. So a state of the
deterministic automaton is that longest guess and, for each place in it, the
last token of the encoding up to there. A transition puts out the last token of
the encoding up to the new byte. It is final once no guess reaches back before
its end, which takes at most as many bytes as the longest token has. States and
transitions are made when a text first needs them, and kept for later texts.
"""

from __future__ import annotations

import base64
import json
import re

from tokenizers.pre_tokenizers import ByteLevel

# States kept before a transducer starts afresh; a state and its transitions
# take about half a KB.
MAX_STATES = 200_000

_NEVER = 1 << 60


def read_model(path: str) -> tuple[dict[int, bytes], dict[tuple[int, int], int]]:
    """Tokens by id, and the ranks of their joins, from a tokenizer file with a
    byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = {char: byte for byte, char in enumerate(_byte_characters())}
    ids = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = {a + b for a, b in merges}
    tokens = {i: bytes(byte_of[c] for c in s) for s, i in ids.items() if s in made or len(s) == 1 and s in byte_of}
    return tokens, {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}


class Vocabulary:
    """Tokens of a byte-level vocabulary and the order of its joins.

    ``tokens`` maps ids to bytes and ``rank(a, b)`` gives the rank at which two
    neighbours join, or None."""

    def __init__(self, tokens: dict[int, bytes], pairs: dict[tuple[int, int], int] | None = None):
        self.tokens = tokens
        self.ids = {data: token for token, data in tokens.items()}
        self._pairs = pairs
        self._parts: dict[int, tuple[int, int, int] | None] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        # The starts of all tokens as a tree. Node 0 is the empty one.
        self._trie: dict[int, int] = {}
        self._above, self._tokens, self._inner, self.depth = [0], [None], [True], [0]
        for data, token in self.ids.items():
            node = 0
            for byte in data:
                self._inner[node] = True
                below = self._trie.setdefault(node << 8 | byte, len(self.depth))
                if below == len(self.depth):
                    self._above.append(node << 8 | byte)
                    self._tokens.append(None)
                    self._inner.append(False)
                    self.depth.append(self.depth[node] + 1)
                node = below
            self._tokens[node] = token
        self._suffix: dict[int, int] = {0: 0}
        self._ending: dict[int, tuple[int, ...]] = {0: ()}

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """A rank file: base64 of a token's bytes and its rank, which is its id."""
        with open(path, "rb") as lines:
            return cls({int(rank): base64.b64decode(data) for data, rank in map(bytes.split, lines)})

    @classmethod
    def from_json(cls, path: str) -> Vocabulary:
        return cls(*read_model(path))

    def suffix(self, node: int) -> int:
        """The longest proper suffix of a node that is a node too."""
        if node not in self._suffix:
            above, byte = self._above[node] >> 8, self._above[node] & 255
            self._suffix[node] = self.step(self.suffix(above), byte) if above else 0
        return self._suffix[node]

    def step(self, node: int, byte: int) -> int:
        """The longest suffix of a node and one more byte that is a node."""
        while (below := self._trie.get(node << 8 | byte)) is None:
            node = self.suffix(node)
        return below

    def open(self, node: int) -> int:
        """The longest suffix of a node from which a token can go on."""
        while not self._inner[node]:
            node = self.suffix(node)
        return node

    def ending(self, node: int) -> tuple[int, ...]:
        """The tokens that are suffixes of a node, the longest first."""
        if node not in self._ending:
            own = self._tokens[node]
            self._ending[node] = (() if own is None else (own,)) + self.ending(self.suffix(node))
        return self._ending[node]

    def rank(self, a: int, b: int) -> int | None:
        if self._pairs is None:
            return self.ids.get(self.tokens[a] + self.tokens[b])
        return self._pairs.get((a, b))

    def parts(self, token: int) -> tuple[int, int, int] | None:
        """The rank of the join that made ``token``, and the two tokens joined."""
        if token not in self._parts:
            row, last = [self.ids[bytes([byte])] for byte in self.tokens[token]], None
            while len(row) > 1:
                ranks = [_NEVER if (r := self.rank(a, b)) is None else r for a, b in zip(row, row[1:])]
                rank = min(ranks)
                if rank == _NEVER:
                    break
                i = ranks.index(rank)
                last = (rank, row[i], row[i + 1])
                row[i : i + 2] = [self.ids[self.tokens[row[i]] + self.tokens[row[i + 1]]]]
            self._parts[token] = last if len(row) == 1 else None
        return self._parts[token]

    def follows(self, left: int | None, right: int) -> bool:
        """Whether ``right`` can stand next to ``left`` in an encoded word.

        Goes back in time over the tokens that met at the border: neither the
        two tokens nor any earlier parts of them may join while both exist. Of
        joins with the same rank the leftmost comes first."""
        if left is None:
            return True
        found = self._follows.get((left, right))
        if found is None:
            if len(self._follows) > 500_000:
                self._follows.clear()
            found = self._follows[left, right] = self._may_meet(left, right)
        return found

    def _may_meet(self, a: int, b: int) -> bool:
        a_until = b_until = _NEVER
        while True:
            joined = self.rank(a, b)
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            made_a, made_b = self.parts(a), self.parts(b)
            if made_a and (not made_b or made_a[0] > made_b[0]):
                a_until, a = made_a[0], made_a[2]
            elif made_b:
                b_until, b = made_b[0], made_b[1]
            else:
                return True


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in tokenizer files:
    itself where it is printable, else the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


class Transducer:
    """Puts out the tokens of one word at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lengths = {token: len(data) for token, data in vocabulary.tokens.items()}
        self._restart()

    def _restart(self) -> None:
        first = 0, self._before(None)
        self._states, self._numbers, self._moves = [first], {first: 0}, {}

    # What a state knows of a place: here, the last token before it.
    def _before(self, token: int | None) -> tuple:
        return (token,)

    def run(self, word: bytes) -> list[int]:
        """The tokens of ``word``, which must not be cut further by the split pattern."""
        last = [0, *(token for _, token in self._moves_over(word))]
        # Of the tokens put out, those count that end where the next one begins.
        tokens, end = [], len(word)
        while end:
            tokens.append(last[end])
            end -= self.lengths[last[end]]
        return tokens[::-1]

    def _moves_over(self, word: bytes) -> list[tuple[int, int]]:
        if len(self._states) > MAX_STATES:
            self._restart()
        state, moves, made = 0, self._moves, []
        for byte in word:
            key = state << 8 | byte
            if key in moves:
                move = moves[key]
            else:
                move = moves[key] = self._move(state, byte)
            state = move[0]
            made.append(move)
        return made

    def _next(self, state: int, byte: int) -> tuple[int, tuple, int, int]:
        """Longest guess after ``byte``, what is known of the places before, the new
        last token, and the position of the place where it begins."""
        words = self.vocabulary
        guess, places = self._states[state]
        guess = words.step(guess, byte)
        for token in words.ending(guess):
            begin = len(places) - self.lengths[token]
            if words.follows(self._last(places[begin]), token):
                return words.open(guess), places, token, begin
        raise ValueError("the vocabulary lacks single bytes")

    def _last(self, place) -> int | None:
        return place

    def _number(self, guess: int, places: tuple) -> int:
        after = guess, places[-1 - self.vocabulary.depth[guess] :]
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
        return number

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        guess, places, token, _ = self._next(state, byte)
        return self._number(guess, places + (token,)), token


class CountingTransducer(Transducer):
    """The same automaton with counts on its transitions: by how much the number of
    tokens grows with a byte (or shrinks, where the byte lets tokens join)."""

    # A place also has the number of tokens up to it, less that up to the last place.
    def _before(self, token: int | None) -> tuple:
        return ((token, 0),)

    def _last(self, place) -> int | None:
        return place[0]

    def run(self, word: bytes) -> int:
        return sum(more for _, more in self._moves_over(word))

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        guess, places, token, begin = self._next(state, byte)
        more = places[begin][1] + 1
        if more:
            places = tuple((last, count - more) for last, count in places)
        return self._number(guess, (*places, (token, 0))), more


# White space as the split pattern knows it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# White space and the characters after it. No word that the split pattern finds
# runs from another character into white space, so a text may be cut there and
# its parts encoded apart.
cut_text = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+").findall

_byte_level = ByteLevel(add_prefix_space=False, use_regex=True)


def split_words(part: str) -> list[bytes]:
    """The words of ``part`` by the split pattern, in UTF-8. The pattern runs in
    the tokenizers library, whose letters and digits are those of the Unicode
    version that the vocabularies' own encoders use."""
    if part[1:].isalpha() and (part[0] == " " or part[0].isalpha()):
        return [part.encode()]
    return [part[a:b].encode() for _, (a, b) in _byte_level.pre_tokenize_str(part)]
