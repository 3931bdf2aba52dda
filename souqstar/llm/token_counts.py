"""Count the tokens of texts without making them.

The counting transducer carries the number of emitted tokens on each
transition. Long texts are cut into chunks of equal size, each worked on by
itself, although a chunk may begin and end inside a word. What a chunk does is
a map from the word left open before it to a count and the word left open
after it (``ChunkMap``). Such maps compose, in any grouping, so the counts up
to the end of every chunk come from a parallel prefix scan.

A null text counts as empty, an empty text has no tokens, and a repeated row
is counted again. Special tokens written out in a text count as one token, as
the tokenizers library does by default.
"""

from __future__ import annotations

import json
import os
import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from souqstar.llm.texts import KNOWN_LENGTH, kept, map_texts, read_documents
from souqstar.llm.transducer import CountingTransducer, Vocabulary, cut_text, split_words

CHUNK = 1 << 15
MAX_WORDS = 1_000_000


class ChunkMap(NamedTuple):
    """``head`` ends the word open before the chunk and ``tail`` begins the one
    open after it; ``count`` is for all between. A chunk that lies within one
    word has no ``tail``."""

    head: str
    count: int
    tail: str | None


class Counter(dict):
    """Maps a part of a text, as ``cut_text`` makes them, to its number of tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            special = [t["content"] for t in json.load(file)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.transducer = CountingTransducer(Vocabulary.from_json(path))

    def __missing__(self, part: str) -> int:
        pieces = self.special.split(part)
        count = len(pieces) - 1 + sum(self.transducer.run(word) for piece in pieces for word in split_words(piece))
        if len(part) <= KNOWN_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[part] = count
        return count

    def between(self, text: str) -> int:
        """Tokens of a text that begins and ends where words do."""
        return sum(map(self.__getitem__, cut_text(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        head, *parts = cut_text(chunk)
        if not parts:
            return ChunkMap(head, 0, None)
        tail = parts.pop()
        return ChunkMap(head, sum(map(self.__getitem__, parts)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.between(a.tail + b.head) + b.count, b.tail)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """The map of everything up to the end of each chunk: pairs are composed,
        then scanned, which gives every second result; one more composition each
        gives the others."""
        if len(maps) < 2:
            return maps
        pairs = self.scan([self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])])
        rest = [self.compose(pair, single) for pair, single in zip(pairs, maps[2::2])]
        return [maps[0], *(m for two in zip(pairs, rest) for m in two), *pairs[len(rest) :]]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        *_, whole = self.scan([self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)])
        return self.between(whole.head) + whole.count + self.between(whole.tail or "")


def counter(path: str) -> Counter:
    return kept(Counter, path)


def _count(path: str, limit: int):
    tokens = counter(path)

    def work(texts: list) -> list:
        counts = [tokens.count(text) for text in texts]
        return [[len((text or "").encode()) for text in texts], counts, [n > limit for n in counts]]

    return work


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: id, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit``, whether there are more than ``limit`` tokens."""
    outputs = "n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(docs, partial(_count, tokenizer_path, limit), outputs, id_column, text_column)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, as a budget for context lengths."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, folder), path)
