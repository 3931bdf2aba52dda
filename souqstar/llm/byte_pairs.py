"""Encode texts with a byte-level vocabulary, and decode the ids again.

Words go through the transducer of ``transducer``; a word met before comes
from a table of bounded size. Ids are stored as little-endian unsigned 32-bit
integers. Decoding works on a stream: tokens may end inside a character, so
the bytes of an unfinished character wait for the next ones.

A null text counts as empty, an empty text has no tokens, and a repeated row
is encoded again. Texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.llm.texts import KNOWN_LENGTH, kept, map_texts, read_documents
from souqstar.llm.transducer import Transducer, Vocabulary, cut_text, split_words

# Short words whose ids are kept; about 130 MB.
MAX_WORDS = 500_000
# Tokens decoded at once.
DECODED = 4096


class Encoder(dict):
    """Maps a part of a text, as ``cut_text`` makes them, to its ids as bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.transducer = Transducer(vocabulary)

    def __missing__(self, part: str) -> bytes:
        ids = array("I")
        for word in split_words(part):
            known = self.vocabulary.ids.get(word)
            ids.extend(self.transducer.run(word) if known is None else (known,))
        packed = ids.tobytes()
        if len(part) <= KNOWN_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, cut_text(text or "")))


class Utf8Stream:
    """Turns bytes that arrive in pieces into text. Its state is the character
    begun: up to three bytes whose last ones are still to come."""

    def __init__(self):
        self.begun = b""

    def feed(self, data: bytes) -> str:
        data = self.begun + data
        whole = len(data)
        for back in range(1, min(3, whole) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # the first byte of a character tells its length
                length = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                whole -= back if length > back else 0
                break
            if byte < 0x80:
                break
        self.begun = data[whole:]
        return data[:whole].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.begun = self.begun, b""
        return rest.decode("utf-8", "replace")


def decode_stream(vocabulary: Vocabulary, ids: Sequence[int]) -> Iterator[str]:
    """The text of ``ids`` piece by piece. Joined, the pieces are the whole text."""
    stream, data = Utf8Stream(), vocabulary.tokens.__getitem__
    for start in range(0, len(ids), DECODED):
        yield stream.feed(b"".join(map(data, ids[start : start + DECODED])))
    yield stream.close()


def _encoder(ranks_path: str) -> Encoder:
    return Encoder(Vocabulary.from_ranks(ranks_path))


def encoder(ranks_path: str) -> Encoder:
    return kept(_encoder, ranks_path)


def _encode(ranks_path: str):
    coder = encoder(ranks_path)

    def work(texts: list) -> list:
        ids = [coder.encode(text) for text in texts]
        digests = []
        for packed in ids:
            digest = hashlib.sha256()
            for piece in decode_stream(coder.vocabulary, array("I", packed)):
                digest.update(piece.encode())
            digests.append(digest.hexdigest())
        return [ids, [len(packed) // 4 for packed in ids], digests]

    return work


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, ``ids`` (binary), ``n_tokens``, and ``decoded_sha256``, the
    digest of the text that the ids decode to, for checks against the source."""
    outputs = "ids binary, n_tokens long, decoded_sha256 string"
    return map_texts(docs, partial(_encode, ranks_path), outputs, id_column, text_column)


def _decode(ranks_path: str):
    words = encoder(ranks_path).vocabulary
    return lambda rows: [["".join(decode_stream(words, array("I", bytes(packed or b"")))) for packed in rows]]


def decode_texts(encoded: DataFrame, ranks_path: str, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``encode_texts``: id and ``text``."""
    return map_texts(encoded, partial(_decode, ranks_path), "text string", id_column, "ids")


def encoding_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents and report token counts with digests of the ids and
    of the decoded text."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_documents(spark, folder), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")
