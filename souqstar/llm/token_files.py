"""Store token ids in compressed binary files that give access to single documents.

A folder holds ``<digest>.dictionary``, a zstandard dictionary trained on id
arrays, and files with ids. Documents are often short and alike, so each one is
compressed by itself with the shared dictionary and can be read by itself. A
file has, all integers little-endian:

    8 bytes "TOKENS01", then 32 bytes: SHA-256 of the dictionary
    one zstandard frame a document: its ids as unsigned 32-bit integers
    the index: for each document its id (signed 64-bit) and the start of its frame
    (unsigned 64-bit), in the order of the frames; ids ascend
    24 bytes: start of the index, number of documents, number of ids

A table of the files, in the order of document ids, tells where each file's ids
begin in the whole sequence. It lists only files of tasks that ended well, so
the rest of a lost executor's work is never read.

A null or empty text becomes the end id alone. Repeated rows are all stored. A
null document id is stored as the smallest integer and read back as null.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate, compress, count, repeat
from operator import is_

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souqstar.llm.texts import KNOWN_LENGTH, fixed_sample, kept, read_documents, stored
from souqstar.llm.transducer import cut_text, read_model
from souqstar.session import scratch_path, ship_package

MAGIC = b"TOKENS01"
END = 2
LEVEL = 3

# The dictionary is trained on the starts of so many documents. It affects the
# size of the files, not what is read from them.
SAMPLE_ROWS = 2000
SAMPLE_IDS = 2048
DICTIONARY_SIZE = 64 << 10

MAX_WORDS = 1_000_000
BATCH = 4096  # new words encoded at once
GROUP = 50  # texts whose new words are learned together
_NULL = -(1 << 63)


# White space that keeps a text from being cut at single blanks and line ends.
_UNUSUAL = ["  ", " \n", "\n ", "\n\n", *"\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
_plain = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
_MARKS = ",.;:!?%$&*#"


class WordIds(dict):
    """Ids of the parts that ``cut_text`` makes of texts, by the tokenizers
    library. Its words never run across such parts, nor from a letter into the
    punctuation after it, so whole texts get the same ids as in one call, and a
    word that comes again is looked up. New words of Latin letters go through the
    tiktoken library with the same vocabulary, which is several times faster."""

    def __init__(self, path: str):
        # Texts are spread over tasks already; threads of the library's own add nothing.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[number for token, number in vocabulary.items() if token[0] == "\u0120"]] = True  # a blank
        tokens, joins = read_model(path)
        ranks = {data: token for token, data in tokens.items()}
        made = [ranks[tokens[a] + tokens[b]] for a, b in joins]
        # That library joins in the order of ids.
        self.plain = None
        if made == sorted(made) and not any(map(_plain, (t.content for t in self.tokenizer.get_added_tokens_decoder().values()))):
            self.plain = tiktoken.Encoding("plain", pat_str=r" ?\p{L}+", mergeable_ranks=ranks, special_tokens={})
        # Ids of parts by what comes after their blank; a line end has none before it.
        self.later: dict[str, bytes] = {}
        self.long: list[str] = []  # those of them that are not kept

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        word = part.rstrip(_MARKS)
        if word != part and _plain(word[-1:]):
            ids = self[word] + self[part[len(word) :]]
        else:
            ids = array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        if len(part) <= KNOWN_LENGTH:
            self[part] = ids
        return ids

    def _learn(self, parts: list[str]) -> None:
        """Add the new ``parts`` to ``later``. Many words go to the library as one text; a
        token with a blank in front begins the next word."""
        later = self.later
        if len(later) >= MAX_WORDS:
            later.clear()
        parts = set(parts)
        found = {part: word for part in parts if (word := part.rstrip(_MARKS)) != part and _plain(word[-1:])}
        plain, words = [], []
        for word in (parts.difference(found) | set(found.values())).difference(later):
            if word[:1] in ("", "\n"):
                later[word] = self._line_start(word)
            elif self.plain and _plain(word):
                plain.append(word)
            else:
                words.append(word)
        for some, encode in [(plain, self._encode_plain), (words, self._encode_any)]:
            for start in range(0, len(some), BATCH):
                self._learn_words(some[start : start + BATCH], encode)
        for part, word in found.items():
            later[part] = later[word] + self[part[len(word) :]]
            if len(part) > KNOWN_LENGTH:
                self.long.append(part)

    def _line_start(self, part: str) -> bytes:
        # No word runs from a line end into a letter.
        if self.plain and _plain(part[1:]):
            return self["\n"] + array("I", self._encode_plain(part[1:])).tobytes()
        return self[part or " "]

    def _encode_plain(self, text: str) -> list[int]:
        return self.plain.encode_ordinary(text)

    def _encode_any(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn_words(self, words: list[str], encode: Callable[[str], list[int]]) -> None:
        ids = np.array(encode(" " + " ".join(words)), "<u4")
        begins = (4 * np.flatnonzero(self.begins[ids])).tolist()
        data = ids.tobytes()
        for word, first, end in zip(words, begins, [*begins[1:], len(data)], strict=True):
            self.later[word] = data[first:end]
            if len(word) > KNOWN_LENGTH:
                self.long.append(word)

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text. Words are looked up once; those not found in any of the
        texts are then learned together."""
        done, words, new = [], [], []
        for text in texts:
            text = text or ""
            if any(map(text.__contains__, _UNUSUAL)):
                done.append([b"".join(map(self.__getitem__, cut_text(text)))])
                continue
            # The usual case: the same parts, cut faster.
            first, *later = text.replace("\n", " \n").split(" ")
            ids = list(map(self.later.get, later))
            for i in compress(count(), map(is_, ids, repeat(None))):
                words.append(later[i])
                new.append((ids, i))
            done.append(ids)
            if first:
                new.append((ids, None))
                words.append(first)
        self._learn([word for word, (_, i) in zip(words, new) if i is not None])
        for word, (ids, i) in zip(words, new):
            if i is None:
                ids.insert(0, self[word])
            else:
                ids[i] = self.later[word]
        while self.long:
            self.later.pop(self.long.pop(), None)
        return list(map(b"".join, done))


def word_ids(path: str) -> WordIds:
    return kept(WordIds, path)


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary for the documents' ids; empty if there are too few of them."""
    starts = docs.select("doc_id", F.substring("text", 1, 4 * SAMPLE_IDS).alias("text")).where("text is not null")
    rows = fixed_sample(starts, docs.select("doc_id"), SAMPLE_ROWS).collect()
    rows.sort(key=lambda row: (row.place, row.doc_id, row.text))
    samples = [word_ids(tokenizer_path).encode(row.text)[: 4 * SAMPLE_IDS] for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_SIZE, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):  # it refuses few or tiny samples
        return b""


def _write(folder: str, tokenizer_path: str, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        shared = zstandard.ZstdCompressionDict(dictionary)
        if dictionary:
            shared.precompute_compress(LEVEL)  # else every document loads it anew
        packer = zstandard.ZstdCompressor(LEVEL, shared)
        coder, end, index, total, out = word_ids(tokenizer_path), array("I", [END]).tobytes(), [], 0, None
        for part in (batch.slice(i, GROUP) for batch in batches for i in range(0, batch.num_rows, GROUP)):
            doc_ids, texts = (column.to_pylist() for column in part.columns)
            for doc_id, ids in zip(doc_ids, coder.encode_all(texts)):
                if out is None:
                    out = files.open_output_stream(f"{root}/{name}")
                    out.write(MAGIC + hashlib.sha256(dictionary).digest())
                ids += end
                index.append(struct.pack("<qQ", _NULL if doc_id is None else doc_id, out.tell()))
                out.write(packer.compress(ids))
                total += len(ids) // 4
        if out is not None:
            at = out.tell()
            out.write(b"".join(index) + struct.pack("<QQQ", at, len(index), total))
            out.close()
            first, _ = struct.unpack("<qQ", index[0])
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": first, "n_docs": len(index), "n_ids": total}])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Write the ids of all documents, each with the end id after it, in the order
    of ``doc_id``. Returns the table of files: ``file``, ``first_id``, ``n_docs``,
    ``n_ids`` and ``start``, the number of ids in all files before it."""
    spark = docs.sparkSession
    ship_package(spark)
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    dictionary = train_dictionary(docs, tokenizer_path)
    with files.open_output_stream(f"{root}/{hashlib.sha256(dictionary).hexdigest()}.dictionary") as out:
        out.write(dictionary)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "file string, first_id long, n_docs long, n_ids long"
    written = stored(rows.mapInArrow(_write(folder, tokenizer_path, dictionary), schema), "token-files")
    # One row a file. Rows with equal ids lie in one file.
    listed = sorted(written.collect(), key=lambda row: row.first_id)
    starts = accumulate((row.n_ids for row in listed), initial=0)
    return spark.createDataFrame([(*row, start) for row, start in zip(listed, starts)], schema + ", start long")


class TokenFile:
    """Random access to one file."""

    def __init__(self, folder: str, name: str):
        files, root = FileSystem.from_uri(folder)
        self.input = files.open_input_file(f"{root}/{name}")
        head = self.input.read_at(40, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{name} is not a token file")
        with files.open_input_stream(f"{root}/{head[8:].hex()}.dictionary") as dictionary:
            self.unpacker = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary.read()))
        at, count, self.n_ids = struct.unpack("<QQQ", self.input.read_at(24, self.input.size() - 24))
        index = list(struct.iter_unpack("<qQ", self.input.read_at(16 * count, at)))
        self.doc_ids = [None if doc_id == _NULL else doc_id for doc_id, _ in index]
        self.starts = [start for _, start in index] + [at]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def read(self, i: int) -> bytes:
        """Ids of the i-th document, as bytes."""
        return self.unpacker.decompress(self.input.read_at(self.starts[i + 1] - self.starts[i], self.starts[i]))


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, start = TokenFile(folder, row["file"]), row["start"]
                for some in range(0, len(file), 500):
                    ids = [file.read(i) for i in range(some, min(some + 500, len(file)))]
                    starts = list(accumulate((len(x) // 4 for x in ids), initial=start))
                    start = starts.pop()
                    columns = [file.doc_ids[some : some + 500], starts, ids]
                    types = [pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["doc_id", "start", "ids"])

    return run


def read_tokens(listed: DataFrame, folder: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (binary), from the files that ``write_tokens`` lists."""
    ship_package(listed.sparkSession)
    files = listed.repartition(max(1, listed.count()), "file")
    return files.mapInArrow(_read(folder), "doc_id long, start long, ids binary")


def stored_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back and report where
    each document's ids begin, their number and their checksum."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = scratch_path(spark, "tokens")
    read = read_tokens(write_tokens(read_documents(spark, folder), target, path), target)
    return read.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
