"""Encoding, token counts and token files against the tokenizer libraries."""

import base64
import hashlib
import os
import random
import zlib
from array import array

import pytest
import tiktoken
from tokenizers import Tokenizer

from souqstar.llm import token_files
from souqstar.llm.byte_pairs import Utf8Stream, decode_stream, decode_texts, encode_texts, encoder
from souqstar.llm.token_counts import CHUNK, count_tokens, counter
from souqstar.llm.token_files import TokenFile, read_tokens, write_tokens
from souqstar.llm.transducer import Transducer, Vocabulary, split_words

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "A plain text, isn't it?",
    "A plain text, isn't it?",
    "tabs\t\tand  blanks \n\n at the end  \n",
    "a" * 5000 + "!" * 300 + " " * 400 + "b",
    "año 2024年 🙂🙂   é \x00\x1c",
    "before<|endoftext|> after  <|endoftext|>",
    "very long " * (CHUNK // 4) + "x" * (2 * CHUNK) + " end",
]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, text, "mine", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


def random_text(rng):
    return rng.choice(
        [
            lambda: "".join(rng.choice("abthe e'sn \n\t .,!-=") for _ in range(rng.randint(0, 60))),
            lambda: rng.choice("ae -=ä\n.0") * rng.randint(1, 300),
            lambda: "".join(chr(rng.choice([*range(32, 600), *range(0x4E00, 0x4E40), 0x1F642, 0x3000])) for _ in range(30)),
        ]
    )()


def test_transducer_equals_library_on_random_texts(library):
    rng, coder = random.Random(5), encoder(RANKS)
    for text in [random_text(rng) for _ in range(1500)]:
        assert array("I", coder.encode(text)).tolist() == library.encode_ordinary(text), repr(text)


def test_transducer_starts_afresh_when_full(library, monkeypatch):
    monkeypatch.setattr("souqstar.llm.transducer.MAX_STATES", 20)
    transducer = Transducer(Vocabulary.from_ranks(RANKS))
    for word in " transducer determinised vocabulary neighbours".split(" "):
        ids = [token for part in split_words(word) for token in transducer.run(part)] if word else []
        assert ids == library.encode_ordinary(word)
    assert len(transducer._states) < 60


def test_encode_and_decode_round_trip(table, library):
    encoded = encode_texts(table, RANKS)
    assert encoded.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    for row in encoded.collect():
        text = TEXTS[row.doc_id] or ""
        assert array("I", bytes(row.ids)).tolist() == library.encode_ordinary(text)
        assert row.n_tokens == len(row.ids) // 4
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    decoded = {row.doc_id: row.text for row in decode_texts(encoded, RANKS).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(TEXTS)}


def test_decoding_holds_back_unfinished_characters():
    text = "é€🙂 a"
    for size in range(1, 5):
        stream, data = Utf8Stream(), text.encode()
        parts = [stream.feed(data[i : i + size]) for i in range(0, len(data), size)]
        assert "".join(parts) + stream.close() == text
    stream = Utf8Stream()
    assert (stream.feed("🙂".encode()[:3]), stream.close()) == ("", "�")
    assert "".join(decode_stream(encoder(RANKS).vocabulary, [])) == ""


def test_counts_equal_library(table):
    tokenizer = Tokenizer.from_file(JSON)
    rows = count_tokens(table, JSON, limit=5).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 5)


def test_chunk_maps_compose_in_any_grouping():
    tokens, rng = counter(JSON), random.Random(3)
    for _ in range(100):
        text = random_text(rng) + "<|endoftext|>" + random_text(rng)
        cuts = sorted({0, len(text), *(rng.randrange(len(text)) for _ in range(6))})
        maps = [tokens.chunk_map(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        from_left = [maps[0]]
        for chunk in maps[1:]:
            from_left.append(tokens.compose(from_left[-1], chunk))
        assert tokens.scan(maps) == from_left
        whole = from_left[-1]
        total = tokens.between(whole.head) + whole.count + tokens.between(whole.tail or "")
        assert total == tokens.between(text)


def test_ids_by_words_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "MAX_WORDS", 50)
    monkeypatch.setattr(token_files, "BATCH", 3)
    rng, words, whole = random.Random(12), token_files.WordIds(JSON), Tokenizer.from_file(JSON)
    parts = ["a", "Word", "don't", "'s", "9", "é", "Ġ", "你好", "x,", "...", "!", "<|endoftext|>", " ", " ", " ", "\n", "\t", "\x1c"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        for some in (text, random_text(rng)):
            assert array("I", words.encode(some)).tolist() == whole.encode(some, add_special_tokens=False).ids, repr(some)


def test_token_files(spark, table, tmp_path):
    tokenizer, folder = Tokenizer.from_file(JSON), str(tmp_path / "tokens")
    listed = write_tokens(table.repartition(3), folder, JSON)
    rows = {row.doc_id: row for row in read_tokens(listed, folder).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert rows[i].start == start and array("I", bytes(rows[i].ids)).tolist() == ids
        start += len(ids)
    file = TokenFile(folder, listed.first().file)
    assert zlib.crc32(file.read(1)) == zlib.crc32(bytes(rows[file.doc_ids[1]].ids))


def test_token_files_of_an_empty_table_and_null_ids(spark, table, tmp_path):
    empty = write_tokens(table.limit(0), str(tmp_path / "empty"), JSON)
    assert read_tokens(empty, str(tmp_path / "empty")).collect() == []
    rows = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    listed = write_tokens(rows, str(tmp_path / "null"), JSON)
    assert sorted(r.doc_id or -1 for r in read_tokens(listed, str(tmp_path / "null")).collect()) == [-1, 3, 3]
    assert encode_texts(table.limit(0), RANKS).collect() == count_tokens(table.limit(0), JSON).collect() == []
