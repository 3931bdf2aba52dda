"""The pipeline from documents to token ids, and the corpus reports, on a small odd table."""

import base64
import hashlib
import os
import random
import struct

import pytest
import tiktoken

import corpus_pipeline
from souqstar.llm import byte_pairs, token_files

SCHEMA = "doc_id long, text string, source string, row string, _spans string, n_words long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up prose with copies, nulls, a benchmark passage and columns with clashing names."""
    rng, root = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(600)]
    prose = lambda n: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n))
    texts = [prose(10) for _ in range(60)]
    item = prose(3)
    texts += [texts[0], texts[1], item + " " + prose(2), None, "", "too short", "日本語のテキスト。" * 30]
    rows = [(i, text, None if i % 7 == 0 else "x", "y", "z", i) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    root, texts = corpus
    ids = {row.doc_id: row for row in corpus_pipeline.run(spark, root).collect()}
    # The copies, the benchmark passage and what is too short go.
    assert set(ids) == set(range(60))
    for doc_id, row in ids.items():
        assert row.decoded_sha256 == hashlib.sha256(texts[doc_id].encode()).hexdigest()


def test_pipeline_of_an_empty_table(spark, corpus, tmp_path):
    root, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_reports_of_ids_equal_the_libraries(spark, corpus):
    root, texts = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(data): int(rank) for data, rank in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}
    digest = lambda x: hashlib.sha256(struct.pack(f"<{len(x)}I", *x)).hexdigest()
    got = {row.doc_id: (row.n_tokens, row.ids_sha256) for row in byte_pairs.encoding_digests(spark, root).collect()}
    assert got == {i: (len(x), digest(x)) for i, x in ids.items()}
    start, rows = 0, {row.doc_id: row for row in token_files.stored_token_digests(spark, root).collect()}
    for i, x in ids.items():
        assert (rows[i].start, rows[i].n_tokens) == (start, len(x) + 1)
        start += len(x) + 1


def test_tables_of_words_leave_out_long_unspaced_texts():
    coder = byte_pairs.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    before = len(coder)
    for i in range(50):
        coder.encode("".join(chr(0x4E00 + (7 * i + j) % 900) for j in range(200)))
    assert len(coder) == before
