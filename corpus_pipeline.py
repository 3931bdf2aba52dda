"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept and is written as a
table in the shared work folder before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.llm.byte_pairs import encode_texts
from souqstar.llm.contamination import keep_clean
from souqstar.llm.near_copies import keep_one_of_each
from souqstar.llm.quality import keep_good, train_classifier
from souqstar.llm.repeated_spans import remove_repeats
from souqstar.llm.texts import read_documents, remove_written
from souqstar.session import scratch_path
from souqstar.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality."""
    return keep_good(docs, train_classifier(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark texts."""
    return keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts, with a digest of what they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``. What a stage wrote is removed when the
    next one is complete, so one or two copies of the corpus exist at a time."""
    docs, before = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        done, path = stage(spark, docs, sf_dir), scratch_path(spark, name)
        done.write.parquet(path)
        if before:
            remove_written(spark, before)
        docs, before = spark.read.schema(done.schema).parquet(path), path
    return docs
