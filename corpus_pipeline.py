"""Prepares a folder of documents for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read again as the
``docs`` of the next. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.llm.jaccard_join import drop_near_copies
from tickmill.llm.language import fit_languages, language_of
from tickmill.llm.leaks import leaks_in
from tickmill.llm.packing import pack_documents
from tickmill.llm.repeated_lines import drop_repeated_lines
from tickmill.llm.steps import written
from tickmill.session import new_run_dir, prepare


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language the corpus has labels for."""
    return docs.where(language_of(F.col("text"), fit_languages(docs))["accepted"])


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that at least 10 documents share; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(leaks_in(F.col("text"), items)) == 0)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences with the tokenizer in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near copies", distinct_documents),
    ("benchmarks", unseen_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, keeping each result in the shared folder."""
    root = new_run_dir(prepare(spark), "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"{root}/{number}")
    return docs
