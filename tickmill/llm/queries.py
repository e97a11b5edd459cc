"""Jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

They apply the operators of this package to the whole ``documents`` table and give compact results: ids, counts
and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.llm.alignment import align_tokenizers, count_links
from tickmill.llm.exact_copies import group_copies
from tickmill.llm.jaccard_join import group_near_copies
from tickmill.llm.language import fit_languages, language_of
from tickmill.llm.leaks import leaks_in
from tickmill.llm.packing import pack_documents
from tickmill.llm.personal import KINDS, find_personal_data
from tickmill.llm.repeated_lines import drop_repeated_lines
from tickmill.llm.repeats import remove_repeats
from tickmill.llm.resampling import resample
from tickmill.llm.secrets import find_secrets
from tickmill.llm.toxicity import fit_toxicity, toxicity_of
from tickmill.session import prepare


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """A fixed part of the documents, from 0 to ``folds`` - 1, for holding some back from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds in four."""
    docs = documents(spark, data_dir)
    model = fit_languages(docs.where(fold(4) != 2))
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits and the place."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = documents(spark, data_dir).select("doc_id", F.explode(leaks_in(F.col("text"), items)).alias("leak"))
    return found.select("doc_id", "leak.*")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four folds in five."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(5) != 0).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity_of(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one document of the group that stays."""
    return group_copies(documents(spark, data_dir))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings of 100 bytes that occur earlier in the corpus."""
    kept = remove_repeats(documents(spark, data_dir), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document among those that share at least four fifths of their five-word shingles."""
    return group_near_copies(documents(spark, data_dir)).drop("row_no", "kept")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the lines that at least 10 documents share."""
    kept = drop_repeated_lines(documents(spark, data_dir), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces into which every document is cut for training, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, data_dir), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials: known forms, and strings that look random."""
    found = find_secrets(documents(spark, data_dir))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *span_columns(["assign", "access", "hex"], known))


def span_columns(kinds: list[str], known: Column) -> list[Column]:
    """The number of ``known`` spans of each kind, a digest of these spans, and all ``spans`` as text."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [*map(number, kinds), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")]


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: known forms, and what looks and is used like them."""
    found = find_personal_data(documents(spark, data_dir))
    return found.select("doc_id", *span_columns(KINDS, F.filter("spans", lambda s: s["known"])))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return count_links(align_tokenizers(documents(spark, data_dir), *files).select("*", digest).drop("groups"))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn to resemble the benchmark items in their words."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample(documents(spark, data_dir), items, percent=10, longest=1, buckets=10_000, least_words=20, seed="2024")
