"""Choice of documents that look like a target collection, by importance weights over hashed word runs.

Every run of words falls into one of a fixed number of buckets by its CRC-32. How much more often a bucket occurs
in the target than in the corpus is its gain, and the mean gain of a document's runs is its weight. Adding Gumbel
noise to the weights and keeping the highest sums draws documents without replacement, in proportion to the
exponential of their weights.

The CRCs are computed for distinct runs only. Runs of equal length form the rows of a matrix of bytes, and the
CRCs of all rows advance together, one column at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.steps import written
from tickmill.llm.words import LOWER, slices, text_bytes
from tickmill.session import new_run_dir

#: ASCII that is neither a digit nor a letter; it stands between words.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SPACE = 32


def crc_table() -> np.ndarray:
    """CRC-32 of every single byte value, before the final inversion (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


CRC_TABLE = crc_table()


def matrix_crcs(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a matrix of bytes, column by column."""
    crcs = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in rows.T:
        crcs = CRC_TABLE[(crcs ^ column) & np.uint32(255)] ^ (crcs >> np.uint32(8))
    return ~crcs


def crcs_of(features: pa.Array) -> np.ndarray:
    """CRC-32 of every distinct feature, a binary array without nulls.

    Features of one length are handled as a matrix. A length with fewer features than bytes is handled row by row.
    """
    _, offsets, data = features.buffers()
    starts = np.frombuffer(offsets, np.int64)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    lengths = np.diff(starts)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    out = np.empty(len(features), np.uint32)
    for bucket in np.split(order, cuts) if len(order) else []:
        length = int(lengths[bucket[0]])
        if len(bucket) < length:
            out[bucket] = [zlib.crc32(data[starts[row] : starts[row] + length]) for row in bucket]
        else:
            out[bucket] = matrix_crcs(data[starts[bucket][:, None] + np.arange(length)])
    return out


def word_runs(texts: pa.Array, longest: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each number of words up to ``longest``: all runs of that many words, and the text that each lies in.

    Words are joined by one space; A-Z count as lower case.
    """
    raw, text_starts = text_bytes(texts)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], GAPS[raw], [True]])))
    starts, ends = edges[::2], edges[1::2]
    text_of = np.searchsorted(text_starts, starts, "right") - 1
    # The words again, each followed by one space.
    keep = ~GAPS[raw]
    keep[ends[ends < len(raw)]] = True
    joined = np.where(GAPS[raw], np.uint8(SPACE), LOWER[raw])[keep]
    begins = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    for size in range(1, longest + 1):
        count = max(len(starts) - size + 1, 0)
        inside = np.flatnonzero(text_of[:count] == text_of[size - 1 : size - 1 + count])
        a, lengths = begins[inside], begins[inside + size] - 1 - begins[inside]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = joined[np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], lengths)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(inside), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        yield runs, text_of[inside]


def text_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word runs, text after text; the number of runs of each text; the number of its words."""
    found, owners = [], []
    for runs, owner in word_runs(texts, longest):
        coded = runs.dictionary_encode()
        crcs = crcs_of(coded.dictionary)
        found.append((crcs % np.uint32(buckets)).astype(np.int32)[coded.indices.to_numpy(zero_copy_only=False)])
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    sizes = np.bincount(owner, minlength=len(texts))
    return np.concatenate(found)[order], sizes, np.bincount(owners[0], minlength=len(texts))


def hashed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the ``buckets`` of the word runs of every row of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                found, sizes, n_words = text_buckets(batch["text"][begin:end], longest, buckets)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][begin:end], pa.array(n_words, pa.int64()), pa.array(sizes, pa.int64()), lists],
                    ["doc_id", "n_words", "n_features", "buckets"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, n_words long, n_features long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences in each bucket over all rows of ``features``; a task sends one row for each bucket it met."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, smoothed by one."""
    n, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(seed: str) -> Column:
    """Gumbel noise in thousandths, fixed for each ``doc_id`` and seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the highest ``percent`` of the ``eligible`` rows from 1 on in ``rank``, ties by ``doc_id``.

    Scores are whole thousandths of a logarithm, so there are at most some 100,000 different ones however many rows
    there are. The place at which each score begins comes from their counts; only rows of one score are sorted.
    """
    counts = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = counts.select(
        "score",
        (F.sum("n").over(above) - F.col("n")).alias("before"),
        F.floor(F.sum("n").over(everyone) * percent / 100).alias("wanted"),
    ).where("before < wanted")
    equal = Window.partitionBy("score", "eligible").orderBy("doc_id")
    place = F.col("before") + F.row_number().over(equal)
    return (
        scored.join(begins, "score", "left")
        .withColumn("rank", F.when(F.col("eligible") & (place <= F.col("wanted")), place))
        .drop("before", "wanted")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: str = "0",
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) that have ``least_words`` words, to resemble ``target``.

    ``target`` has a ``text`` column. Features are all runs of one to ``longest`` words. Returns one row for each row
    of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight with noise) and ``rank``, from 1 for the
    first one drawn, null for what is not drawn. A text that is null or has no words has weight 0 and is drawn only
    if ``least_words`` is 0. Equal rows get equal scores and neighbouring ranks; rows without an id share their noise.
    An empty target weighs rare features a little higher. Other columns are ignored.
    """
    root = new_run_dir(docs.sparkSession, "resampling")
    features = written(hashed(docs, longest, buckets), f"{root}/features")
    wanted = hashed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = gains_of(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_features"].to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[batch["buckets"].flatten().to_numpy(zero_copy_only=False)])])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(sizes, 1)
            columns = [batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = weighed.select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + noise(seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    return ranked(written(scored, f"{root}/scores"), percent).drop("eligible").select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")
    )
