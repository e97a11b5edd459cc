"""Language identification with averaged embeddings of hashed subwords.

Every run of two to four bytes of a text has an embedding, looked up by its hash. A text is the average of its
embeddings, and a linear softmax over that average gives the language. Both parts are trained together by
stochastic gradient descent. Held-back texts then set the temperature of the softmax, so that scores are
honest probabilities, and the score below which a text is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.samples import bounded_sample
from tickmill.llm.words import BLANK, LOWER, slices, text_bytes

BITS = 16
WIDTHS = (2, 3, 4)
PLAIN = np.where(BLANK, np.uint8(32), LOWER)
NO_LANGUAGE = "und"


def subword_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each width the buckets of all runs of bytes, by where they start."""
    codes = PLAIN[data].astype(np.uint32)
    runs = codes
    for width in WIDTHS:
        runs = (runs[:-1] << np.uint32(8)) | codes[width - 1 :] if len(runs) > 1 else runs[:0]
        yield (runs * np.uint32(2654435761) + np.uint32(width * 40503)) * np.uint32(2246822519) >> np.uint32(32 - BITS)


@dataclass
class LanguageModel:
    """Languages, what each bucket adds to their logits, and the calibration."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row for each text. Every whole text is read, in slices of bounded size."""
        parts = [self._slice(texts[begin:end]) for begin, end in slices(texts)]
        return np.concatenate(parts) if parts else np.empty((0, len(self.languages)))

    def _slice(self, texts: pa.Array) -> np.ndarray:
        data, starts = text_bytes(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for width, buckets in zip(WIDTHS, subword_buckets(data)):
            ends = np.maximum(starts[1:] - width, starts[:-1])  # the closing line break belongs to no run
            for language, column in enumerate(self.logits):
                sums = np.concatenate([[0.0], np.cumsum(column[buckets], dtype=np.float64)])
                total[:, language] += sums[np.minimum(ends, len(buckets))] - sums[np.minimum(starts[:-1], len(buckets))]
            count += ends - starts[:-1]
        return softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)


def subword_counts(texts: pa.Array) -> pa.Array:
    """The distinct buckets of each whole text and how often each occurs, packed for ``subword_shares``.

    Gaps between buckets and counts are mostly small, so packing takes a small part of the memory they would need.
    """
    rows = []
    for text in texts:
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        buckets, counts = np.unique(np.concatenate([*subword_buckets(data), np.zeros(0, np.uint32)]), return_counts=True)
        gaps = np.diff(buckets.astype(np.int64), prepend=0)
        rows.append(zlib.compress(np.concatenate([gaps, counts]).astype(np.uint32).tobytes(), 1))
    return pa.array(rows, pa.binary())


def subword_shares(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share that each has of it, from its ``subword_counts``."""
    gaps, counts = np.frombuffer(zlib.decompress(packed), np.uint32).reshape(2, -1)
    counts = counts.astype(np.float32)
    return np.cumsum(gaps, dtype=np.int64), counts / max(counts.sum(), 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(
    texts: list[bytes], labels: list[str], width: int = 16, passes: int = 4, rate: float = 4.0, rejected: float = 0.002
) -> LanguageModel:
    """Fit a model by gradient descent, keeping back every fifth text for the calibration.

    Each text is given as its ``subword_counts``, which are unpacked only while in use. ``rejected`` is the share of texts of a
    known language that may fall below ``least_score``.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros(0))
    rng = np.random.default_rng(0)
    target = np.searchsorted(languages, labels)
    held = np.arange(len(texts)) % 5 == 4
    table = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    usable = np.array([i for i, text in enumerate(texts) if not held[i] and len(subword_shares(text)[0])], np.int64)
    steps = max(1, passes * -(-len(usable) // 16))
    step = 0
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(usable), max(1, -(-len(usable) // 16))):
            if not len(chosen):
                continue
            found = [subword_shares(texts[i]) for i in chosen]
            sizes = np.array([len(buckets) for buckets, _ in found])
            buckets, shares = map(np.concatenate, zip(*found))
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            mean = np.add.reduceat(table[buckets] * shares[:, None], starts, axis=0)
            wrong = softmax(mean @ weights + bias)
            wrong[np.arange(len(chosen)), target[chosen]] -= 1
            speed = rate * (1 - step / steps)
            back = np.repeat((-speed * wrong @ weights.T).astype(np.float32), sizes, axis=0)
            weights -= (speed / len(chosen) * (mean.T @ wrong)).astype(np.float32)
            bias -= (speed / len(chosen) * 0.1 * wrong.sum(axis=0)).astype(np.float32)
            np.add.at(table, buckets, back * shares[:, None])
            step += 1
    model = LanguageModel(languages, np.ascontiguousarray((table @ weights).T), bias)
    checks = np.flatnonzero(held)
    if len(checks):
        found = (subword_shares(texts[i]) for i in checks)
        scores = np.array([(model.logits[:, buckets] * shares).sum(axis=1) + bias for buckets, shares in found])
        _calibrate(model, scores, target[checks], rejected)
    return model


def _calibrate(model: LanguageModel, scores: np.ndarray, target: np.ndarray, rejected: float) -> None:
    """Set the temperature with the best likelihood, then the score that few known texts fall below."""

    def loss(temperature: float) -> float:
        right = softmax(scores / temperature)[np.arange(len(target)), target]
        return -np.log(np.maximum(right, 1e-9)).mean()

    model.temperature = min(np.geomspace(0.05, 5, 15), key=loss)
    best = np.sort(softmax(scores / model.temperature).max(axis=1))
    # With few texts the limit lies between 0 and the lowest score, nearer to it the more there are.
    model.least_score = float(np.interp(rejected * (len(best) + 1), np.arange(len(best) + 1), [0.0, *best]))


def fit_languages(labelled: DataFrame, texts: int = 3000) -> LanguageModel:
    """Train on at most ``texts`` rows of ``labelled`` (``text``, ``lang``), each read whole.

    Only the counts of their subwords leave the executors, whose size is bounded however long a text is. Rows with a
    null text or language are not used; repeated rows are chosen together and count as often as they are chosen.
    """
    counts = F.arrow_udf(subword_counts, "binary")
    rows = labelled.where("text is not null and lang is not null").select(
        counts("text").alias("found"), "lang", F.xxhash64(*labelled.columns).alias("order")
    )
    sample = bounded_sample(rows, texts, "order")
    return train([row.found for row in sample], [row.lang for row in sample])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Language of each text as a struct: ``lang``, ``score`` (0 to 1) and ``accepted``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model has no
    language. ``accepted`` is false for these and for scores below the calibrated limit.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = model.probabilities(texts)
        best = found.argmax(axis=1)
        langs = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([langs, pa.array(found.max(axis=1), pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return nothing
    found = predict(text)
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(readable, found["lang"]).otherwise(F.lit(NO_LANGUAGE)).alias("lang"),
        F.when(readable, found["score"]).otherwise(F.lit(0.0)).alias("score"),
        (readable & (found["score"] >= model.least_score)).alias("accepted"),
    )
