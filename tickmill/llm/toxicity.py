"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of the beginnings of its words. Each term has a weight, and a vector whose
products with those of other terms weigh pairs, such as an insult next to the name of a group. A sum of single
weights cannot tell such pairs from their parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.samples import bounded_sample
from tickmill.llm.words import Words, slices

BITS = 20
#: Bytes of the beginning of a word that is a term of its own.
STEM = 5
#: Everything in ASCII but letters and digits parts words.
GAP = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, as pairs of row and bucket, by row."""
    words = Words(texts, GAP)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.firsts)).astype(np.int64)
    terms = np.concatenate([words.hashes(), ~words.hashes(STEM)]) >> np.uint64(64 - BITS)
    found = np.unique((np.concatenate([rows, rows]) << BITS) | terms.astype(np.int64))
    return found >> BITS, found & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """Place of each bucket among the terms in use (0: not used), their weights and their vectors."""

    place: np.ndarray
    base: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is toxic."""
        parts = []
        for begin, end in slices(texts):
            rows, terms = text_terms(texts[begin:end])
            used = self.place[terms]
            rows, used = rows[used > 0], used[used > 0]
            size = end - begin
            total = self.base + np.bincount(rows, self.weights[used], size)
            for factor in self.vectors.T:
                values = factor[used]
                total += (np.bincount(rows, values, size) ** 2 - np.bincount(rows, values * values, size)) / 2
            parts.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(parts) if parts else np.empty(0)


def term_lists(texts: pa.Array) -> pa.Array:
    """The distinct terms of each whole text, as bytes of 32-bit numbers."""
    found = []
    for begin, end in slices(texts):
        rows, terms = text_terms(texts[begin:end])
        cuts = np.searchsorted(rows, np.arange(end - begin + 1))
        found += [terms[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
    return pa.array(found, pa.binary())


def train(texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, factors: int = 4, passes: int = 60) -> ToxicityModel:
    """Fit the machine on terms that the two classes use differently, with adaptive gradient steps.

    Each text is given as its distinct terms. ``importance`` weighs each text, so that a sample with many toxic texts
    still gives honest scores.
    """
    rows = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    terms = np.concatenate(texts)
    n, positive = len(texts), float(toxic.sum())
    seen = np.bincount(terms, minlength=1 << BITS).astype(float)
    hits = np.bincount(terms, toxic[rows], 1 << BITS)
    # Chi-squared of the two-by-two table of term and class.
    spread = seen * (n - seen) * positive * (n - positive)
    contrast = n * (hits * n - seen * positive) ** 2 / np.maximum(spread, 1)
    chosen = np.flatnonzero((contrast > 20) & (seen >= 4))
    place = np.zeros(1 << BITS, np.int32)
    place[chosen] = np.arange(1, len(chosen) + 1)
    used = [places[places > 0] for places in (place[own] for own in texts)]
    rng = np.random.default_rng(0)
    share = np.clip((importance * toxic).sum() / max(importance.sum(), 1e-9), 1e-4, 1 - 1e-4)
    base, weights = float(np.log(share / (1 - share))), np.zeros(len(chosen) + 1)
    vectors = rng.normal(0, 0.01, (len(weights), factors))
    past = [1e-6, np.full_like(weights, 1e-6), np.full_like(vectors, 1e-6)]
    for _ in range(passes if len(chosen) else 0):
        for part in np.array_split(rng.permutation(n), max(1, n // 256)):
            own = np.zeros((len(part), len(weights)), np.float32)
            own[np.repeat(np.arange(len(part)), [len(used[i]) for i in part]), np.concatenate([used[i] for i in part])] = 1
            sums = own @ vectors
            scores = base + own @ weights + ((sums**2).sum(axis=1) - own @ (vectors**2).sum(axis=1)) / 2
            wrong = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - toxic[part]) * importance[part] / importance.mean() / len(part)
            pull = own.T @ wrong
            steps = [
                wrong.sum(),
                pull + 1e-5 * weights,
                own.T @ (wrong[:, None] * sums) - pull[:, None] * vectors + 1e-4 * vectors,
            ]
            past = [old + step**2 for old, step in zip(past, steps)]
            base -= 0.1 * steps[0] / past[0] ** 0.5
            weights -= 0.2 * steps[1] / np.sqrt(past[1])
            vectors -= 0.02 * steps[2] / np.sqrt(past[2])
    return ToxicityModel(place, float(base), weights, vectors)


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 3000) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``texts`` labels of each class are chosen first, so that only their texts are read, and only the terms of
    those leave the executors. A null text counts as empty, labels with a null are not used, and of rows that share a
    ``doc_id`` one is used. Without labels every text gets the same score.
    """
    usable = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts, chosen = {}, []
    for kind in (0, 1):
        own = usable.where(F.col("toxic") == kind)
        counts[kind] = own.count()
        chosen += bounded_sample(own, texts)
    wanted = F.broadcast(docs.sparkSession.createDataFrame(chosen, usable.schema))  # at most 2 * texts ids
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(wanted, "doc_id")
        .groupBy("toxic", "doc_id")
        .agg(F.max("text").alias("text"))
        .select("toxic", "doc_id", F.arrow_udf(term_lists, "binary")("text").alias("terms"))
        .collect()
    )
    if not rows:
        return ToxicityModel(np.zeros(1 << BITS, np.int32), -5.0, np.zeros(1), np.zeros((1, 1)))
    rows.sort(key=lambda row: (row.toxic, row.doc_id))
    toxic = np.array([row.toxic for row in rows], float)
    share = {kind: counts[kind] / max((toxic == kind).sum(), 1) for kind in counts}
    return train([np.frombuffer(row.terms, np.int32) for row in rows], toxic, np.array([share[row.toxic] for row in rows]))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)
