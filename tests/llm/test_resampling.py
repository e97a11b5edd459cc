"""Importance resampling against a plain version of the same sums."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickmill.llm.resampling import crcs_of, resample

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").translate(UPPER))


def features(text: str | None, longest: int, buckets: int) -> list[int]:
    words = words_of(text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(docs: list[tuple], items: list[str | None], percent: int, longest: int, buckets: int, least: int) -> list[tuple]:
    own = [(doc_id, features(text, longest, buckets), len(words_of(text))) for doc_id, text in docs]
    corpus = Counter(b for _, found, _ in own for b in found)
    target = Counter(b for text in items for b in features(text, longest, buckets))
    s_all, t_all = sum(corpus.values()), sum(target.values())
    rows = []
    for doc_id, found, n_words in own:
        gains = [
            math.floor(1000 * math.log((target[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets)))) for b in found
        ]
        weight = math.floor(Fraction(sum(gains), len(gains))) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    drawn = sorted((row for row in rows if row[5] >= least), key=lambda row: (-row[3], row[0]))
    for place, row in enumerate(drawn[: percent * len(drawn) // 100], 1):
        row[4] = place
    return sorted(tuple(row[:5]) for row in rows)


def run(spark, docs, items, **options):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, n_words string, score int")
    target = spark.createDataFrame([(t,) for t in items], "text string")
    return sorted(tuple(row) for row in resample(table, target, seed="7", **options).collect())


def test_matches_plain_sums(spark):
    base = ["The cat SAT on a mat.", "É un élan, déjà-vu 42!", "a b c d e f g", "", None, "...", "x" * 5000, "one\x00two\nthree", "日本 語"]
    docs = [(i, (base[i % 9] or "") * (i % 4) if base[i % 9] is not None else None) for i in range(120)]
    items = ["the cat", "a mat 42", None, ""]
    for longest in (1, 3):
        options = {"percent": 30, "longest": longest, "buckets": 50}
        assert run(spark, docs, items, least_words=2, **options) == expected(docs, items, least=2, **options)


def test_empty_tables(spark):
    assert run(spark, [], ["a"]) == []
    assert [row[4] for row in run(spark, [(1, "a b"), (2, None)], [], percent=100, least_words=0)] != [None, None]


def test_equal_rows_get_neighbouring_ranks(spark):
    found = run(spark, [(1, "a b c")] * 3, ["a"], percent=100, least_words=1)
    assert [row[4] for row in found] == [1, 2, 3] and len({row[3] for row in found}) == 1


def test_matrix_and_row_crcs_agree():
    values = [b"", b"a", b"bc", b"de", b"fg", b"\xff" * 300, *[bytes([i, 7, i]) for i in range(200)]]
    assert crcs_of(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(value) for value in values]
    assert crcs_of(pa.array([], pa.large_binary())).dtype == np.uint32
