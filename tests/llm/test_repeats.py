from __future__ import annotations

import random

import pytest

from tests.llm.splits import changing_splits
from tickmill.llm import repeats
from tickmill.llm.repeats import remove_repeats, repeated_strings


def expected(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\x01" * length
            seen.add(data[at : at + length])
        spans = sum(1 for at, flag in enumerate(gone) if flag and (not at or not gone[at - 1]))
        out[doc_id] = (bytes(b for b, flag in zip(data, gone) if not flag), len(data), sum(gone), spans)
    return out


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(9)
    words = ["the", "and", "één", "of", "tion", "é𝒳", "a", "\n"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = line(60), line(300)
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "abcdefg " * 60, "x" * 99 + "y" + "x" * 99, passage]
    for _ in range(60):
        texts.append(line(rng.randrange(80)) + passage[rng.randrange(40) :] + line(rng.randrange(80)))
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy)[rng.randrange(200) :])
    texts += [base] * 5 + [base + passage + base]
    # Texts of their own that repeat themselves after about as many bytes as there are runs in a string.
    texts += ["".join(rng.choice("bcdfghjk") for _ in range(period)) * 5 for period in (68, 69, 70)]
    texts.append(("".join(rng.choice("lmnpqrst") for _ in range(68)) + "\n") * 3)
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


def test_removed_bytes_match_looking_up_every_string(spark, scratch):
    data = made_up_texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in data], "doc_id long, text string, start int")
    docs.repartition(6).write.parquet(scratch + "/docs")
    rows = remove_repeats(spark.read.parquet(scratch + "/docs")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected(data, 100)


def test_rows_are_found_again_when_the_table_is_split_anew(spark, scratch, monkeypatch):
    rng = random.Random(3)
    shared = "".join(rng.choice("abcdefgh") for _ in range(150))
    data = [(i, f"{i:03}" * i + shared[i:] + f"{i:03}") for i in range(40)]
    spark.createDataFrame(data, "doc_id long, text string").repartition(8).write.parquet(scratch + "/docs")
    with changing_splits(spark, monkeypatch, repeats):
        rows = remove_repeats(spark.read.parquet(scratch + "/docs")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected(data, 100)


@pytest.mark.parametrize("seed", range(5))
def test_repeated_strings_match_a_lookup(seed):
    rng = random.Random(seed)
    texts = [bytes(rng.choice(b"ab" if rng.random() < 0.9 else b"abc") for _ in range(rng.randrange(60))) for _ in range(40)]
    seen: set[bytes] = set()
    want = []
    for text in texts:
        for at in range(len(text) + 1):
            own = text[at : at + 40]
            want.append(len(own) == 40 and own in seen)
            if len(own) == 40:
                seen.add(own)
    assert repeated_strings(texts, 40).tolist() == want


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    long = "word by word " * 3 + "and then the whole text of this row is long enough to have a string of one hundred bytes"
    docs = spark.createDataFrame([(None, long), (1, long), (1, long)], "doc_id long, text string").coalesce(1)
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, len(long), len(long)]
    assert remove_repeats(docs.limit(0)).count() == 0
