from __future__ import annotations

import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.splits import changing_splits
from tickmill.llm import jaccard_join
from tickmill.llm.jaccard_join import allocate, bands_up_to, drop_near_copies, group_near_copies, index_entries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "THE", "the"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts: list[str | None] = [None, "", " \n ", "one", "One", "one two", "a b c d e", "a b c d E", "a b c d e f"]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 9, 15, 40, 120, 400]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 2, 6])):
            changed = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            cut = rng.randrange(0, 1 + len(words) // 12)
            texts.append("\n".join(changed[cut:]))
        if rng.random() < 0.3:
            texts.append(" ".join(words[:30]) + " " + passage)
    order = list(range(len(texts)))
    rng.shuffle(order)
    return dict(zip(order, texts))


def test_groups_match_comparing_all_pairs(spark, scratch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node int")
    docs.repartition(5).write.parquet(f"{scratch}/docs")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(spark.read.parquet(f"{scratch}/docs")).collect()}
    assert found == expected(texts)


def test_rows_are_found_again_when_the_table_is_split_anew(spark, scratch, monkeypatch):
    texts = made_up_texts()
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    with changing_splits(spark, monkeypatch, jaccard_join):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(docs).collect()}
    with changing_splits(spark, monkeypatch, jaccard_join):
        kept = {r.doc_id: r.text for r in drop_near_copies(docs).collect()}
    groups = expected(texts)
    assert found == groups
    assert kept == {i: texts[i] for i, (_, group) in groups.items() if i == group}


@pytest.mark.parametrize("deletions", [False, True])
def test_similar_sets_always_share_an_entry(deletions):
    rng = np.random.default_rng(2)
    limit = Fraction(4, 5)
    begins = bands_up_to(3000)
    plans = [(allocate(a, b, limit, 10**12 if deletions else 1)[0], deletions) for a, b in zip(begins, begins[1:])]
    for _ in range(3000):
        size = int(rng.choice([1, 2, 4, 5, 6, 9, 13, 30, 60, 200]) * rng.uniform(1, 2))
        union = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
        lost = rng.integers(0, len(union) // 5 + 1)
        sides = rng.permutation(len(union))[:lost]
        cut = rng.integers(0, lost + 1)
        a, b = np.delete(union, sides[:cut]), np.delete(union, sides[cut:])
        assert np.intersect1d(index_entries(a, begins, plans, limit), index_entries(b, begins, plans, limit)).size


def test_cost_decides_for_deletions_only_among_many_sets():
    begins = bands_up_to(400)
    few = [allocate(a, b, Fraction(4, 5), 1000)[1] for a, b in zip(begins, begins[1:])]
    many = [allocate(a, b, Fraction(4, 5), 10**12)[1] for a, b in zip(begins, begins[1:])]
    assert sum(few) < sum(many)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "x y"), (7, "x y"), (7, "x y"), (None, "z"), (None, None)], "doc_id long, text string")
    rows = group_near_copies(docs).collect()
    assert sorted((r.component_id is None, r.component_id or 0) for r in rows) == [(False, 7)] * 3 + [(True, 0)] * 2
    assert group_near_copies(docs.limit(0)).count() == 0


def test_the_index_of_a_document_stays_small_in_a_large_corpus():
    begins, limit = bands_up_to(1500), Fraction(4, 5)
    values = np.unique(np.random.default_rng(4).integers(0, 2**64, 500, dtype=np.uint64))

    def entries(documents: int) -> int:
        plans = [allocate(a, b, limit, 1 + documents // 10) for a, b in zip(begins, begins[1:])]
        return len(index_entries(values, begins, plans, limit))

    assert entries(10_000_000) <= 1.1 * entries(50_000)


def test_finished_steps_are_removed_before_the_kept_rows_are_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard_join, "new_run_dir", lambda _, name: f"{scratch}/{name}")
    kept = drop_near_copies(spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c")], "doc_id long, text string"))
    assert sorted(os.listdir(f"{scratch}/near-copies")) == ["kept", "rows"]
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
