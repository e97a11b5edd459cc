from __future__ import annotations

import hashlib
from collections import defaultdict

from tickmill.llm.exact_copies import group_copies


def test_groups_match_a_plain_grouping(spark):
    texts = ["a", "A", "", None, "a ", "é\n", "x" * 5000]
    data = [(i, texts[i * i % len(texts)], f"s{i}") for i in range(80)]
    data += [(1000 + i, "hot", "s") for i in range(3000)]
    docs = spark.createDataFrame(data, "doc_id long, text string, digest string").repartition(7)
    groups = defaultdict(list)
    for i, text, _ in data:
        groups[text or ""].append(i)
    found = {r.doc_id: tuple(r)[1:] for r in group_copies(docs).collect()}
    assert len(found) == len(data)
    for i, text, _ in data:
        own = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert found[i] == (max(own), len(own), i == max(own), digest)


def test_one_row_stays_when_ids_are_null_or_repeat(spark):
    data = [(None, "n"), (None, "n"), (4, "r"), (4, "r"), (3, "r"), (None, "r"), (9, None), (9, "")]
    rows = group_copies(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert len(rows) == len(data)
    kept = sorted((r.keep_id is not None, r.keep_id, r.group_size) for r in rows if r.kept)
    assert kept == [(False, None, 2), (True, 4, 4), (True, 9, 2)]


def test_empty_table(spark):
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
