from __future__ import annotations

import random
from collections import Counter

from tickmill.llm.repeated_lines import LineRuns, count_lines, drop_repeated_lines

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(BLANKS).translate(LOWER)


def expected(texts: list[str | None], least: int) -> list[tuple]:
    lines = [(text or "").split("\n") for text in texts]
    seen = Counter(k for own in lines for k in {key(line) for line in own})
    out = []
    for own in lines:
        kept = [line for line in own if not key(line) or seen[key(line)] < least]
        out.append(("\n".join(kept), len(own), len(own) - len(kept)))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    lines = ["Home", " home\t", "HOME\r", "", "  ", "É", "é", " x", "x", "The end."] + [f"line {i}" for i in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(0, 12))) for _ in range(300)]
    return [None, "", "\n", "Home\nHome\nHome", "\n".join(f"own {i}" for i in range(20000)) + "\nhome", *texts]


def test_dropped_lines_match_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, 1, "k") for i, text in enumerate(texts)], "doc_id long, text string, n_lines int, digest string")
    for batches in (1, 6):
        rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, 10, batches).collect()}
        assert [rows[i] for i in range(len(texts))] == expected(texts, 10)


def test_repeated_rows_and_null_ids_count_one_by_one(spark):
    texts = ["same\nown a"] * 6 + ["same\nown b"] * 4
    docs = spark.createDataFrame([(None if i % 2 else 1, text) for i, text in enumerate(texts)], "doc_id long, text string")
    rows = drop_repeated_lines(docs, 10).collect()
    assert sorted(r.text for r in rows) == sorted(text.split("\n")[1] for text in texts)


def test_runs_are_compacted_and_keep_their_counts(spark, scratch):
    runs = LineRuns(spark, scratch, min_docs=3, fanout=2)
    for _ in range(5):
        runs.add(count_lines(spark.createDataFrame([(1, "often\nnow")], "doc_id long, text string")))
    runs.add(count_lines(spark.createDataFrame([(1, "rare")], "doc_id long, text string")))
    assert [len(level) for level in runs.levels] == [0, 1, 1]
    assert runs.frequent().count() == 2
    assert runs.counts().count() == 3


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
