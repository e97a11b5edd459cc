"""Personal data in text. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tickmill.llm.boosting import fit
from tickmill.llm.personal import find_personal_data
from tickmill.llm.places import matches


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


KNOWN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]
PARTS = [
    "a@b.c", "_x@y.z", "1.2.3.4", "255.256.1.1", "300.1.1.1.5.6", "+1 (234) 567-8901", "+", "4111 1111 1111 1111", "4111-1111-1111-1111 5",
    " ", "-", "..", "(555)", "0049", "@", "x.y-z", "é", "😀", "12", "345", "00000255.1.1.1", "call ", "\n",
]


def expected(text: str | None) -> list[tuple]:
    found = [(m.start(), k, m.end()) for k, (form, ok) in enumerate(KNOWN) for m in re.finditer(form, text or "") if ok(m[0])]
    return sorted(found)


def found_in(spark, texts: list, **options) -> dict:
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {row.doc_id: row.spans for row in find_personal_data(table.repartition(4), **options).collect()}


def test_known_forms_match_python(spark):
    rng = random.Random(3)
    texts = [None, "", *["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14))) for _ in range(1500)]]
    found = found_in(spark, texts)
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        assert [(s.start, s.rank, s.end) for s in found[number] if s.known] == expected(text), text


def test_long_texts(spark):
    texts = ["1" * 200_000, "a.b@" + "c." * 30_000 + "d", "1.2.3.4 " * 30_000, "a" * 300_000, "+1" + " " * 100_000, "1 2 3 4 " * 40_000]
    found = found_in(spark, texts)
    assert [len([s for s in found[k] if s.known]) for k in range(6)] == [0, 1, 30_000, 0, 0, 0]


def test_accepts_a_number_used_like_known_ones(spark):
    known = [f"call me at +1 (2{k % 90 + 10}) 555-{1000 + k} now" for k in range(200)]
    other = [f"order 2024-{k + 100}-{k + 200} page {k}.{k}.{k}" for k in range(200)]
    found = found_in(spark, [*known, *other, "call me at (212) 555-0199 now", "order 2024-150-777"])
    assert [(s.kind, s.start, s.end, s.known) for s in found[400]] == [("phone", 11, 25, False)]
    assert all(found[k] == [] for k in [*range(200, 400), 401])
    assert all([s.known for s in found[k]] == [True] for k in range(200))


def test_empty_table(spark):
    assert found_in(spark, []) == {}


def test_trees_learn_an_interaction(spark):
    rows = np.array([[a, b, c] for a in range(2) for b in range(2) for c in range(5)])
    yes = np.where(rows[:, 0] > rows[:, 1], 90.0, 1.0)
    model = fit(rows, yes, 91 - yes)
    assert ((model.odds(rows) > 0) == (yes > 50)).all()
    table = spark.createDataFrame([tuple(map(int, row)) for row in rows], "a int, b int, c int")
    scored = table.select(model.column([F.col("a"), F.col("b"), F.col("c")]).alias("odds")).collect()
    assert np.allclose([row.odds for row in scored], model.odds(rows))


def test_places_of_many_matches(spark):
    text = "é " + " ".join(map(str, range(50_000)))
    row = spark.createDataFrame([(text,)], "t string").select(matches(F.col("t"), "[0-9]+", 1).alias("m")).first()
    assert [(m.start, m.value) for m in row.m] == [(m.start(), m[0]) for m in re.finditer("[0-9]+", text)]
    assert (row.m[0].before, row.m[0].after) == (" ", " ")
