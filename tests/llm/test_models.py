"""Language, toxicity and benchmark leaks. All texts, insults and benchmark items here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickmill.llm.language import fit_languages, language_of, subword_buckets, subword_counts, subword_shares
from tickmill.llm.leaks import least_edits, leaks_in
from tickmill.llm.samples import bounded_sample
from tickmill.llm.toxicity import fit_toxicity, toxicity_of

WORDS = {"aa": ["thon", "wher", "ing", "and", "the"], "bb": ["élle", "oui", "eau", "dans", "çon"]}


def line(rng: random.Random, words: list[str], size: int) -> str:
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(size))


def test_languages_are_told_apart_and_odd_texts_are_not_guessed(spark):
    rng = random.Random(1)
    rows = [(line(rng, WORDS[lang], rng.randrange(5, 60)), lang) for lang in WORDS for _ in range(150)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    held = [(line(rng, WORDS[lang], 20), lang) for lang in WORDS for _ in range(40)]
    docs = spark.createDataFrame([*held, (None, "und"), ("", "und"), ("12 ?!", "und")], "text string, lang string")
    found = docs.select("lang", language_of(F.col("text"), model).alias("f")).select("lang", F.col("f.lang").alias("found"), "f.score", "f.accepted").collect()
    assert all(r.lang == r.found and 0 <= r.score <= 1 for r in found)
    assert not any(r.accepted for r in found if r.lang == "und")
    assert sum(r.accepted for r in found) >= 78


def test_toxicity_learns_pairs_that_single_words_miss(spark):
    rng = random.Random(2)

    def text(kind: int) -> str:
        insult, group = [(1, 1), (1, 0), (0, 1), (0, 0)][kind]
        return line(rng, WORDS["aa"], 15) + " blorp" * insult + " zonkers" * group

    docs = spark.createDataFrame([(n, text(n % 4)) for n in range(1600)] + [(0, None), (None, "blorp"), (1, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(1600)] + [(2, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    held = spark.createDataFrame([(text(n % 4), int(n % 4 == 0)) for n in range(200)] + [(None, 0), ("", 0)], "text string, toxic int")
    found = held.select("toxic", toxicity_of(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 196
    unlearned = held.select(toxicity_of(F.col("text"), fit_toxicity(docs, labels.limit(0))).alias("score"))
    assert unlearned.where("score < 0.5").distinct().count() == 1


def test_edits_match_the_usual_table():
    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, char in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
            row = new
        assert least_edits(item, text) == (min(row), row.index(min(row)))


def test_items_are_found_with_edits_up_to_the_budget(spark):
    rng = random.Random(4)
    item = line(rng, WORDS["bb"], 20)
    budget = len(item) // 16

    def changed(edits: int) -> str:
        own = list(item)
        for place in rng.sample(range(5, len(item) - 5), edits):
            own[place] = "#"
        return "𝒳 " + line(rng, WORDS["aa"], 30) + "\n" + "".join(own).upper().replace("É", "é").replace("Ç", "ç") + " end"

    texts = [changed(n) for n in range(budget + 1)] + [changed(budget + 9), None, "", item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (None, item), (9, None)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in docs.select("doc_id", leaks_in(F.col("text"), items).alias("leaks")).collect()}
    for n in range(budget + 1):
        assert [(leak.item_id, leak.edits) for leak in found[n]] == [(7, n)]
    assert (found[0][0].start, found[0][0].end) == (len(texts[0]) - 4 - len(item), len(texts[0]) - 4)
    assert not any(found[n] for n in range(budget + 1, len(texts)))


def test_short_items_are_found_between_words_only(spark):
    items = [(1, " What is lava? "), (2, "ore"), (3, "?!"), (4, " "), (4, ""), (2, "ore")]
    texts = ["so: WHAT\tis lava?", "what is lavas?", "Somewhat is lava?", "more ores", "iron ore.", "ore", "?!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.leaks for r in docs.select("doc_id", leaks_in(F.col("text"), own).alias("leaks")).collect()}
    places = {i: [tuple(leak) for leak in leaks] for i, leaks in found.items() if leaks}
    assert places == {0: [(1, 0, 4, 17)], 4: [(2, 0, 5, 8)], 5: [(2, 0, 0, 3)]}


def test_long_texts_are_learned_whole(spark):
    rng = random.Random(5)
    filler = line(rng, WORDS["aa"], 30_000)
    rows = [(n, filler + " blorp" * (n % 2), n % 2) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    scores = docs.select("toxic", toxicity_of(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scores)
    ends = spark.createDataFrame([("x " * 2000 + line(rng, WORDS[lang], 2000), lang) for lang in WORDS for _ in range(60)], "text string, lang string")
    found = ends.select("lang", language_of(F.col("text"), fit_languages(ends)).alias("f")).collect()
    assert all(r.lang == r.f.lang for r in found)


def test_samples_do_not_depend_on_how_the_table_is_split(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "concat('t', id % 7) AS text")
    chosen = [sorted(bounded_sample(rows.repartition(parts), 300)) for parts in (1, 7)]
    assert chosen[0] == chosen[1] and len(chosen[0]) == 300
    assert len(bounded_sample(rows, 9000)) == 5000


def test_counts_of_subwords_are_packed_without_loss():
    text = " ".join(f"{n * n} word" for n in range(3000))
    packed = subword_counts(pa.array([text, ""])).to_pylist()
    data = np.frombuffer(text.encode(), np.uint8)
    buckets, counts = np.unique(np.concatenate([*subword_buckets(data)]), return_counts=True)
    found, shares = subword_shares(packed[0])
    assert found.tolist() == buckets.tolist()
    assert np.allclose(shares, counts / counts.sum())
    assert len(packed[0]) < 4 * len(buckets)
    assert len(subword_shares(packed[1])[0]) == 0
