"""Search for personal data in text: known forms, and further spans that look and are used like them.

Generous patterns propose spans, which may overlap. The known forms label them: a proposal inside a known form is an
example of personal data, all others are counter-examples. Boosted trees learn from the shape of a proposal and the
words around it, but not from the mark that makes a form known, such as the plus before a telephone number. So they
also recognise a number written without it. A proposal's features are small whole numbers. All proposals of the corpus
are therefore counted by their features, and only the counts are sent to where the trees are grown. On documents that
were held back, each kind gets the lowest score above which enough proposals are confirmed by known forms.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.boosting import Boosted, fit
from tickmill.llm.places import let, matches, running
from tickmill.llm.steps import written
from tickmill.session import new_run_dir

KINDS = ["email", "ip", "card", "phone"]
#: The known forms. Quantifiers keep what they took where giving back cannot help, so long runs cost no more than short.
FORMS = [
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9]){13,}+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
#: Proposals: addresses (also with the sign spelled out), numbers in groups, national telephone numbers, long numbers.
PROPOSALS = [
    r"(?<![^\s@<>()\[\],;:])[^\s@<>()\[\],;:]{1,64}+\x20?(?:@|[(\[]at[)\]])\x20?[^\s@<>()\[\],;:]{1,255}+",
    r"(?<![0-9A-Za-z.])\(?[0-9]{1,5}\)?(?:[\x20./-]{1,2}[0-9]{1,5}){2,6}+(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])[0-9]{9,19}+(?![0-9A-Za-z])",
]
#: Words that announce each kind, and words that announce other numbers.
CUES = [
    r"mail|contact|write to|reach",
    r"\bip\b|host|server|addr|client|login",
    r"card|visa|master|amex|credit|debit",
    r"phone|tel\b|tel\.|call|fax|mobile|cell|sms|dial",
]
OTHER_CUES = r"order|invoice|isbn|version|serial|model|page|\bref\b|ticket|\bid\b|part no|total|date"
#: Characters looked at on either side of a proposal.
CONTEXT = 24
#: Features with the number of their values. Their product, 112,896, bounds the rows that the counts can have.
FEATURES = {"kind": 4, "digits": 21, "groups": 7, "shape": 4, "valid": 2, "cue": 2, "other": 2, "left": 2, "right": 3}
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,known:boolean>>"
NUMBER = "(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]))"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_valid(value: Column, rank: int) -> Column:
    """Whether a match of a known form is one: the parts of an address, the length and check digit of a number."""
    if rank == 1:
        return value.rlike(rf"^{NUMBER}(?:\.{NUMBER}){{3}}$")
    if rank == 2:
        return F.char_length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    return F.char_length(digits(value)).between(10, 15) if rank == 3 else F.lit(True)


def known_spans(text: Column) -> Column:
    """All spans of the known forms in a text, in order."""

    def spans(rank: int) -> Column:
        def span(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                (match["start"] + F.char_length(match["value"])).alias("end"),
                F.lit(KINDS[rank]).alias("kind"),
                F.lit(True).alias("known"),
            )

        found = F.filter(matches(text, FORMS[rank]), lambda match: is_valid(match["value"], rank))
        return F.coalesce(F.transform(found, span), F.array().cast(SPANS))

    return F.sort_array(F.concat(*[spans(rank) for rank in range(len(FORMS))]))


def features(match: Column, address: bool) -> list[Column]:
    """The features of a proposal, in the order of ``FEATURES``."""
    value, before, after = match["value"], match["before"], match["after"]
    # The country code is no part of a proposal, and must not tell the known from the unknown.
    before = F.regexp_replace(before, r"\+[0-9]{1,3}[\x20.-]?$", "")
    count = F.char_length(digits(value))
    if address:
        kind, shape = F.lit(0), F.when(value.contains("@"), 0).otherwise(1)
        valid = value.rlike(r"[^.]\.[A-Za-z]{2,}\.?$")
    else:
        kind = F.when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), 1).when(count >= 13, 2).otherwise(3)
        shape = F.when(value.contains("("), 3).when(value.contains("."), 2).when(value.rlike(r"[\x20/-]"), 1).otherwise(0)
        valid = F.when(kind == 1, is_valid(value, 1)).when(kind == 2, F.call_function("luhn_check", digits(value))).otherwise(count.between(9, 12))
    cue = reduce(lambda found, rank: found | ((kind == rank) & before.rlike(f"(?i){CUES[rank]}")), range(len(CUES)), F.lit(False))
    return [
        kind,
        F.least(count, F.lit(20)),
        F.least(F.size(F.split(value, "[^0-9A-Za-z]+")), F.lit(6)),
        shape,
        valid.cast("int"),
        cue.cast("int"),
        before.rlike(f"(?i){OTHER_CUES}").cast("int"),
        before.rlike(r"[^\s(\[\"']$").cast("int"),
        F.when(after.rlike(r"^(?:\s|$)"), 0).when(after.rlike(r"^[.,;:!?)\]\"']"), 1).otherwise(2),
    ]


def proposals(text: Column) -> Column:
    """All proposed spans of a text, which can overlap: (start, end, code), ``code`` standing for their features."""

    def proposed(rank: int) -> Column:
        def span(match: Column) -> Column:
            code = reduce(
                lambda sum_, pair: sum_ * pair[1] + pair[0], zip(features(match, rank == 0), FEATURES.values()), F.lit(0)
            )
            end = match["start"] + F.char_length(match["value"])
            return F.struct(match["start"].alias("start"), end.alias("end"), code.cast("int").alias("code"))

        found = matches(text, PROPOSALS[rank], CONTEXT)
        return F.coalesce(F.transform(found, span), F.array().cast("array<struct<start:int,end:int,code:int>>"))

    return F.array_distinct(F.concat(*[proposed(rank) for rank in range(len(PROPOSALS))]))


def labelled(known: Column, proposed: Column) -> Column:
    """The proposals with ``label``: 1 inside a known span, 0 apart from all, null if it only touches one."""

    def greatest(done: Column, value: Column) -> Column:
        return F.greatest(done, value)

    def entry(start: Column, own: Column, end: Column, code: Column) -> Column:
        return F.struct(start.alias("start"), own.alias("proposed"), end.alias("end"), code.alias("code"))

    both = F.sort_array(
        F.concat(
            F.transform(known, lambda k: entry(k["start"], F.lit(0), k["end"], F.lit(-1))),
            F.transform(proposed, lambda p: entry(p["start"], F.lit(1), p["end"], p["code"])),
        )
    )

    def with_labels(all_: Column) -> Column:
        # How far known spans reach that begin before each entry, and where the next known span begins.
        reach = running(F.transform(all_, lambda e: F.when(e["proposed"] == 0, e["end"])), greatest)
        ahead = F.reverse(running(F.transform(F.reverse(all_), lambda e: F.when(e["proposed"] == 0, -e["start"])), greatest))

        def judged(ends: Column) -> Column:
            def one(e: Column, k: Column) -> Column:
                left, right = F.get(ends["reach"], k), -F.get(ends["ahead"], k)
                apart = (F.coalesce(left, F.lit(0)) <= e["start"]) & (right.isNull() | (right >= e["end"]))
                label = F.when(left >= e["end"], 1).when(apart, 0)
                return F.struct(e["start"].alias("start"), e["end"].alias("end"), e["code"].alias("code"), label.alias("label"))

            return F.filter(F.transform(all_, one), lambda e: e["code"] >= 0)

        return let(F.struct(reach.alias("reach"), ahead.alias("ahead")), judged)

    return let(both, with_labels)


def decoded(codes: np.ndarray) -> np.ndarray:
    """The features of some codes, one row each."""
    return np.stack(np.unravel_index(codes.astype(np.int64), tuple(FEATURES.values())), axis=1)


def least_odds(kinds: np.ndarray, odds: np.ndarray, yes: np.ndarray, no: np.ndarray, confirmed: float) -> list[float]:
    """For each kind the lowest score from which on a share of ``confirmed`` is known; infinite if there is none."""
    out = []
    for kind in range(len(KINDS)):
        own = np.flatnonzero(kinds == kind)
        own = own[np.argsort(-odds[own], kind="stable")]
        right, all_ = np.cumsum(yes[own]), np.cumsum(yes[own] + no[own])
        last = np.append(np.diff(odds[own]) != 0, True)[: len(own)]  # equal scores are accepted together
        enough = np.flatnonzero(last & ((right + 1) / (all_ + 2) >= confirmed))
        out.append(float(odds[own][enough[-1]]) if len(enough) else float("inf"))
    return out


def fit_proposals(found: DataFrame, confirmed: float) -> tuple[Boosted, list[float]]:
    """Learn from four fifths of the rows with their labelled ``proposed`` spans, and set the limits on the last."""
    counts = (
        found.select("held", F.explode("proposed").alias("p"))
        .where("p.label is not null")
        .groupBy("held", "p.code", "p.label")
        .count()
        .orderBy("held", "code", "label")
        .collect()
    )
    tables = []
    for held in (False, True):
        own = [row for row in counts if row["held"] == held]
        codes, at = np.unique(np.array([row["code"] for row in own], np.int64), return_inverse=True)
        yes, no = np.zeros(len(codes)), np.zeros(len(codes))
        for row, place in zip(own, at):
            (yes if row["label"] else no)[place] += row["count"]
        tables.append((decoded(codes), yes, no))
    model = fit(*tables[0])
    rows, yes, no = tables[1]
    return model, least_odds(rows[:, 0], model.odds(rows), yes, no, confirmed)


def find_personal_data(docs: DataFrame, confirmed: float = 0.9) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans`` for every row: an array of (start, rank, end, kind, known) in code points with
    exclusive ends, in order. The kinds are ``email``, ``ip``, ``card`` and ``phone``. ``known`` is true for spans of
    the known forms, which are always returned and can overlap across kinds. The others were accepted by the trees;
    they meet no known span, and none lies inside another. ``confirmed`` is the least share of known spans among
    held-back proposals with an accepted score: a lower one accepts more. With few known spans in ``docs`` nothing is
    added to them. A null text counts as empty and has no spans. Repeated rows each get the same result. Other columns
    are ignored.
    """
    root = new_run_dir(docs.sparkSession, "personal")
    text = F.coalesce("text", F.lit(""))
    held = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    spans = docs.select("doc_id", held.alias("held"), known_spans(text).alias("known"), proposals(text).alias("proposed"))
    found = written(spans.withColumn("proposed", labelled(F.col("known"), F.col("proposed"))), f"{root}/spans")
    model, limits = fit_proposals(found, confirmed)

    sizes = list(FEATURES.values())
    steps = [int(np.prod(sizes[k + 1 :])) for k in range(len(sizes))]
    of_kind = F.array(*[F.lit(limit) for limit in limits])

    def accepted(p: Column) -> Column:
        own = F.array(*[F.floor(p["code"] / step).cast("int") % size for step, size in zip(steps, sizes)])
        good = let(own, lambda f: model.column([F.get(f, F.lit(k)) for k in range(len(sizes))]) >= F.get(of_kind, F.get(f, F.lit(0))))
        return (p["label"] == 0) & good

    def span(p: Column) -> Column:
        kind = F.floor(p["code"] / steps[0]).cast("int")
        names = F.array(*map(F.lit, KINDS))
        return F.struct(
            p["start"].alias("start"), kind.alias("rank"), p["end"].alias("end"), F.get(names, kind).alias("kind"), F.lit(False).alias("known")
        )

    def outermost(all_: Column) -> Column:
        reach = running(F.transform(all_, lambda p: p["end"]), lambda done, value: F.greatest(done, value))
        return let(reach, lambda ends: F.filter(all_, lambda p, k: (k == 0) | (p["end"] > F.get(ends, k - 1))))

    # Longest first where several begin together.
    order = F.transform(F.filter("proposed", accepted), lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), p["code"].alias("code")))
    sorted_ = F.transform(F.sort_array(order), lambda p: F.struct(p["start"].alias("start"), (-p["back"]).alias("end"), p["code"].alias("code")))
    added = F.when(F.exists("proposed", lambda p: p["label"] == 0), F.transform(let(sorted_, outermost), span))
    return found.select("doc_id", F.sort_array(F.concat("known", F.coalesce(added, F.array().cast(SPANS)))).alias("spans"))
