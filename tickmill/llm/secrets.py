"""Search for credentials in text: known forms, and strings too random to be words.

Random strings are found with a battery of three tests against the alphabet of the encoding that a string seems
to use: a chi-squared test that all its characters are equally likely, a runs test on the upper and lower half
of the alphabet, and the serial correlation of neighbouring characters. Fisher's method combines the three.
The null hypothesis is that a string is random. Natural names and words reject it; how many strings may be
rejected is set by a false-discovery bound within each class of lengths, because short strings carry less
evidence. What is not rejected is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.llm.places import MATCHES, matches
from tickmill.session import new_run_dir

#: Known forms in the order in which they are listed: kind, pattern, group that holds the value, least length of it.
FORMS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings that can be random: all long runs in one of the two widest encodings that lie in no longer run of the other.
#: An equals sign only ends them, so that a value is judged without the name before it.
TOKENS = [
    r"(?<![A-Za-z0-9+/])(?:(?=[A-Za-z0-9]*[+/])[A-Za-z0-9+/]{20,}|(?<![_-])[A-Za-z0-9]{20,}+(?![_-]))=*",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9]*[_-])[A-Za-z0-9_-]{20,}=*",
]
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest to the widest, with their alphabets in the order of their values.
ENCODINGS = [
    ("hex", DIGITS + "abcdef"),
    ("HEX", DIGITS + "ABCDEF"),
    ("base32", UPPER + "234567"),
    ("base36", DIGITS + LOWER),
    ("BASE36", DIGITS + UPPER),
    ("base62", DIGITS + UPPER + LOWER),
    ("base64", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", UPPER + LOWER + DIGITS + "-_"),
]
#: Upper bounds of the length classes in which false discoveries are bounded separately.
LENGTHS = [24, 32, 48, 64, 128]
#: Histogram cells for each factor e of the combined p-value, and the last cell.
CELLS, LAST_CELL = 8, 400
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def form_spans(text: Column, rank: int) -> Column:
    """Spans of one known form whose value is long enough."""
    kind, pattern, group, least = FORMS[rank]

    def long_enough(match: Column) -> Column:
        value = F.regexp_extract(match["value"], pattern, group) if group else match["value"]
        return F.char_length(value) >= least

    def span(match: Column) -> Column:
        end = match["start"] + F.char_length(match["value"])
        return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))

    return F.coalesce(F.transform(F.filter(matches(text, pattern), long_enough), span), F.array().cast(SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the known forms in a text, as an array of (start, rank, end, kind) in this order."""
    return F.sort_array(F.concat(*[form_spans(text, rank) for rank in range(len(FORMS))]))


def normal_tail(z: Column) -> Column:
    """Share of a standard normal variable above ``z``, to within 0.00002 (a rational approximation)."""
    t = 1 / (1 + 0.33267 * F.abs(z))
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * t * (0.4361836 + t * (-0.1201676 + t * 0.937298))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def log_p(p: Column) -> Column:
    return F.log(F.greatest(p, F.lit(1e-15)))


def random_evidence(token: Column, alphabet: Column) -> Column:
    """Natural logarithm of the p-value of "this token is random in this alphabet", from three tests."""
    chars = F.split(token, "")
    values = F.transform(chars, lambda c: (F.position(c, alphabet) - 1).cast("double"))
    fields = F.struct(
        F.char_length(token).cast("double").alias("n"), F.char_length(alphabet).cast("double").alias("k"), values.alias("v")
    )

    def chi_squared(x: Column) -> Column:
        counts = F.aggregate(
            F.transform(F.array_distinct(x["v"]), lambda value: F.size(F.filter(x["v"], lambda other: other == value)).cast("double")),
            F.lit(0.0),
            lambda total, count: total + count * count,
        )
        df = x["k"] - 1
        scale = 2 / (9 * df)
        statistic = F.greatest(counts * x["k"] / x["n"] - x["n"], F.lit(1e-9))
        return normal_tail((F.pow(statistic / df, F.lit(1 / 3)) - (1 - scale)) / F.sqrt(scale))

    def runs(x: Column) -> Column:
        high = F.transform(x["v"], lambda value: (value >= x["k"] / 2).cast("double"))
        total = F.aggregate(high, F.lit(0.0), lambda sum_, bit: sum_ + bit)
        changes = F.aggregate(
            F.zip_with(F.slice(high, 2, 1_000_000_000), high, lambda a, b: F.coalesce((a != b).cast("double"), F.lit(0.0))),
            F.lit(0.0),
            lambda sum_, change: sum_ + change,
        )
        both = 2 * total * (x["n"] - total)
        mean = both / x["n"] + 1
        spread = both * (both - x["n"]) / (x["n"] * x["n"] * (x["n"] - 1))
        z = F.abs(changes + 1 - mean) / F.sqrt(F.greatest(spread, F.lit(0.25)))
        return F.when(both == 0, F.pow(F.lit(2.0), 1 - x["n"])).otherwise(F.least(2 * normal_tail(z), F.lit(1.0)))

    def serial(x: Column) -> Column:
        mean = F.aggregate(x["v"], F.lit(0.0), lambda sum_, value: sum_ + value) / x["n"]
        power = F.aggregate(x["v"], F.lit(0.0), lambda sum_, value: sum_ + (value - mean) * (value - mean))
        pairs = F.zip_with(
            F.slice(x["v"], 2, 1_000_000_000), x["v"], lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0))
        )
        shared = F.aggregate(pairs, F.lit(0.0), lambda sum_, value: sum_ + value)
        z = F.abs(shared / F.greatest(power, F.lit(1e-9)) + 1 / x["n"]) * F.sqrt(x["n"])
        return F.least(2 * normal_tail(z), F.lit(1.0))

    def combined(x: Column) -> Column:
        # Fisher: minus the sum of logarithms follows half a chi-squared variable with six degrees of freedom.
        half = -(log_p(chi_squared(x)) + log_p(runs(x)) + log_p(serial(x)))
        return -half + F.log(1 + half + half * half / 2)

    return F.get(F.transform(F.array(fields), combined), F.lit(0))


def encoding_alphabet(token: Column) -> Column:
    """Alphabet of the narrowest encoding that has all characters of the token; null if none has."""
    body = F.rtrim(token, F.lit("="))
    choice = F.lit(None).cast("string")
    for _, alphabet in reversed(ENCODINGS):
        choice = F.when(F.translate(body, alphabet, "") == "", F.lit(alphabet)).otherwise(choice)
    return choice


def candidates(text: Column) -> Column:
    """Long strings with letters and digits in one encoding, as (start, end, n, cell); cell: evidence against random."""
    found = F.concat(*[F.coalesce(matches(text, token), F.array().cast(MATCHES)) for token in TOKENS])
    mixed = F.filter(found, lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]"))

    def encoded(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"),
            (m["start"] + F.char_length(m["value"])).alias("end"),
            F.rtrim(m["value"], F.lit("=")).alias("body"),
            encoding_alphabet(m["value"]).alias("alphabet"),
        )

    def tested(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.char_length(m["body"]).alias("n"),
            F.least(F.floor(-random_evidence(m["body"], m["alphabet"]) * CELLS), F.lit(LAST_CELL)).cast("int").alias("cell"),
        )

    usable = F.filter(F.transform(mixed, encoded), lambda m: m["alphabet"].isNotNull() & (F.char_length(m["body"]) > 1))
    return F.transform(usable, tested)


def length_class(n: Column) -> Column:
    return sum(((n > bound).cast("int") for bound in LENGTHS), F.lit(0))


def rejection_cells(counts: list[tuple[int, int, int]], share: float) -> dict[int, int]:
    """For each length class the first cell whose strings are rejected as not random (Benjamini and Hochberg).

    ``counts`` has (class, cell, strings). Cell c holds p-values up to exp(-c / CELLS).
    """
    first = {}
    for kind in {kind for kind, _, _ in counts}:
        own = sorted((cell, n) for k, cell, n in counts if k == kind)
        total, beyond = sum(n for _, n in own), 0
        first[kind] = LAST_CELL + 1
        for cell, n in reversed(own):
            beyond += n
            if math.exp(-cell / CELLS) * total <= share * beyond:
                first[kind] = cell
    return first


def find_secrets(docs: DataFrame, share: float = 0.01) -> DataFrame:
    """Find credentials in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of (start, rank, end, kind) in code points with exclusive ends,
    in order, for every row. The kinds are ``assign`` (a value given to a password, secret, token or key),
    ``access`` (a cloud access key id), ``hex`` (long lower-case hexadecimal) and ``random`` (a string that the
    test battery does not tell from random and that meets no span of the other kinds; two of them can overlap
    where a text changes from one encoding to another). ``share`` bounds the
    truly random strings among those set aside as natural. A null text counts as empty and has no spans;
    repeated rows each get their own result; other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "secrets")
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", known_spans(text).alias("known"), candidates(text).alias("tokens")).write.parquet(path)
    found = spark.read.parquet(path)
    # At most one row for each length class and cell.
    counts = (
        found.select(F.explode("tokens").alias("t"))
        .groupBy(length_class(F.col("t.n")).alias("kind"), "t.cell")
        .count()
        .collect()
    )
    cells = rejection_cells([tuple(row) for row in counts], share)
    limits = F.array(*[F.lit(cells.get(kind, LAST_CELL + 1)) for kind in range(len(LENGTHS) + 1)])
    random = F.filter(
        "tokens",
        lambda t: (t["cell"] < F.get(limits, length_class(t["n"])))
        & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )
    spans = F.transform(
        random,
        lambda t: F.struct(
            t["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind")
        ),
    )
    return found.select("doc_id", F.sort_array(F.concat("known", F.coalesce(spans, F.array().cast(SPANS)))).alias("spans"))
