"""Exact join of near-duplicate texts by the Jaccard similarity of their word shingles.

Two sets of n and m shingles with similarity t or more differ in at most (1 - t) / (1 + t) * (n + m) shingles.
The universe of shingle hashes is cut into segments, more of them than shingles can differ, so that two similar
sets must agree on one segment. Segments in which a set has one shingle are skipped, as they would bring together
all texts with some common phrase. Sizes are divided into bands; each band has its own number of segments, and a
set is indexed in its own band and, if it can be the smaller partner of a larger set, in the next.

Every set indexes segments in a fixed order until those it has used are worth more than the largest possible
difference. A segment on which sets must be equal is worth one; a segment that is also indexed with each of its
shingles left out finds sets that differ there by one, and is worth two. The second form takes more entries but
larger segments, which fewer dissimilar sets share; each band takes the form that costs less for its number of
sets. A set too clustered to have enough segments with several shingles also indexes, apart from the others, its
segments with one, and if need be single shingles.

Sets that meet are first compared with the smallest set they meet only, which settles large groups in one step.
Whatever still meets across different groups is then compared pair by pair. Every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.components import connected_components
from tickmill.llm.steps import numbered, remove_steps, written, written_in_parts
from tickmill.llm.words import mix, shingle_sets, slices
from tickmill.session import new_run_dir

#: Ratio between the sizes at which neighbouring bands begin.
BAND = 1.5
#: Chance that one shingle of a set is also in another, unrelated set, for estimating costs.
SHARED = 0.02
#: Sets in a band beyond which its plan stays the same. With more sets, the index would take several times the disk of
#: the texts to spare comparisons of sketches, which take none.
MOST_SETS = 25_000
#: Apart from the first entries: those of clustered sets, and those of their single shingles.
CLUSTERED, SINGLES = 1 << 20, 1 << 21
#: Longs in the sketch of a set: for each of 1024 parts of the universe, whether it has an odd number of shingles.
#: That many parts tell apart unrelated sets of up to some 2,300 shingles.
SKETCH = [f"sketch_{part}" for part in range(16)]


def bands_up_to(size: int) -> list[int]:
    """First sizes of the bands, until one lies above ``size``."""
    begins = [1]
    while begins[-1] <= size:
        begins.append(max(begins[-1] + 1, int(begins[-1] * BAND)))
    return begins


def largest_difference(size: int, below: int, similarity: Fraction) -> int:
    """Most shingles in which a set of ``size`` differs from a similar one of less than ``below`` shingles."""
    partner = min(int(size / similarity), below - 1)
    return int((1 - similarity) / (1 + similarity) * (size + partner))


def allocate(begin: int, below: int, similarity: Fraction, sets: int) -> tuple[int, bool]:
    """Number of segments of a band, and whether they are indexed with one-deletion neighbourhoods.

    The cost of a set is its index entries plus the unrelated sets it will meet among ``sets``, of which at most
    ``MOST_SETS`` count, so that the index grows no faster than the corpus.
    """
    sets = min(sets, MOST_SETS)
    size = (begin + below) / 2
    needed = largest_difference(below - 1, below, similarity) + 1
    plain, double = int((below - 1) / 3.1) + 3, int(needed * 0.55) + 2
    share = size / plain, size / double
    cost = needed * (1 + sets * SHARED ** share[0])
    cost_double = needed / 2 * (1 + share[1]) * (1 + sets * SHARED ** max(share[1] - 1, 0.0))
    return (double, True) if cost_double < cost else (plain, False)


def signatures(values: np.ndarray, below: int, band: int, segments: int, deletions: bool, similarity: Fraction) -> np.ndarray:
    """Index entries of one set (sorted distinct hashes) in one band."""
    needed = largest_difference(len(values), below, similarity) + 1
    segment = ((values >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    sizes = np.diff(np.append(starts, len(values)))
    mixed = mix(values)
    sums = np.add.reduceat(mixed, starts)
    entries = []
    for least, space in ((1, 0),) if deletions else ((2, 0), (1, CLUSTERED)):
        usable = np.flatnonzero(sizes >= least)
        worth = np.cumsum(np.minimum(sizes[usable], 2) if deletions else np.ones(len(usable), np.int64))
        enough = len(worth) and worth[-1] >= needed
        used = usable[: int(np.searchsorted(worth, needed)) + 1]
        place = mix(segment[starts[used]] + np.uint64((band + space << 40) + 1))
        entries.append(mix(sums[used] + place))
        if deletions:
            own = np.repeat(np.arange(len(used)), sizes[used])
            several = sizes[own] > 1
            entries.append(mix(sums[own] - mixed[: len(own)] + place[own])[several])
        if enough:
            return np.concatenate(entries)
    entries.append(mix(mixed[:needed] + np.uint64(band + SINGLES << 40)))
    return np.concatenate(entries)


def sketch(values: np.ndarray) -> np.ndarray:
    """The sketch of a set; two sets differ in at least as many shingles as their sketches in bits."""
    parts = 64 * len(SKETCH)
    odd = np.bincount((values % np.uint64(parts)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def index_entries(values: np.ndarray, begins: list[int], plans: list[tuple[int, bool]], similarity: Fraction) -> np.ndarray:
    """Index entries of one set in its own band, and in the next if a similar larger set can lie there."""
    size = len(values)
    if not size:
        return np.empty(0, np.uint64)
    band = int(np.searchsorted(begins, size, "right")) - 1
    last = band + 1 if int(size / similarity) >= begins[band + 1] else band
    return np.concatenate(
        [signatures(values, begins[b + 1], b, *plans[b], similarity) for b in range(band, last + 1)]
    )


def _can_be_similar(a: str, b: str, similarity: Fraction) -> Column:
    """Whether the sizes and sketches of two nodes allow them to be similar."""
    one, two = F.col(f"{a}.size"), F.col(f"{b}.size")
    share = (1 - similarity) / (1 + similarity)
    bits = sum((F.bit_count(F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))) for part in SKETCH), F.lit(0))
    return (
        (F.least(one, two) * similarity.denominator >= F.greatest(one, two) * similarity.numerator)
        & (bits * share.denominator <= (one + two) * share.numerator)
    )


def _links(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right") - shared).alias("all"))
        .where(F.col("shared") * similarity.denominator >= F.col("all") * similarity.numerator)
        .select("a", "b")
    )


def group_near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Group all ``docs`` (``doc_id``, ``text``) that are linked by a Jaccard similarity of at least ``similarity``.

    Returns for every row ``doc_id``, ``row_no`` (its place in ``docs``), ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that can be reached over links, itself included) and ``kept``, true for one row of each
    group, with that id. Texts with fewer than
    ``words`` words have all their words as one shingle. A text without words, or null, is linked with nothing.
    Equal rows are linked like any others; a null id is only given to groups in which every id is null. Other
    columns are ignored. ``docs`` is read once.
    """
    root = new_run_dir(docs.sparkSession, "near-copies")
    return _groups(numbered(docs.select("doc_id", "text"), f"{root}/rows"), root, similarity, words)


def _groups(rows: DataFrame, root: str, similarity: float, words: int) -> DataFrame:
    """``group_near_copies`` for written ``rows`` (``doc_id``, ``text``, ``row_no``), with its steps in ``root``."""
    limit = Fraction(similarity).limit_denominator(1000)
    total, longest = rows.agg(F.count("*"), F.max(F.length("text"))).first()
    begins = bands_up_to(int((longest or 0) / float(limit)) + 2)
    plans = [allocate(a, b, limit, 1 + total // 10) for a, b in zip(begins, begins[1:])]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pa.default_memory_pool().release_unused()  # workers live on, next to the joins of later steps
            seen: set[int] = set()
            for begin, end in slices(batch["text"]):
                sizes, nodes, entries, sketches = [], [], [], []
                for values in shingle_sets(batch["text"][begin:end], words):
                    node = int(mix(values).sum(dtype=np.uint64)) if len(values) else None
                    sizes.append(len(values))
                    nodes.append(node)
                    # Copies in a batch are one node, which is indexed once.
                    fresh = node is not None and node not in seen
                    entries.append(index_entries(values, begins, plans, limit).view(np.int64) if fresh else None)
                    sketches.append(sketch(values))
                    seen.add(node)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][begin:end],
                        batch["row_no"][begin:end],
                        pa.array(sizes, pa.int64()),
                        pa.array([None if n is None else n - (1 << 64 if n >> 63 else 0) for n in nodes], pa.int64()),
                        pa.array(entries, pa.list_(pa.int64())),
                        *map(pa.array, np.array(sketches).T),
                    ],
                    ["doc_id", "row_no", "n_shingles", "node", "entries", *SKETCH],
                )

    kinds = "doc_id long, row_no long, n_shingles long, node long, entries array<long>, " + ", ".join(f"{part} long" for part in SKETCH)
    indexed = written(rows.mapInArrow(index, kinds), f"{root}/index")

    # Sets that meet: all entries shared by different nodes.
    entry = Window.partitionBy("entry")
    entries = indexed.where("entries is not null").select("node", F.explode("entries").alias("entry"))

    def meeting(part: DataFrame) -> DataFrame:
        ends = part.withColumns({"low": F.min("node").over(entry), "high": F.max("node").over(entry)})
        return ends.where("low < high").select("entry", "node", "low")

    met = written_in_parts(entries, "entry", meeting, f"{root}/met")

    # Nodes that meet others, each with one row that has its text.
    nodes = written(
        indexed.join(met.select("node").distinct(), "node")
        .groupBy("node")
        .agg(F.min("row_no").alias("row_no"), F.max("n_shingles").alias("size"), *[F.max(part).alias(part) for part in SKETCH]),
        f"{root}/nodes",
    )
    star = met.where("node <> low").select("low", "node").distinct()
    first = (
        star.join(nodes.alias("a"), F.col("low") == F.col("a.node"))
        .join(nodes.alias("b"), (star["node"] == F.col("b.node")) & _can_be_similar("a", "b", limit))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    first = written(first, f"{root}/pairs-0")

    def sets_of(pairs: DataFrame, name: str) -> DataFrame:
        """The shingles of all nodes in ``pairs``."""
        needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        chosen = written(nodes.join(needed, "node").select("node", "row_no"), f"{root}/{name}-nodes")

        def sets(part: DataFrame) -> DataFrame:
            # The same plan at every size: the list of nodes grows with the corpus and must not be broadcast.
            texts = part.join(chosen.hint("merge"), "row_no").select("node", "text")
            return texts.mapInArrow(shingles, "node long, shingles array<long>")

        return written_in_parts(rows.select("row_no", "text"), "row_no", sets, f"{root}/{name}")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                sets = [values.view(np.int64) for values in shingle_sets(batch["text"][begin:end], words)]
                columns = [batch["node"][begin:end], pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])

    links = written(_links(first, sets_of(first, "sets-0"), limit), f"{root}/links-0")
    groups = connected_components(links)

    # What still meets across groups is compared pair by pair.
    named = met.join(groups, "node", "left").select("entry", "low", "node", F.coalesce("component", "node").alias("component"))
    mixed = (
        named.withColumns({"from": F.min("component").over(entry), "to": F.max("component").over(entry)})
        .where(F.col("from") < F.col("to"))
        .join(nodes.drop("row_no"), "node")
        .select("entry", "low", "node", "component", "size", *SKETCH)
    )
    mixed = written(mixed, f"{root}/mixed")
    new = (
        (F.col("a.entry") == F.col("b.entry"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.node") != F.col("a.low"))
    )
    pairs = (
        mixed.alias("a")
        .join(mixed.alias("b"), new & _can_be_similar("a", "b", limit))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    pairs = written(pairs, f"{root}/pairs-1")
    links = links.union(written(_links(pairs, sets_of(pairs, "sets-1"), limit), f"{root}/links-1"))
    groups = connected_components(links)

    members = indexed.select("doc_id", "row_no", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")).alias("first")
    names = members.where("component is not null").groupBy("component").agg(first)
    alone = F.col("component").isNull()
    return members.join(names, "component", "left").select(
        "doc_id",
        "row_no",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("row_no") == F.col("first.row_no"))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Keep one row of each group of near-duplicate ``docs``, with all columns; see ``group_near_copies``."""
    root = new_run_dir(docs.sparkSession, "near-copies")
    rows = numbered(docs, f"{root}/rows", "_row_no")
    groups = _groups(rows.select("doc_id", "text", F.col("_row_no").alias("row_no")), f"{root}/steps", similarity, words)
    kept = written(groups.where("kept").select(F.col("row_no").alias("_row_no")), f"{root}/kept")
    remove_steps(rows, f"{root}/steps")
    return rows.join(kept, "_row_no", "left_semi").drop("_row_no")
