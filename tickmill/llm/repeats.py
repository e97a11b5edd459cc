"""Removal of long byte strings that already occur earlier in the corpus.

Two equal strings of the wanted length have the same smallest hash among their short runs of bytes, their
anchor. Neighbouring strings mostly share their anchor, so a text falls into a few contexts, each with one
anchor. Contexts are brought together by anchor:

* Equal contexts are recognised as a whole; every one but the earliest is repeated text.
* Different contexts of one anchor may overlap in part, around edits and at the ends of shared passages. What
  they can share is joined to one text, whose suffix array puts equal strings next to each other.

Only what is repeated leaves the first step, so the suffix arrays are small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.steps import numbered, written
from tickmill.llm.suffix_groups import suffix_array
from tickmill.llm.words import mix, prefix_sums, slices, text_bytes
from tickmill.session import new_run_dir

#: Bytes in the runs whose hashes are compared for the anchor.
RUN = 32
#: Bytes of joined contexts from which a suffix array is built.
JOINED = 50_000
#: A byte that UTF-8 never has.
GAP = b"\xff"


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every run of ``length`` bytes."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    sums, down = prefix_sums(data)
    return mix((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def contexts(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Maximal stretches of neighbouring strings of ``length`` bytes with one anchor, over all texts.

    Gives for each: ``row`` (of the text), ``start`` and ``size`` in bytes, ``anchor``, ``context`` (hash of its
    bytes) and ``looped`` (its anchor may occur in it twice, so that it can repeat itself).
    """
    data, begins = text_bytes(texts)
    runs, width = window_hashes(data, RUN), length - RUN + 1
    if len(runs) < width:
        none = np.empty(0, np.int64)
        return {name: none for name in ("row", "start", "size", "anchor", "context")} | {"looped": none.astype(bool)}
    least = sliding(runs, width, np.minimum)
    row = np.repeat(np.arange(len(texts)), np.diff(begins))[: len(least)]
    inside = np.arange(len(least)) + length < begins[row + 1]  # the closing line break belongs to no string
    edge = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(edge & inside)
    stretch = np.cumsum(edge) - 1
    count = np.bincount(stretch[inside], minlength=stretch[-1] + 1)[stretch[first]]
    # Anchors are the places that are smallest for some string around them.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    anchors = np.flatnonzero(sliding(padded, width, np.maximum) == runs)
    twice = np.flatnonzero((runs[anchors[1:]] == runs[anchors[:-1]]) & (np.diff(anchors) <= width))
    marks = np.zeros(len(least) + 1, np.int64)
    np.add.at(marks, np.maximum(anchors[twice] - width + 1, 0), 1)
    np.add.at(marks, np.minimum(anchors[twice + 1] + 1, len(least)), -1)
    marked = np.concatenate([[0], np.cumsum(np.cumsum(marks)[:-1] > 0)])
    sums, down = prefix_sums(data)
    size = count + length - 1
    return {
        "row": row[first],
        "start": first - begins[row[first]],
        "size": size,
        "anchor": least[first].view(np.int64),
        "context": (mix((sums[first + size] - sums[first]) * down[first]) + size.astype(np.uint64)).view(np.int64),
        "looped": marked[first + count] > marked[first],
    }


def _stretches(chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the bytes covered by neighbouring chosen strings."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], chosen, [False]])))
    return edges[::2], edges[1::2] + length - 1


def repeated_strings(texts: list[bytes], length: int) -> np.ndarray:
    """Which strings of ``length`` bytes occur earlier in ``texts``: true at their places in the joined texts.

    The texts are joined with one gap byte after each. Stretches that meet nothing, and equal stretches after
    the first, are settled by their hashes; a suffix array of the rest finds all other repetitions.
    """
    joined = GAP.join(texts) + GAP
    data = np.frombuffer(joined, np.uint8)
    hashes = window_hashes(data, length)
    repeated = np.zeros(len(data), bool)
    gaps = np.concatenate([[0], np.cumsum(data == GAP[0])])
    whole = gaps[length:][: len(hashes)] == gaps[: len(hashes)]
    open_ = whole
    for _ in range(2):
        _, kind, number = np.unique(hashes[open_], return_inverse=True, return_counts=True)
        open_ = open_.copy()
        open_[open_] = number[kind] > 1
        begins, ends = _stretches(open_, length)
        seen: set[bytes] = set()
        for begin, end in zip(begins.tolist(), ends.tolist()):
            own = joined[begin:end]
            if own in seen:
                repeated[begin : end - length + 1] = True
                open_[begin : end - length + 1] = False
            seen.add(own)
    _, kind, number = np.unique(hashes[open_], return_inverse=True, return_counts=True)
    open_[open_] = number[kind] > 1
    begins, ends = _stretches(open_, length)
    if not len(begins):
        return repeated
    rest = GAP.join(joined[begin:end] for begin, end in zip(begins, ends)) + GAP
    places = np.concatenate([np.arange(begin, end + 1) for begin, end in zip(begins, ends)]).tolist()
    earliest, last = -1, b""
    group: list[int] = []
    for place in [*suffix_array(rest), -1]:
        own = rest[place : place + length] if place >= 0 else b""
        if own != last or len(own) < length or GAP in own:
            if len(group) > 1:
                earliest = min(group)
                for other in group:
                    repeated[places[other]] |= other != earliest
            group, last = [], own
        if len(own) == length and GAP not in own:
            group.append(place)
    return repeated


def _settle(length: int):
    """Find repeated strings among contexts that arrive sorted by anchor, then place."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        texts = rows["bytes"].to_pylist()
        repeated = repeated_strings(texts, length)
        begins, ends = _stretches(repeated, length)
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        own = np.searchsorted(offsets, begins, "right") - 1
        start = rows["start"].to_numpy()[own] + begins - offsets[own]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["row_no"].to_numpy()[own]), pa.array(start), pa.array(start + ends - begins)],
            ["row_no", "start", "end"],
        )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch["anchor"].to_numpy()
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if rest and rest[-1]["anchor"][-1].as_py() != anchors[0]:
                changes = np.concatenate([[0], changes])
            sizes = np.cumsum(batch["size"].to_numpy())
            begin = 0
            for change in changes.tolist():
                # Whole groups are joined until they are large enough.
                waiting = sum(part["size"].to_numpy().sum() for part in rest)
                if waiting + (sizes[change - 1] if change else 0) - (sizes[begin - 1] if begin else 0) >= JOINED:
                    yield found(pa.Table.from_batches([*rest, batch[begin:change]]))
                    rest, begin = [], change
            if begin < batch.num_rows:
                rest.append(batch[begin:])
        if rest:
            yield found(pa.Table.from_batches(rest))

    return settle


def cut(text: Column, spans: Column) -> Column:
    """Each text as UTF-8 without the bytes in ``spans``: (kept, n_bytes, n_removed, n_spans)."""

    @F.arrow_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data, kept, at, removed, parts = (text.as_py() or "").encode(), [], 0, 0, 0
            last = -1
            for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or []):
                if start > last:
                    kept.append(data[at:start])
                    parts += 1
                at = last = max(last, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            removed = len(data) - len(rest)
            out.append({"kept": rest, "n_bytes": len(data), "n_removed": removed, "n_spans": parts})
        kind = [("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
        return pa.array(out, pa.struct(kind))

    return without(text, spans)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte of ``docs`` (``doc_id``, ``text``) covered by a string of ``length`` bytes that starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (null ids first; rows that share an id in the order of
    the input) or before it in the same document; the two may overlap. Strings are judged on the input and never
    cross documents. Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes, where a character may be cut),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs) for every row. A null text is empty. Other
    columns are ignored. ``docs`` is read once.
    """
    root = new_run_dir(docs.sparkSession, "repeats")
    rows = numbered(docs.select("doc_id", "text"), f"{root}/rows")

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                own = contexts(batch["text"][begin:end], length)
                row = pa.array(own.pop("row"))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][begin:end].take(row), batch["row_no"][begin:end].take(row), *map(pa.array, own.values())],
                    ["doc_id", "row_no", *own],
                )

    kinds = "doc_id long, row_no long, start long, size long, anchor long, context long, looped boolean"
    same = Window.partitionBy("anchor", "context").orderBy("doc_id", "row_no", "start")
    near = Window.partitionBy("anchor")
    shared = (
        rows.mapInArrow(anchor, kinds)
        .withColumn("place", F.row_number().over(same))
        .withColumns({"low": F.min("context").over(near), "high": F.max("context").over(near)})
        .where("place > 1 or low < high or looped")
        .select("anchor", "doc_id", "row_no", "start", "size", (F.col("place") > 1).alias("copy"))
    )
    shared = written(shared, f"{root}/shared")
    wanted = shared.where("not copy").groupBy("row_no").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("parts"))
    part = "part.anchor", "part.start", "part.size"
    pieces = (
        rows.join(wanted, "row_no")
        .withColumn("data", F.encode("text", "UTF-8"))
        .select("doc_id", "row_no", "data", F.explode("parts").alias("part"))
        .select(*part, "doc_id", "row_no", F.substring("data", F.col("part.start") + 1, F.col("part.size")).alias("bytes"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "row_no", "start")
    )
    overlaps = written(pieces.mapInArrow(_settle(length), "row_no long, start long, end long"), f"{root}/overlaps")
    copies = shared.where("copy").select("row_no", "start", (F.col("start") + F.col("size")).alias("end"))
    spans = copies.union(overlaps).groupBy("row_no").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        rows.join(spans, "row_no", "left")
        .select("doc_id", cut(F.col("text"), F.col("spans")).alias("out"))
        .select("doc_id", "out.*")
    )
