"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes, so a place where tokens of both end closes a group of tokens. Mostly one token
stands against one. Such a stretch lies on a diagonal: the token numbers differ by a constant shift. It is jumped by
comparing the ends of 1, 2, 4, 8 and more tokens at once at the current shift, and halving the step where they
differ. An irregular group is then resolved token by token, which gives the next shift.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.llm.steps import written
from tickmill.llm.words import slices, text_bytes
from tickmill.session import new_run_dir

#: How byte-level tokenizers split a text before merging bytes.
CHUNKS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COLUMNS = "n_a long, n_b long, n_groups long, groups string, block long, links array<int>, pairs array<struct<a:int,b:int,n:long>>"


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, the rest from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(other)}


class Tokens:
    """The bytes of a vocabulary, for looking up many tokens at once.

    ``encode`` gives the ids of some texts in a row, and how many each text has.
    """

    def __init__(self, pieces: dict[int, bytes]):
        size = max(pieces) + 1
        self.bytes = pa.array([pieces.get(i, b"") for i in range(size)], pa.large_binary())
        self.lengths = np.array([len(pieces.get(i, b"")) for i in range(size)])


class ByteLevel(Tokens):
    """A byte-level tokenizer file whose merges rank as its ids do. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        letters = byte_letters()
        vocabulary = {i: bytes(letters[c] for c in token) for token, i in stored["model"]["vocab"].items() if token not in special}
        super().__init__(vocabulary)
        ranks = {token: i for i, token in vocabulary.items()}
        self.encoding = tiktoken.Encoding(path, pat_str=CHUNKS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]
        return np.concatenate([np.empty(0, np.int64), *found]), np.array([len(ids) for ids in found], np.int64)


class Pieces(Tokens):
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)

        def piece(i: int) -> bytes:
            name = self.model.id_to_piece(i)
            return bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()

        super().__init__({i: piece(i) for i in range(self.model.get_piece_size())})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        sizes = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


@lru_cache(maxsize=4)
def tokenizer_of(path: str) -> Tokens:
    """The worker's tokenizer for a file: byte-level if it is JSON, else sentencepiece."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteLevel(path) if path.endswith(".json") else Pieces(path)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of ``a`` and of ``b`` that end together, given the rising ends of all tokens of the same bytes."""
    begins, shifts, lengths = [], [], []
    i = j = 0
    total = len(a)
    while i < total:
        x, y = a[i], b[j]
        if x == y:
            # A stretch on the diagonal: double the step while all ends agree, then halve it.
            first, step = i, 1
            i, j = i + 1, j + 1
            while i < total and a[i : i + step] == b[j : j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1 and i < total:
                step //= 2
                if a[i : i + step] == b[j : j + step]:
                    i, j = i + step, j + step
            if i > total:
                i, j = total, j - i + total
            begins.append(first)
            shifts.append(j - i)
            lengths.append(i - first)
        else:
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
    sizes = np.array(lengths, np.int64)
    in_a = np.arange(sizes.sum()) + np.repeat(np.array(begins, np.int64) - np.cumsum(sizes) + sizes, sizes)
    return in_a, in_a + np.repeat(np.array(shifts, np.int64), sizes)


def token_ends(tokens: Tokens, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, the bytes up to the end of each, and the number of ids before each text (and in all)."""
    ids, sizes = tokens.encode(texts)
    return ids, np.cumsum(tokens.lengths[ids]), np.concatenate([[0], np.cumsum(sizes)])


def joined_bytes(tokens: Tokens, ids: np.ndarray) -> np.ndarray:
    """The bytes of all tokens in a row."""
    data = tokens.bytes.take(pa.array(ids)).buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def faithful(tokens: Tokens, ids: np.ndarray, counts: np.ndarray, texts: list[str]) -> np.ndarray:
    """Which texts, with a space before them, the tokens give back byte for byte."""
    own, (want, starts) = joined_bytes(tokens, ids), text_bytes(pa.array([" " + text for text in texts], pa.large_string()))
    sizes = np.diff(starts) - 1
    have = np.concatenate([[0], np.cumsum(tokens.lengths[ids])])[counts]
    if np.array_equal(np.diff(have), sizes):
        differ = own != np.delete(want, starts[1:] - 1)
        return np.bincount(np.searchsorted(have, np.flatnonzero(differ), "right") - 1, minlength=len(texts)) == 0
    return np.array([own[a:b].tobytes() == want[c : c + n].tobytes() for a, b, c, n in zip(have, have[1:], starts, sizes)], bool)


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` close the groups.

    ``groups`` has the number of groups before each text (and in all).
    """
    ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    ends_a[last_a], ends_b[last_b] = True, True
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    before_b = np.concatenate([[0], last_b + 1])
    place_a = np.arange(len(a)) + before_b[group_a]
    place_b = np.arange(len(b)) + last_a[group_b] + 1
    closing = np.zeros(len(b), bool)
    closing[last_b[groups[1:][np.diff(groups) > 0] - 1]] = True
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.int64)
    ids[place_a], marks[place_a] = a, ends_a
    ids[place_b], marks[place_b] = b, np.where(closing, 3, 2 * ends_b)
    kind = pa.large_string()
    text = pc.binary_join_element_wise(
        pa.array(ids).cast(kind), pa.array([",", "|", ";", ""], kind).take(pa.array(marks)), pa.scalar("", kind)
    )
    # The text of a document is the text of its tokens in a row.
    tokens = np.concatenate([[0], last_a + 1])[groups] + np.concatenate([[0], last_b + 1])[groups]
    offsets = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1][tokens]
    return pa.Array.from_buffers(kind, len(groups) - 1, [None, pa.py_buffer(offsets), text.buffers()[2]]).cast(pa.string())


def align_texts(texts: pa.Array, first: Tokens, second: Tokens) -> dict[str, pa.Array]:
    """The columns of ``align_tokenizers`` for some texts, without ``block``."""
    all_texts = texts.to_pylist()
    usable = np.array([bool(text) for text in all_texts], bool)
    while True:
        rows = np.flatnonzero(usable)
        own = [all_texts[row] for row in rows]
        (a, ends_a, counts_a), (b, ends_b, counts_b) = (token_ends(t, own) for t in (first, second))
        right = faithful(first, a, counts_a, own) & faithful(second, b, counts_b, own)
        if right.all():
            break
        usable[rows[~right]] = False
    last_a, last_b = common_ends(ends_a.tolist(), ends_b.tolist())
    spread = np.concatenate([[0], np.cumsum(usable)])  # usable texts before each text

    groups = np.searchsorted(last_a, counts_a)[spread]
    coded = pa.array(a[last_a] << 32 | b[last_b], pa.int64()).dictionary_encode()
    codes, links = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    pairs = pa.StructArray.from_arrays(
        [pa.array(codes >> 32, pa.int32()), pa.array(codes & 0xFFFFFFFF, pa.int32()), pa.array(np.bincount(links, minlength=len(codes)), pa.int64())],
        ["a", "b", "n"],
    )
    at = np.zeros(len(texts) + 1, np.int32)
    at[1:] = len(codes)  # all pairs stand in the first row
    return {
        "n_a": pa.array(np.diff(counts_a[spread])),
        "n_b": pa.array(np.diff(counts_b[spread])),
        "n_groups": pa.array(np.diff(groups)),
        "groups": written_groups(a, b, last_a, last_b, groups),
        "links": pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), pa.array(links, pa.int32())),
        "pairs": pa.ListArray.from_arrays(pa.array(at), pairs),
    }


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens that two tokenizers (files that every worker can read) give for every text of ``docs``.

    Returns for every row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, and ``groups`` as text:
    the ids of both tokenizers in ``a1,a2|b1;a3|b2,b3``. Each text is read with a space before it. A text that is
    null or empty, or that one of the tokenizers does not give back byte for byte, has no tokens and no groups.
    Repeated rows each get their own result; other columns are ignored.

    The last columns are for ``count_links``: rows next to each other form a ``block``, whose first row lists all
    different ``pairs`` of last tokens with their number, and ``links`` has the places of a row's pairs in that list.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizer_of(first), tokenizer_of(second)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end in slices(batch["text"]):
                found = align_texts(batch["text"][begin:end], a, b)
                found |= {"doc_id": batch["doc_id"][begin:end], "block": pa.array(np.full(end - begin, block))}
                yield pa.RecordBatch.from_pydict({name: found[name] for name in names})
                block += 1

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {COLUMNS}"
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "block", "links", "pairs"]
    return docs.select("doc_id", "text").mapInArrow(work, kinds)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count over all rows how often two tokens end together, and hold each row's links against these counts.

    ``aligned`` has the ``block``, ``links`` and ``pairs`` of ``align_tokenizers``; they are replaced by ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its second token, ties included) and ``count_sum`` (the
    counts of all links added up). Other columns stay, without ``groups`` if that is not to be written to storage.
    """
    root = new_run_dir(aligned.sparkSession, "alignment")
    rows = written(aligned, f"{root}/rows")
    own = rows.where(F.size("pairs") > 0).select(F.col("block").alias("home"), F.posexplode("pairs").alias("place", "pair"))
    totals = own.groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("total"))
    best = F.col("total") == F.max("total").over(Window.partitionBy("b"))
    totals = written(totals.select("a", "b", "total", best.alias("best")), f"{root}/totals")
    places = own.select("home", "place", "pair.a", "pair.b").join(totals.hint("merge"), ["a", "b"]).select("home", "place", "total", "best")

    kept = [field for field in rows.schema.fields if field.name not in ("block", "links", "pairs")]
    names = [field.name for field in kept]

    def hold(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        place = counts["place"].to_numpy()
        total[place], best[place] = counts["total"].to_numpy(), counts["best"].to_numpy()
        links = texts["links"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        at = links.flatten().to_numpy(zero_copy_only=False)
        sums = [np.concatenate([[0], np.cumsum(values[at])])[ends] for values in (best, total)]
        out = texts.select(names).append_column("n_links", pa.array(np.diff(ends)))
        return out.append_column("n_best", pa.array(np.diff(sums[0]))).append_column("count_sum", pa.array(np.diff(sums[1])))

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    texts = rows.select(*[F.col(f"`{name}`") for name in names], "links", "block").groupBy("block")
    return texts.cogroup(places.groupBy("home")).applyInArrow(hold, f"{kinds}, n_links long, n_best long, count_sum long")
