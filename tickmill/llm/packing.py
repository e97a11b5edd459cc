"""Packing of tokenized documents into training sequences that never cross documents.

A document of n tokens is cut along the binary form of n: as many full sequences as fit, then one piece for
each remaining power of two, longest first. Every piece is a sequence of its own, so no padding is needed and
attention never sees two documents. Batches are formed from sequences of one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
#: Chunks of text whose ids a worker remembers; the memory is cleared when full.
REMEMBERED = 700_000
#: Characters of text encoded at once.
SLICE = 2_000_000


class ChunkEncoder:
    """Encodes texts chunk by chunk between spaces, each distinct chunk once.

    Exact for tokenizers that drop white space and never join tokens across it. If the tokenizer ignores case, so do
    the chunks; if it parts words from the full stops and commas after them, these are chunks of their own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normal is not None and normal.normalize_str("AZ") == "az"
        self.parts_stops = parts is not None and [piece.strip() for piece, _ in parts.pre_tokenize_str("az.,b,")][:2] == ["az", ".,"]
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        new = [x.ids for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        flat = np.fromiter((i for ids in new for i in ids), np.uint32, int(lengths.sum()))
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins and ends in them."""
        spaced = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        if self.ignores_case:
            lower = pc.ascii_lower(spaced)
            for token in self.special:  # only one in its own spelling is special
                lower = pc.if_else(pc.match_substring(lower, token.lower()), spaced, lower)
            spaced = lower
        if self.parts_stops:
            spaced = pc.replace_substring_regex(spaced, r"([A-Za-z])([.,])", r"\1 \2")
        chunks = pc.split_pattern(spaced, " ")
        words = chunks.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > REMEMBERED:
            self._clear()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn([distinct[k] for k in new.tolist()])
        at = place[words.indices.to_numpy()]
        begins, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)]
        offsets = chunks.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


@lru_cache(maxsize=2)
def encoder_of(path: str) -> ChunkEncoder:
    """The worker's encoder, which outlives a task so that later tasks reuse what it remembers."""
    return ChunkEncoder(path)


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Cut all ``docs`` (``doc_id``, ``text``) into sequences whose lengths are powers of two up to ``longest``.

    ``tokenizer`` is a tokenizer file that every worker can read, of a tokenizer that drops white space.
    ``end_id`` closes each document. Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, always 0. A sequence id starts with the bucket of its length, so sequences that
    can form a batch have neighbouring ids. A null or empty text gives the one id ``end_id``. Repeated rows are
    packed as often as they occur. Other columns are ignored.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        task, made = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            cuts = np.unique(np.searchsorted(sizes, np.arange(SLICE, sizes[-1] if len(sizes) else 0, SLICE)))
            for begin, end in zip([0, *cuts + 1], [*cuts + 1, len(texts)]):
                if begin == end:
                    continue
                ids, ends = encoder.encode(texts[begin:end])
                rows = []
                for doc_id, a, b in zip(batch["doc_id"][begin:end].to_pylist(), ends, ends[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    start = 0
                    for length in binary_pieces(len(own), longest):
                        sequence = (length.bit_length() << 56) + task + made
                        rows.append((doc_id, start, length, own[start : start + length].tobytes(), len(own), sequence, 0))
                        start += length
                        made += 1
                columns = list(zip(*rows))
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
