"""Token alignment against the intersection of all token ends, with the tokenizers in TOKENIZER_DIR."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickmill.llm.alignment import align_tokenizers, byte_letters, common_ends, count_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", ".", "a", "The quick brown fox doesn't jump.", "  two  spaces ", "tab\tand\r\nbreaks\n\n", "▁ under", "<0x41> <unk> </s>",
    "<|endoftext|> is plain", "é é ﬁ ２", "zero \x00 byte", "日本語 텍스트", "😀👩‍👧", "x" * 3000, " " * 500, "Wörter und Zahlen 12345 " * 300,
]


def test_common_ends_of_random_cuts():
    rng = random.Random(1)
    for size in [1, 2, 5, 40, 300] * 40:
        shared = {p for p in range(1, size) if rng.random() < 0.8}
        a, b = (sorted({p for p in shared if rng.random() < 0.9} | {size}) for _ in "ab")
        both = sorted(set(a) & set(b))
        in_a, in_b = common_ends(a, b)
        assert [a[i] for i in in_a] == both == [b[i] for i in in_b]


def expected(docs: list[tuple]) -> list[tuple]:
    first, second, letters = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_letters()
    first.encode_special_tokens = True
    counts, rows = Counter(), []
    for doc_id, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = ({len(b"".join(own[: k + 1])): k for k in range(len(own))} for own in (bytes_a, bytes_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        rows.append((doc_id, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted(
        (i, n_a, n_b, len(g), ";".join(g), len(own), sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own))
        for i, n_a, n_b, g, own in rows
    )


def test_groups_and_counts(spark):
    docs = [(i, text) for i, text in enumerate(TEXTS * 2)]
    table = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, groups string").repartition(3)
    found = count_links(align_tokenizers(table, *FILES))
    assert sorted(tuple(row) for row in found.collect()) == expected(docs)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    found = count_links(align_tokenizers(table, *FILES).withColumn("own", F.lit(1)))
    assert found.collect() == [] and found.columns[-3:] == ["n_links", "n_best", "count_sum"]
