from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tickmill.llm.packing import binary_pieces, pack_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_pieces_follow_the_binary_form():
    assert binary_pieces(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]
    assert binary_pieces(2048, 2048) == [2048]
    assert all(sum(binary_pieces(n, 64)) == n for n in range(1, 300))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file that TOKENIZER_DIR names")
def test_pieces_give_back_the_ids_of_every_document(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = ["The ", "cat's", "  ", "\n", "\t", "é", "É", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "12", "!?", "　漢字", "\r\n", "̈"]
    texts = [None, "", " ", "word " * 9000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, start string")
    rows = pack_documents(docs, TOKENIZER, longest=256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert all(r.doc_tokens == len(ids) and r.offset == 0 and r.length & (r.length - 1) == 0 for r in own)


def test_longest_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, longest=100)
