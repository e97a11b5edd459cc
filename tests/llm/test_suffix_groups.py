from __future__ import annotations

import random

from tickmill.llm.suffix_groups import suffix_array


def test_matches_sorting_all_suffixes():
    rng = random.Random(4)
    texts = [b"", b"a", b"aaaa", b"abababab", b"banana", b"mississippi", b"\x00\xff\x00"]
    for size in (2, 3, 5, 10, 30, 100):
        texts += [bytes(rng.choice(b"abcdxyz"[: rng.randrange(1, 7)]) for _ in range(size)) for _ in range(300)]
    texts += [(b"abcab" * 3 + bytes([rng.randrange(97, 100)])) * 5 for _ in range(20)]
    for text in texts:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda place: text[place:]), text
