"""Search for benchmark items in a corpus, also where they were changed a little.

An item may differ from its copy in a document by a number of edits that grows with its length. Cut into one
piece more than that number, at least one piece must survive unchanged. All pieces are searched at once, and
where one is found, Myers' bit-parallel method counts the edits between the item and the text around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A-Z in lower case, and all blanks as spaces; places in a text stay the same.
PLAIN = bytes(32 if code in b"\t\n\x0b\f\r" else code + 32 if 65 <= code <= 90 else code for code in range(256))
LEAKS = "array<struct<item_id:long,edits:int,start:int,end:int>>"


def plain(text: str) -> str:
    return text.encode().translate(PLAIN).decode()


def least_edits(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = defaultdict(int)
    for place, char in enumerate(item):
        masks[char] |= 1 << place
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = full, 0, len(item)
    best = (edits, 0)
    for place, char in enumerate(text, 1):
        same = masks.get(char, 0)
        vertical = same | less
        across = (((same & more) + more) ^ more) | same
        up, down = less | (~(across | more) & full), more & across
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (~(vertical | up) & full), up & vertical
        if edits < best[0]:
            best = (edits, place)
    return best


def stands_apart(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` begins and ends between words, not inside one."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], chars_per_edit: int, exact_under: int):
        import ahocorasick

        self.items = [(item_id, plain(text)) for item_id, text in items]
        self.exact = [len(text) < exact_under for _, text in self.items]
        self.budgets = [0 if exact else len(text) // chars_per_edit for exact, (_, text) in zip(self.exact, self.items)]
        pieces = defaultdict(list)
        for number, ((_, text), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces[text[begin:end]].append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def leaks(self, text: str) -> list[dict]:
        """The places of all items in one text, each with its number of edits."""
        text = plain(text)
        begins = defaultdict(set)
        for last, places in self.pieces.iter(text):
            for number, end in places:
                if not self.exact[number] or stands_apart(text, last + 1 - end, last + 1):
                    begins[number].add(last + 1 - end)
        found = []
        for number, starts in begins.items():
            (item_id, item), budget = self.items[number], self.budgets[number]
            near: list[int] = []
            for start in [*sorted(starts), None]:
                if near and (start is None or start - near[-1] > 2 * budget + 1):
                    low = max(0, near[0] - budget)
                    window = text[low : near[-1] + len(item) + budget]
                    edits, end = least_edits(item, window)
                    if edits <= budget:
                        _, size = least_edits(item[::-1], window[:end][::-1])
                        found.append({"item_id": item_id, "edits": edits, "start": low + end - size, "end": low + end})
                    near = []
                if start is not None:
                    near.append(start)
        return sorted(found, key=lambda leak: (leak["start"], leak["item_id"]))


@lru_cache(maxsize=4)
def search_of(items: tuple[tuple[int, str], ...], chars_per_edit: int, exact_under: int) -> ItemSearch:
    """The worker's search for one block of items, kept for its next tasks."""
    return ItemSearch(items, chars_per_edit, exact_under)


def item_blocks(items: DataFrame, block_chars: int) -> list[tuple]:
    """The items (``item_id``, ``text``) in blocks of about ``block_chars`` characters."""
    text = F.regexp_replace("text", r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "").alias("text")
    usable = items.where(F.col("text").rlike(r"[\p{L}\p{N}]") & F.col("item_id").isNotNull()).select("item_id", text).distinct()
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // block_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    return [tuple((r.item_id, r.text) for r in usable.where(block == number).orderBy("item_id", "text").collect()) for number in range(count)]


def block_search(block: tuple, chars_per_edit: int, exact_under: int) -> Callable[[Column], Column]:
    """A column function that finds the items of one block."""

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        own = search_of(block, chars_per_edit, exact_under)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([own.leaks(text.as_py() or "") for text in texts], kind)

    return search


def leaks_in(text: Column, items: DataFrame, chars_per_edit: int = 16, exact_under: int = 32, block_chars: int = 4_000_000) -> Column:
    """All ``items`` (``item_id``, ``text``) found in each whole text: (item_id, edits, start, end) in code points.

    An item may differ by one edit for every ``chars_per_edit`` of its characters, apart from letter case and
    the kind of white space; white space around an item does not count. Items under ``exact_under`` characters are
    found without edits only, and not inside longer words. An item without a letter or digit, or with a null, is never
    found; repeated rows count once, and the same text under two ids is found under both. A null text has no leaks.
    Several nearby copies of an item count as one leak. The items are a fixed set of queries, sent to the workers in
    blocks of bounded size that each read all texts.
    """
    found = F.array().cast(LEAKS)
    for block in item_blocks(items, block_chars):
        if block:
            found = F.concat(found, block_search(block, chars_per_edit, exact_under)(text))
    return found
