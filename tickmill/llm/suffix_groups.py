"""Suffix sorting in linear time by grouping suffixes on their longest Lyndon prefix."""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order of the suffixes.

    First, suffixes are grouped by their longest Lyndon prefix. They begin grouped by their first byte, and the
    groups are taken from the highest to the lowest. ``before[i]`` points from a suffix to the nearest earlier
    one in a lower group. The prefix of that one goes on with the prefix of the current group, so it moves to a
    group of its own just above the rest of its old group; the more repetitions follow it, the higher.

    Second, the suffixes of a group only differ in what follows their common prefix. Walking the suffixes from
    the lowest upwards, each one ends the prefixes of the suffixes that its pointers lead to, which take the
    next free places of their groups. Nothing is renamed or sorted again.
    """
    size = len(text)
    if not size:
        return []
    by_byte = defaultdict(list)
    for place, byte in enumerate(text):
        by_byte[byte].append(place)
    members = [by_byte[byte] for byte in sorted(by_byte)]
    # Groups form a list from low to high; a new group is linked in just above the group it leaves.
    lower = list(range(-1, len(members) - 1))
    upper = [*range(1, len(members)), -1]
    group = [0] * size
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    before = [-1] * size
    done = bytearray(size)
    current = len(members) - 1
    while current >= 0:
        own = [place for place in members[current] if group[place] == current]
        members[current] = own
        for place in own:
            done[place] = 1
        last, times, found = -1, 0, []
        for place in own:
            near = place - 1
            while near >= 0 and done[near]:
                near = before[near]
            before[place] = near
            if near == last:
                times += 1
            else:
                if last >= 0:
                    found.append((times, last))
                last, times = near, 1
        if last >= 0:
            found.append((times, last))
        if len(found) > 1:
            first = found[0][0]
            if any(times != first for times, _ in found):
                found.sort(key=lambda pair: -pair[0])
        fresh: dict[int, int] = {}
        repeats = 0
        for times, place in found:
            if times != repeats:
                fresh, repeats = {}, times
            old = group[place]
            new = fresh.get(old)
            if new is None:
                new = fresh[old] = len(members)
                members.append([])
                above = upper[old]
                lower.append(old)
                upper.append(above)
                upper[old] = new
                if above >= 0:
                    lower[above] = new
            members[new].append(place)
            group[place] = new
        current = lower[current]

    free, start = [0] * len(members), 0
    current = 0
    while lower[current] >= 0:
        current = lower[current]
    while current >= 0:
        free[current] = start
        start += len(members[current])
        current = upper[current]
    order = [-1] * size
    placed = bytearray(size)
    for rank in range(-1, size):
        near = (order[rank] if rank >= 0 else size) - 1
        while near >= 0 and not placed[near]:
            own_group = group[near]
            order[free[own_group]] = near
            free[own_group] += 1
            placed[near] = 1
            near = before[near]
    return order
