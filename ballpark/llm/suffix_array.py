"""Suffix arrays by linear grouping.

Suffixes are grouped by their Lyndon prefixes. Going through the groups from the highest
down, each suffix lengthens the prefix of the nearest one before it that is smaller, which
splits that one's group. The groups' order then gives the order inside them, as suffixes
of a group compare like what follows their common prefix.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes in their order; the end counts as the smallest symbol."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, length = [0] * n, [0] * n, Counter(), [1] * n
    for i, s in enumerate(order):
        place[s] = i
        group[s] = group[order[i - 1]] if i and text[order[i - 1]] == text[s] else i
        size[group[s]] += 1
    before, passed = [-1] * n, [False] * n
    end = n
    while end:
        start = group[order[end - 1]]
        members = sorted(order[start:end])
        added = length[members[0]]
        for s in members:
            passed[s] = True
        times: Counter = Counter()
        for s in members:
            j = s - 1
            while j >= 0 and passed[j]:
                j = before[j]
            before[s] = j
            if j >= 0:
                times[j] += 1
        level = 1
        while some := [p for p, count in times.items() if count >= level]:
            split = defaultdict(list)
            for p in some:
                split[group[p]].append(p)
            for old, moved in split.items():
                top = old + size[old]
                for p in moved:  # to the end of the old group, which the new one follows
                    top -= 1
                    other, at = order[top], place[p]
                    order[at], order[top], place[other], place[p] = other, p, at, top
                size[old] -= len(moved)
                size[top] = len(moved)
                for p in moved:
                    group[p] = top
                    length[p] += added
            level += 1
        end = start

    following = defaultdict(list)
    for s in range(n):
        following[s + length[s]].append(s)
    slot = {start: start for start in set(group)}
    out = [0] * n
    for i in range(-1, n):
        for s in following.get(n if i < 0 else out[i], ()):
            out[slot[group[s]]] = s
            slot[group[s]] += 1
    return out


def common_prefixes(text: Sequence[int], order: list[int]) -> list[int]:
    """The length of the prefix that each suffix shares with the one before it in order."""
    n = len(text)
    rank, out, same = [0] * n, [0] * n, 0
    for i, s in enumerate(order):
        rank[s] = i
    for s in range(n):
        if rank[s]:
            other = order[rank[s] - 1]
            while s + same < n and other + same < n and text[s + same] == text[other + same]:
                same += 1
            out[rank[s]] = same
            same = max(0, same - 1)
        else:
            same = 0
    return out
