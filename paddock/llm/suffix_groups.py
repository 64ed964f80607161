"""Suffix sorting by grouping: linear time without renaming and recursion."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    First all suffixes are grouped by their Lyndon prefix, the longest Lyndon word that they start
    with. Groups are processed in descending order. Each suffix of a group points to the previous
    smaller one, the nearest to its left that is in a lower group; that one's prefix grows by the
    group's word, so it moves up within its own group, the further the more point to it.

    Then the suffixes are emitted from the smallest on. Those whose prefix ends where the emitted
    suffix starts follow along the pointers, and each takes the next place of its group.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, start, size = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for k, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = k
        place[i], start[i] = k, first
        size[first] += 1

    smaller = [-1] * n
    end = n
    while end:
        first = start[order[end - 1]]
        found = []
        for i in sorted(order[first:end]):
            p = i - 1
            while p >= 0 and start[p] >= first:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                found.append(p)
        end = first
        if len(found) == 1:  # most groups: the one above, without the counting
            p = found[0]
            group = start[p]
            size[group] -= 1
            last = group + size[group]
            other, here = order[last], place[p]
            order[here], place[other] = other, here
            order[last], place[p], start[p] = p, last, last
            size[last] = 1
            continue
        by_count = defaultdict(list)
        for p, count in Counter(found).items():
            by_count[count].append(p)
        for count in sorted(by_count, reverse=True):
            for p in by_count[count]:  # to the end of what is left of its group
                group = start[p]
                size[group] -= 1
                last = group + size[group]
                other, here = order[last], place[p]
                order[here], place[other] = other, here
                order[last], place[p] = p, last
            above: dict[int, int] = {}
            for p in by_count[count]:
                group = start[p]
                start[p] = above.setdefault(group, group + size[group])
            for p in by_count[count]:
                size[start[p]] += 1
    return _emitted(start, smaller)


def _emitted(start: list[int], smaller: list[int]) -> list[int]:
    n = len(start)
    out, free, done = [n] * (n + 1), [s + 1 for s in range(n)], [False] * n
    for k in range(n + 1):
        i = out[k] - 1
        while i >= 0 and not done[i]:
            done[i] = True
            group = start[i]
            out[free[group]] = i
            free[group] += 1
            i = smaller[i]
    return out[1:]
