"""Suffix sorting of bytes by hash comparison, and what repeated passages share around an anchor.

Prefix polynomial hashes compare any two substrings in constant time, so a
binary search finds how far two suffixes agree in a logarithmic number of
steps.  Agreement is verified on the bytes themselves; a hash collision falls
back to comparing them.
"""

from __future__ import annotations

from bisect import bisect
from itertools import groupby

import numpy as np

BASE = 0x9E3779B97F4A7C15
HEAD = 16
_MASK = (1 << 64) - 1
_known_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """``BASE`` to the powers 0 to n-1, modulo 2**64; kept for later calls."""
    global _known_powers
    if len(_known_powers) < n:
        factors = np.full(max(n, 2 * len(_known_powers)), BASE, dtype=np.uint64)
        factors[0] = 1
        _known_powers = np.multiply.accumulate(factors)
    return _known_powers[:n]


class Suffixes:
    """Suffixes of the parts of a text; a suffix ends where its part ends."""

    def __init__(self, parts: list[bytes]):
        self.text = b"".join(parts)
        self.ends = np.cumsum([len(p) for p in parts]).tolist()
        power = powers(len(self.text) + 1)
        sums = np.zeros(len(self.text) + 1, dtype=np.uint64)
        codes = np.frombuffer(self.text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        np.cumsum(codes * power[:-1], dtype=np.uint64, out=sums[1:])
        self.sums, self.power = memoryview(sums), memoryview(power)

    def common(self, i: int, i_end: int, j: int, j_end: int) -> int:
        """Number of equal bytes from ``i`` and ``j`` on, before either end."""
        if i > j:
            i, i_end, j, j_end = j, j_end, i, i_end
        sums, shift = self.sums, self.power[j - i]
        at_i, at_j = sums[i], sums[j]
        low, high = 0, min(i_end - i, j_end - j)
        while low < high:
            k = (low + high + 1) // 2
            if (sums[i + k] - at_i) * shift - sums[j + k] + at_j & _MASK:
                high = k - 1
            else:
                low = k
        if self.text[i:i + low] == self.text[j:j + low]:
            return low
        return next(k for k in range(low) if self.text[i + k] != self.text[j + k])

    def sort(self, starts: list[int], members: list[int] | None = None) -> list[int]:
        """Numbers of the parts, ordered by their suffix from ``starts`` on.

        All members agree up to the shortest extension they have in common with
        the first; a merge sort by the bytes that follow settles most of them,
        and members that still agree are sorted again from there.
        """
        members = list(range(len(starts))) if members is None else members
        if len(members) < 2:
            return members
        first, ends, text = members[0], self.ends, self.text
        skip = min(self.common(starts[first], ends[first], starts[x], ends[x]) for x in members[1:])

        def head(x: int) -> bytes:
            return text[starts[x] + skip:min(starts[x] + skip + HEAD, ends[x])]

        order = []
        for following, run in groupby(sorted(members, key=head), key=head):
            order += self.sort(starts, list(run)) if following else run
        return order


def repeated_around(contexts: list[bytes], lefts: list[int], span: int) -> list[tuple[int, int]]:
    """How far each context's repeated passages reach to the left and right of its anchor.

    Context i holds its anchor at offset ``lefts[i]``.  A passage of ``span``
    bytes or more that contains both anchors and is equal in two contexts counts
    for both.  Neighbours in suffix order settle most groups.  In the others,
    contexts are merged in the order of what they share on the left; in a merged set only neighbours in suffix order can share most on the right,
    so inserting the smaller set into the larger finds all that matters.
    """
    forward = Suffixes(contexts)
    backward = Suffixes([c[:n][::-1] for c, n in zip(contexts, lefts)])
    at = [end - len(c) + n for c, n, end in zip(contexts, lefts, forward.ends)]
    heads = [end - n for n, end in zip(lefts, backward.ends)]

    def right(x: int, y: int) -> int:
        return forward.common(at[x], forward.ends[x], at[y], forward.ends[y])

    def left(x: int, y: int) -> int:
        return backward.common(heads[x], backward.ends[x], heads[y], backward.ends[y])

    by_right, by_left = forward.sort(at), backward.sort(heads)
    reach, bound = [[0, 0] for _ in contexts], [[0, 0] for _ in contexts]
    seams = []
    for order in (by_right, by_left):
        for k, (x, y) in enumerate(zip(order, order[1:])):
            shared = left(x, y), right(x, y)
            if order is by_left:
                seams.append((shared[0], k))
            for z in (x, y):
                bound[z] = list(map(max, bound[z], shared))
                if sum(shared) >= span:
                    reach[z] = list(map(max, reach[z], shared))
    # Neighbours in either order bound what any other context can share.
    if all(r == b or sum(b) < span for r, b in zip(reach, bound)):
        return [tuple(r) for r in reach]

    rank = {x: r for r, x in enumerate(by_right)}
    members = {k: [x] for k, x in enumerate(by_left)}
    owner = list(range(len(by_left)))

    def find(k: int) -> int:
        while owner[k] != k:
            owner[k] = owner[owner[k]]
            k = owner[k]
        return k

    for shared, k in sorted(seams, reverse=True):
        a, b = find(k), find(k + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        into = members[a]
        for x in members.pop(b):
            place = bisect(into, rank[x], key=rank.__getitem__)
            for y in into[max(0, place - 1):place + 1]:
                ahead = right(x, y)
                if shared + ahead >= span:
                    for z in (x, y):
                        reach[z] = list(map(max, reach[z], (shared, ahead)))
            into.insert(place, x)
        owner[b] = a
    return [tuple(r) for r in reach]
