"""Suffix arrays by induced sorting, and common prefixes in text order.

Suffixes are classified by whether they are smaller or larger than the one after
them. The leftmost smaller ones of each stretch are sorted first, by the names of
the substrings between them. The order of all others is induced from theirs in
two passes over the buckets of first symbols, each bucket at once.
"""

from __future__ import annotations

import numpy as np

#: Positions between two computed common prefixes.
STRIDE = 16


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one counts as smaller."""
    change = np.flatnonzero(text[:-1] != text[1:])
    following = change[np.minimum(np.searchsorted(change, np.arange(len(text) - 1)), len(change) - 1)]
    return np.append(text[following] < text[following + 1], True)


def _place(array, pointer, text, found, direction) -> None:
    """Put suffixes at their buckets' pointers, keeping their order, and move the pointers."""
    order = np.argsort(text[found], kind="stable")
    found = found[order]
    symbols = text[found]
    counts = np.bincount(symbols, minlength=len(pointer))
    rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[pointer[symbols] + direction * rank] = found
    pointer += direction * counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from that of the leftmost smaller ones."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.full(len(text), -1, dtype=np.int64)
    _place(array, ends - 1, text, seeds[::-1], -1)
    first_seed = ends - np.bincount(text[seeds], minlength=len(sizes))

    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[smaller[found] == kind]

    pointer = starts.copy()
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while done < pointer[symbol]:  # larger suffixes may add others to their own bucket
            stop = pointer[symbol]
            _place(array, pointer, text, before(array[done:stop], False), 1)
            done = stop
        _place(array, pointer, text, before(array[first_seed[symbol] : ends[symbol]], False), 1)
    larger_end = pointer
    pointer = ends - 1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol] - 1
        while done > pointer[symbol]:
            stop = pointer[symbol]
            _place(array, pointer, text, before(array[stop + 1 : done + 1][::-1], True), -1)
            done = stop
        _place(array, pointer, text, before(array[starts[symbol] : larger_end[symbol]][::-1], True), -1)
    array[0] = len(text) - 1
    return array


def _ranked(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names, by comparing ever longer stretches."""
    rank, reach = names.astype(np.int64), 1
    while True:
        following = np.append(rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64))[: len(rank)]
        key = rank * (rank.max() + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        if new[-1] == len(rank) - 1:
            return order
        rank = np.empty_like(rank)
        rank[order] = new
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    `text` holds small non-negative integers. Its last symbol must be 0 and
    stand nowhere else.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    # Substrings run from one leftmost smaller suffix to the next, both included.
    length = np.append(np.diff(leftmost) + 1, 1)
    number = np.zeros(len(text), dtype=np.int64)
    number[leftmost] = np.arange(len(leftmost))
    order = _induce(text, smaller, leftmost)
    order = number[order[(order > 0) & smaller[order] & ~smaller[order - 1]]]
    a, b = order[:-1], order[1:]
    same = np.flatnonzero(length[a] == length[b])
    equal = np.zeros(len(a), dtype=bool)
    at = 0
    while len(same):
        match = text[leftmost[a[same]] + at] == text[leftmost[b[same]] + at]
        same, at = same[match], at + 1
        over = length[a[same]] == at
        equal[same[over]] = True
        same = same[~over]
    names = np.empty(len(order), dtype=np.int64)
    names[order] = np.append(0, np.cumsum(~equal))
    return _induce(text, smaller, leftmost[_ranked(names)])


def long_common_prefixes(text: np.ndarray, order: np.ndarray, least: int, asked: np.ndarray | None = None) -> np.ndarray:
    """For each position of the text: does its suffix share `least` symbols with the one sorted before it?

    From one text position to the next, this common prefix shrinks by one symbol
    at most. It is measured at every STRIDE-th position, and at others only where
    that leaves the answer open. `asked` marks the positions of interest; the
    answer is no for all others. Symbols are below 65,535.
    """
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    asked = before >= 0 if asked is None else asked & (before >= 0)
    padded = np.append(text, np.arange(least + STRIDE + 8) % 2 + text.max() + 1).astype(np.uint64)
    # Four symbols in one number are compared at once.
    fours = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]

    def shares(positions: np.ndarray, wanted: int) -> np.ndarray:
        """The positions that share `wanted` symbols."""
        steps = [(fours, k) for k in range(0, wanted - 3, 4)] + [(padded, k) for k in range(wanted - wanted % 4, wanted)]
        a, b = positions, before[positions]
        for symbols, k in steps:
            match = symbols[a + k] == symbols[b + k]
            if not match.all():
                a, b = a[match], b[match]
        return a

    sure = np.zeros(-(-len(text) // STRIDE), dtype=bool)
    measured = np.arange(0, len(text), STRIDE)
    sure[shares(measured[asked[measured]], least + STRIDE - 1) // STRIDE] = True
    found = np.repeat(sure, STRIDE)[: len(text)] & asked
    found[shares(np.flatnonzero(asked & ~found), least)] = True
    return found
