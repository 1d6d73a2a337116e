"""Length-limited canonical Huffman codes, and packing of ids into bits.

A code is fully described by the length of each id's code word. Ids are packed in
blocks of BLOCK; a list of bit offsets says where each block starts, so blocks
are decoded independently, all at the same time, with one table look-up an id.
"""

from __future__ import annotations

import numpy as np

#: Longest code word in bits; the decoding table has 2 ** MAX_LENGTH entries.
MAX_LENGTH = 18
BLOCK = 256


def code_lengths(counts: np.ndarray, longest: int = MAX_LENGTH) -> np.ndarray:
    """Code word length of each symbol by package-merge; 0 for a count of 0.

    The lengths give the shortest total among all prefix codes with words of at
    most `longest` bits.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(symbols) > 1 << longest:
        raise ValueError(f"{len(symbols)} symbols need words of more than {longest} bits")
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.int64)
    packages, rows = np.empty(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate((weights, packages))
        order = np.argsort(merged, kind="stable")
        rows.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(symbols) - 2
    for single in reversed(rows):
        singles = int(single[:taken].sum())
        lengths[symbols[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """Canonical words: numbered upwards by length, then by id."""
    words = np.zeros(len(lengths), dtype=np.uint32)
    word = 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        same = np.flatnonzero(lengths == length)
        words[same] = np.arange(word, word + len(same))
        word = (word + len(same)) << 1
    return words


class Packer:
    """Packs and unpacks arrays of ids with one code."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.words = code_words(lengths).astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        used = used[np.lexsort((used, lengths[used]))]
        # Every bit pattern that starts with an id's word leads to that id.
        spans = 1 << (self.longest - self.lengths[used])
        self.symbol = np.zeros(1 << self.longest, dtype=np.uint32)
        self.symbol[: spans.sum()] = np.repeat(used, spans)
        self.step = self.lengths[self.symbol]

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits, and the bit offset of every block as little-endian 64-bit numbers."""
        return self.pack_all([ids])[0]

    def pack_all(self, texts: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """What `pack` gives for each of several texts, found for all at the same time."""
        counts = np.array([len(t) for t in texts], dtype=np.int64)
        ids, last = np.concatenate(texts).astype(np.intp), np.cumsum(counts)
        sizes = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        bits = ends[last] - ends[last - counts]
        first = np.concatenate(([0], np.cumsum((bits + 7) // 8)))  # every text starts with a new byte
        starts = ends[:-1] + np.repeat(8 * first[:-1] - ends[last - counts], counts)
        # Words that start in the same 32 bits never overlap, and end within the next 32.
        shifted = (self.words[ids] << (64 - sizes - (starts & 31))).view(np.uint64)
        cell = starts >> 5
        new = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
        both = np.add.reduceat(shifted, new) if len(new) else shifted
        out = np.zeros(int(first[-1]) // 4 + 2, dtype=np.uint32)
        out[cell[new]] |= (both >> np.uint64(32)).astype(np.uint32)
        out[cell[new] + 1] |= both.astype(np.uint32)
        data = out.astype(">u4").tobytes()
        marks = [(starts[b - n : b : BLOCK] - 8 * f).astype("<i8").tobytes() for b, n, f in zip(last.tolist(), counts.tolist(), first.tolist())]
        return list(zip(map(data.__getitem__, map(slice, first[:-1].tolist(), first[1:].tolist())), marks))

    def unpack(self, packed: list[tuple[bytes, bytes, int]]) -> list[np.ndarray]:
        """The ids of several texts, each given as bits, block offsets and number of ids."""
        data = np.frombuffer(b"".join(bits for bits, _, _ in packed) + bytes(8), dtype=np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        first = np.concatenate(([0], np.cumsum([len(bits) for bits, _, _ in packed])))
        at = np.concatenate([np.frombuffer(marks, "<i8") + 8 * f for f, (_, marks, _) in zip(first, packed)] or [np.empty(0, np.int64)])
        left = np.concatenate([np.minimum(BLOCK, n - np.arange(0, n, BLOCK)) for _, _, n in packed] or [np.empty(0, np.int64)])
        out = np.zeros((len(at), BLOCK), dtype=np.uint32)
        mask, most = (1 << self.longest) - 1, int(left.max(initial=0))
        for k in range(most):
            pattern = window[np.minimum(at >> 3, len(window) - 1)] >> (32 - self.longest - (at & 7)) & mask
            out[:, k] = self.symbol[pattern]
            at = at + self.step[pattern]
        ids = out[np.arange(BLOCK) < left[:, None]]
        return np.split(ids, np.cumsum([n for _, _, n in packed])[:-1])
