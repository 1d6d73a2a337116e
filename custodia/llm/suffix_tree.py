"""A probabilistic suffix tree over tokens, grown one context length at a time.

The tree holds contexts of up to DEPTH preceding tokens. A context is kept if
what follows it differs enough from what follows its own suffix. A token is
predicted from the longest kept context that ends before it.

Longer contexts are tried only where they can still be kept: their suffix is
kept, and they were seen often enough. How often a context was seen is known from
the length before, where its last token was counted after the tokens before it.

Contexts and tokens are 64-bit hashes. `Texts` walks through the tokens of some
texts. For each length it lists the (context, token) pairs that it needs, and takes
what `branches` finds for them over the whole corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Most tokens in a context.
DEPTH = 3
#: Least gain of a kept context over its suffix: divergence in nats times observations.
LEAST_GAIN = 12.0
#: Least observations of a kept context, whatever the size of the corpus.
LEAST_SEEN = 4
#: The pairs of contexts seen more often are counted apart, and their sums put together. Results are the same.
FREQUENT = 1 << 20


class Pairs(NamedTuple):
    """Distinct (context, token) pairs in order of their keys."""

    keys: np.ndarray  # the highest 24 bits are those of the context
    contexts: np.ndarray  # the lowest 32 bits of the context
    counts: np.ndarray  # how often training texts have the pair
    priors: np.ndarray  # what the suffix makes of them: log chances of all occurrences, summed at a context's first pair
    apart: np.ndarray  # whether the context's pairs are counted apart


class Sums(NamedTuple):
    """What decides on contexts whose pairs are counted apart. Sums of one context may be added up."""

    contexts: np.ndarray  # the lowest 32 bits of each context
    followers: np.ndarray  # different tokens seen after it
    seen: np.ndarray  # how often it was seen
    gains: np.ndarray  # n log n for each pair seen n times, less the priors


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash from two."""
    h = (a ^ (b >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Texts:
    """The chance of every token of some texts, after contexts of growing length.

    `tokens` are numbers into `codes` (hashes) and `totals` (how often all training
    texts have the token); every text ends in token 0. `training` marks the tokens
    of training texts. Tokens that no training text has are one event with the
    chance `new`.
    """

    def __init__(self, tokens, sizes, codes, totals, training, train_tokens: int, new: float):
        seen = totals[tokens]
        self.codes = np.where(totals > 0, codes, np.uint64(0))[tokens]
        self.chance = np.where(seen > 0, (1 - new) * seen / max(train_tokens, 1), new)
        self.training = training
        self.place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.end, self.ends = codes[:1], totals[:1]
        self.seen = seen
        self.kept = np.ones(len(tokens), dtype=bool)
        self.context = np.zeros(len(tokens), dtype=np.uint64)
        self.length = 0

    def pairs(self) -> Pairs:
        """The pairs to look up for contexts that are one token longer."""
        self.length += 1
        before = np.concatenate((np.repeat(self.end, self.length), self.codes))[: len(self.codes)]
        self.context = mixed(self.context, before)
        total = np.concatenate((self.ends, self.seen[:-1]))
        self.at = np.flatnonzero(self.kept & (total >= LEAST_SEEN) & (self.place >= self.length - 1))
        self.total = total[self.at]
        context, token = self.context[self.at], self.codes[self.at]
        apart = self.total > FREQUENT
        group = np.where(apart, mixed(context, token), context)
        keys = group >> np.uint64(40) << np.uint64(40) | mixed(group, token) >> np.uint64(32) << np.uint64(8)
        order = np.argsort(keys)
        ordered = keys[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
        first = order[new]
        self.pair = np.empty(len(keys), dtype=np.int64)
        self.pair[order] = np.cumsum(new) - 1
        counts = np.bincount(self.pair, self.training[self.at], len(first))
        group = group[first]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(first)])
        priors = np.zeros(len(first), dtype=np.float32)
        if len(first):
            priors[starts] = np.add.reduceat(counts * np.log(self.chance[self.at[first]]), starts)
        return Pairs(keys[first], context[first].astype(np.uint32), counts.astype(np.uint64), priors, apart[first])

    def learn(self, counts: np.ndarray, weights: np.ndarray, sums: Sums) -> None:
        """Take the results of `branches` for the pairs asked last, with one entry in `sums` for each context."""
        count = counts[self.pair].astype(np.int64)
        weight = weights[self.pair].astype(np.int64)
        apart = np.flatnonzero(self.total > FREQUENT)
        if len(apart):
            order = np.argsort(sums.contexts)
            kept = sums.gains - sums.seen * np.log(sums.seen) >= LEAST_GAIN
            entry = np.searchsorted(sums.contexts[order], self.context[self.at[apart]].astype(np.uint32))
            weight[apart] = np.where(kept, sums.followers, 0)[order][entry]
        chance = (count + weight * self.chance[self.at]) / (self.total + weight)
        self.chance[self.at] = np.where(weight > 0, chance, self.chance[self.at])
        self.kept = np.zeros(len(self.kept), dtype=bool)
        self.kept[self.at] = weight > 0
        self.seen = np.zeros(len(self.seen), dtype=np.int64)
        self.seen[self.at] = count


def branches(pairs: Pairs) -> tuple[np.ndarray, np.ndarray, Sums]:
    """For each pair, its count in all rows and the smoothing weight of its context.

    `pairs` are those of any number of blocks, and hold all pairs of their
    contexts. The weight is the number of different tokens seen after the context,
    or 0 if the context is not kept. Contexts whose pairs are counted apart have
    sums instead, of the pairs given here.
    """
    context = pairs.keys >> np.uint64(40) << np.uint64(32) | pairs.contexts
    order = np.lexsort((pairs.keys, context))
    context, keys = context[order], pairs.keys[order]
    new_context = np.append(True, context[1:] != context[:-1])[: len(keys)]
    new_pair = new_context | np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    pair = np.cumsum(new_pair) - 1
    row_owner = np.cumsum(new_context) - 1
    owner = row_owner[new_pair]
    n = np.bincount(pair, pairs.counts[order])
    total = np.bincount(owner, n)
    gain = np.bincount(owner, n * np.log(np.maximum(n, 1) / np.maximum(total, 1)[owner])) - np.bincount(row_owner, pairs.priors[order])
    kept = (total >= LEAST_SEEN) & (gain >= LEAST_GAIN)
    weight = np.where(kept, np.bincount(owner, n > 0), 0)
    counts, weights = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint64)
    counts[order], weights[order] = n[pair], weight[owner][pair]

    apart = pairs.apart[order]
    contexts, name = np.unique(pairs.contexts[order][apart], return_inverse=True)
    of_pair = name[new_pair[apart]]
    m = n[pair][apart & new_pair]
    add = lambda at, values: np.bincount(at, values, len(contexts))
    gains = add(of_pair, m * np.log(np.maximum(m, 1))) - add(name, pairs.priors[order][apart])
    return counts, weights, Sums(contexts, add(of_pair, m > 0), add(of_pair, m), gains)
