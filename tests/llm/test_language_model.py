import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from custodia.llm import language_model, suffix_tree
from custodia.llm.language_model import score_texts
from custodia.llm.suffix_tree import DEPTH, LEAST_GAIN, LEAST_SEEN
from tests.llm.corpus import documents, odd_texts, sentence

END = "\n"


def tokens_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w.decode() for w in lowered.encode().split()] + [END]


class PlainTree:
    """The same tree by plain loops over all contexts."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in t)
        self.n = sum(self.words.values())
        self.new = (sum(c == 1 for c in self.words.values()) + 1) / (self.n + 2)
        self.after = defaultdict(Counter)
        for text in texts:
            padded = [END, *text]
            for i in range(1, len(padded)):
                for k in range(1, min(DEPTH, i) + 1):
                    self.after[tuple(padded[i - k : i])][padded[i]] += 1
        self.tried, self.kept = {()}, {()}
        for context in sorted(self.after, key=len):
            n = self.after[context].total()
            if n >= LEAST_SEEN and context[1:] in self.kept and context[:-1] in self.tried:
                self.tried.add(context)
                gain = sum(x * math.log(x / n / self.chance(context[1:], w)) for w, x in self.after[context].items())
                if gain >= LEAST_GAIN:
                    self.kept.add(context)

    def chance(self, context, word):
        if not context:
            return (1 - self.new) * self.words[word] / self.n if word in self.words else self.new
        seen = self.after[context]
        return (seen[word] + len(seen) * self.chance(context[1:], word)) / (seen.total() + len(seen))

    def score(self, text):
        padded, total = [END, *text], 0.0
        for i in range(1, len(padded)):
            longest = next(c for k in range(min(DEPTH, i), -1, -1) if (c := tuple(padded[i - k : i])) in self.kept)
            total += math.log10(self.chance(longest, padded[i]))
        return total


def phrases(rng, n):
    """Texts in which some tokens depend on the one, two or three tokens before them."""
    parts = ["one two three four", "six two three five", "red tea", "red cup", "a b c d e", "x b c q e", "z c w"]
    return [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 700)
    rng = random.Random(30)
    texts = odd_texts(rng)[:-1] + phrases(rng, 40) + [sentence(rng, 120) for _ in range(100)]
    got = {r.doc_id: r for r in score_texts(documents(spark, texts, clash="score").repartition(3), F.col("doc_id") % 5 == 0).collect()}
    words = [tokens_of(t) for t in texts]
    tree = PlainTree([t for i, t in enumerate(words) if i % 5])
    assert {len(c) for c in tree.kept} == set(range(DEPTH + 1))
    assert len(got) == len(texts)
    for i, text in enumerate(words):
        r = got[i]
        known = sum(w in tree.words for w in text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(text), known, tree.n)
        assert r.base_score == pytest.approx(sum(math.log10((tree.words[w] + 1) / (tree.n + len(tree.words) + 1)) for w in text))
        assert r.score == pytest.approx(tree.score(text))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("frequent", [suffix_tree.FREQUENT, 5])
def test_chances_of_all_next_tokens_sum_to_one(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    texts = phrases(random.Random(31), 60)
    vocabulary = sorted({w for t in texts for w in t.split()}) + ["unseen"]
    for history in ("two three", "red", "b c", "unseen"):
        # The end as next token is the difference between a text and its beginning.
        asked = [history] + [f"{history} {w}" for w in vocabulary]
        asked = [tokens_of(t)[:-1] for t in asked]
        chances = next_chances(texts, asked[0], [a[-1] for a in asked[1:]] + [END])
        assert sum(chances) == pytest.approx(1)


def test_chances_do_not_depend_on_what_counts_as_frequent(monkeypatch):
    texts, found = phrases(random.Random(32), 60), []
    for frequent in (suffix_tree.FREQUENT, 40, 5):
        monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
        found.append([c for h in ("two three", "red", "b c") for c in next_chances(texts, tokens_of(h)[:-1], ["four", "tea", "d", "unseen", END])])
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def next_chances(texts, history, following):
    """The chances of tokens after a history, from the operator's own functions in one process."""
    import numpy as np

    trained = [tokens_of(t) for t in texts]
    asked = [[*history, w, END] if w != END else [*history, END] for w in following]
    numbers = {END: 0}
    tokens = [[numbers.setdefault(w, len(numbers)) for w in t] for t in trained + asked]
    sizes = np.array([len(t) for t in tokens])
    training = np.repeat(np.arange(len(tokens)) < len(trained), sizes)
    flat = np.concatenate([np.array(t) for t in tokens])
    totals = np.bincount(flat[training], minlength=len(numbers))
    codes = language_model._codes([w.encode() for w in numbers])
    new = ((totals == 1).sum() + 1) / (totals.sum() + 2)
    walk = suffix_tree.Texts(flat, sizes, codes, totals, training, int(totals.sum()), new)
    for _ in range(DEPTH):
        walk.learn(*suffix_tree.branches(walk.pairs()))
    starts = np.cumsum(sizes) - sizes
    return walk.chance[starts[len(trained) :] + len(history)]


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert [r.n_known for r in score_texts(docs, F.lit(True)).collect()] == [0, 0]
