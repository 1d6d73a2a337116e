"""Spelling variants: words that one letter separates, and the form that each stands for.

Two words that differ by one letter agree in one half entirely. So every word is
looked up twice: from its start, with the first half exact, and from its end,
with the second half exact; the other half may hold the one difference. Lookups
extend a range of sorted suffixes of the delimited vocabulary letter by letter.
An index reads words from their ends, and a second one over the reversed words
reads them from their starts.

The vocabulary is dealt by halves, so each index holds only words that can meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.frames import checkpointed, stored
from custodia.llm.suffix_array import suffix_array

#: Latin letters; a word is a whole run of them.
LETTERS = "A-Za-zÀ-ÿ"
#: Words that one index holds, and distinct words counted together.
INDEX_WORDS, COUNTED_TOGETHER = 8192, 500_000


class WordIndex:
    """Finds the words that differ by one letter from a given one and share its end."""

    def __init__(self, words: list[str]):
        """`words` are distinct and sorted."""
        text = np.frombuffer(("\n" + "".join(w + "\n" for w in words)).encode("utf-32-le"), np.uint32)
        self.alphabet, symbols = np.unique(text, return_inverse=True)
        symbols = np.append(symbols + 1, 0)  # 0 ends the text, 1 separates words
        before = symbols[suffix_array(symbols) - 1]
        seen = np.zeros((len(symbols) + 1, len(self.alphabet) + 1), np.int32)
        seen[np.arange(1, len(seen)), before] = 1
        # Row r, symbol s: the first suffix that starts with s, and how many of the first r suffixes follow an s.
        self.ranks = np.cumsum(seen, axis=0, dtype=np.int32)
        self.ranks += (np.cumsum(self.ranks[-1]) - self.ranks[-1]).astype(np.int32)

    def _symbols(self, words: list[str]) -> np.ndarray:
        """The words' letters from last to first, then a separator; 0 for letters that the index lacks."""
        width = max(map(len, words)) + 1
        letters = np.frombuffer("".join(w[::-1].ljust(width, "\n") for w in words).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[place] == letters, place + 1, 0).reshape(len(words), width)

    def near(self, asked: list[str], free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in `asked`, place in the index's words) of words one letter apart.

        The difference lies within the first `free` letters of the asked word, or right behind them.
        """
        symbols, sizes = self._symbols(asked), np.array([len(w) for w in asked])
        word = np.arange(len(asked))
        low, high = np.full(len(word), self.ranks[0, 1]), np.full(len(word), self.ranks[-1, 1])
        pairs = []
        for read in range(symbols.shape[1]):
            mended = []
            tried = sizes[word] - read <= free[word]
            w, a, b = word[tried], low[tried], high[tried]
            if len(w):
                more = read < sizes[w]
                mended.append((w[more], np.full(more.sum(), read + 1), a[more], b[more]))  # the word lacks this letter
                starts, ends = self.ranks[a], self.ranks[b]
                at, letter = np.nonzero(starts < ends)
                at, letter = at[letter > 1], letter[letter > 1]
                a, b = starts[at, letter], ends[at, letter]
                mended.append((w[at], np.full(len(at), read), a, b))  # the word has one more here
                other = (read < sizes[w[at]]) & (symbols[w[at], read] != letter)
                mended.append((w[at][other], np.full(other.sum(), read + 1), a[other], b[other]))  # or another one
                pairs.append(self._exact(symbols, sizes, *(np.concatenate(c) for c in zip(*mended))))
            going = read < sizes[word]
            word, low, high = word[going], low[going], high[going]
            letter = symbols[word, read]
            low, high = self.ranks[low, letter], self.ranks[high, letter]
            found = (low < high) & (letter > 0)
            word, low, high = word[found], low[found], high[found]
            if not len(word):
                break
        found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        return found[0], found[1]

    def _exact(self, symbols, sizes, word, read, low, high) -> np.ndarray:
        """Read the rest of each word without a further difference."""
        done = []
        while len(word):
            letter = symbols[word, read]
            low, high = self.ranks[low, letter], self.ranks[high, letter]
            whole, found = read == sizes[word], (low < high) & (letter > 0)
            # The ranges of whole words follow the end of the text, in the order of the words.
            done.append(np.stack([word[whole & found], low[whole & found] - 2]).astype(np.int64))
            on = found & ~whole
            word, read, low, high = word[on], read[on] + 1, low[on], high[on]
        return np.concatenate(done, axis=1) if done else np.zeros((2, 0), np.int64)


def count_words(docs: DataFrame, least_chars: int = 6, text_col: str = "text") -> DataFrame:
    """How often each word of `least_chars` letters or more occurs; A-Z are lower-cased, null texts have none."""
    pattern = re.compile(f"[{LETTERS}]{{{least_chars},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_TOGETHER:
                    yield table()
                    found.clear()
        yield table()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs_in_index(table: pa.Table) -> pa.Table:
    """All pairs of one group: its rows are the index's words, and the words to look up."""
    from_start = table["from_start"][0].as_py()
    rows = sorted((w[::-1] if from_start else w, n, asks) for w, n, asks in zip(*(table[c].to_pylist() for c in ("word", "n", "asks"))))
    held, asked = [r for r in rows if not r[2]], [r[0] for r in rows if r[2]]
    a = b = np.zeros(0, np.int64)
    if held and asked:
        size = np.array([len(w) for w in asked])
        a, b = WordIndex([r[0] for r in held]).near(asked, size - size // 2 if from_start else size // 2)
    turn = -1 if from_start else 1
    found = [asked[i][::turn] for i in a], [held[i][0][::turn] for i in b], [held[i][1] for i in b]
    return pa.table([pa.array(c, k) for c, k in zip(found, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words that one inserted, deleted or replaced letter separates, both ways.

    `words` holds distinct words of two letters or more and their counts n. A
    pair can appear twice. A half shared by more words than an index holds is
    split over several indexes, and its words are looked up in each.
    """
    size = F.char_length("word")
    # Words that can meet differ in length by one at most, so their halves do too.
    firsts = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.floor((size + d) / 2).cast("int")))
    lasts = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.ceil((size + d) / 2).cast("int")))
    first, last = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")

    def dealt(from_start: bool, lengths, asks: bool) -> DataFrame:
        each = words.select("word", "n", F.explode(lengths).alias("length"))
        half = F.expr("left(word, length)") if from_start else F.expr("right(word, length)")
        return each.select("word", "n", F.lit(from_start).alias("from_start"), half.alias("half"), F.lit(asks).alias("asks"))

    held = dealt(True, firsts, False).unionByName(dealt(False, lasts, False))
    asked = dealt(True, F.array(first), True).unionByName(dealt(False, F.array(last), True))
    groups = max(1, held.count() * 2 // INDEX_WORDS)
    common = held.groupBy("from_start", "half").count().filter(F.col("count") > INDEX_WORDS)
    parts = common.select("from_start", "half", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts"))
    keys = ["from_start", "half"]
    held = held.join(parts, keys, "left").withColumn("part", F.coalesce(1 + F.pmod(F.xxhash64("word"), "parts"), F.lit(0)).cast("int"))
    asked = asked.join(parts, keys, "left").withColumn("part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.col("parts")))))
    both = held.unionByName(asked).withColumn("group", F.pmod(F.xxhash64("half"), F.lit(groups)))
    return both.select("word", "n", "asks", "from_start", "group", "part").groupBy("from_start", "group", "part").applyInArrow(_pairs_in_index, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with its form and root: word, form, root, n, n_near, form_n.

    `words` has distinct words and their counts n. A word's form is its most
    frequent near word (ties: the smallest) if that is at least `ratio` times as
    frequent, else null. The root is where following the forms ends.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))
    near = near_pairs(words).groupBy("word").agg(F.count_distinct("near").alias("n_near"), F.min(best).alias("best"))
    joined = words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")))
    forms = stored(joined.select("word", "best.form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n")), "word-forms")
    links = checkpointed(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each round doubles the steps that a link spans
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = checkpointed(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            break
    rooted = forms.join(links.drop("moved"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame, least_chars: int = 6, least_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """The spelling variants among the frequent longer words of all texts."""
    return spelling_variants(count_words(docs, least_chars, text_col).filter(F.col("n") >= least_count), ratio)
