"""Drawing documents that look like a target text collection.

Every document is weighted by how much likelier its word runs are in the target
than in the corpus, and a Gumbel draw turns weights into a random sample. Word
runs are counted by hashed buckets.

Most of a corpus's lines are copies of other lines. So a text is cut at its line
feeds, the runs inside each distinct line are hashed and weighed once, and the
line's figures count for every place where it stands. Runs that cross a line end
are added from the edges of the lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.frames import stored
from custodia.llm.ranks import with_rank
from custodia.sources.tables import read_table

#: ASCII characters other than letters and digits separate words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
#: A line is common if it makes up more than one of so many lines, so there are fewer common lines than this.
COMMON = 10_000


def words_of(line: str) -> list[bytes]:
    """The words of a line, with A-Z in lower case."""
    return line.encode().lower().translate(_TO_WORDS).split()


def run_buckets(words: list[bytes], longest: int, buckets: int) -> list[int]:
    """The bucket of every run of 1 to `longest` words, repeats included."""
    found = [crc32(w) % buckets for w in words]
    for n in range(2, longest + 1):
        found += [crc32(b" ".join(words[i : i + n])) % buckets for i in range(len(words) - n + 1)]
    return found


def line_edges(words: list[bytes], longest: int) -> list[str | None]:
    """The words that runs across a line end can reach; a null stands for the words between."""
    reach = longest - 1
    if len(words) > 2 * reach:
        return [w.decode() for w in words[:reach]] + [None] + [w.decode() for w in words[-reach:]]
    return [w.decode() for w in words]


def crossing_buckets(edges: Iterable[Iterable[str | None]], longest: int, buckets: int) -> list[int]:
    """The bucket of every run of up to `longest` words that crosses a line end."""
    placed = [(i, w) for i, edge in enumerate(edges) for w in edge]
    found = []
    for n in range(2, longest + 1):
        for k in range(len(placed) - n + 1):
            run = placed[k : k + n]
            if run[0][0] != run[-1][0] and all(w is not None for _, w in run):
                found.append(crc32(" ".join(w for _, w in run).encode()) % buckets)
    return found


class LineCounts:
    """The lines of a text table and the buckets of their word runs.

    `places` has a row for each line with its document; `lines` one for each
    distinct line: its digest, the number n of its places, buckets, n_words and
    edges. `crossings` has the runs across line ends of every document, and is
    None if runs have one word. A document is known by its id and a hash of its
    text, so rows that share an id stay apart unless they are equal.
    """

    def __init__(self, texts: DataFrame, id_col: str, text_col: str, longest: int, buckets: int):
        text = F.coalesce(F.col(text_col), F.lit(""))
        self.documents = texts.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))

        @F.pandas_udf("buckets array<int>, n_words long, edges array<string>")
        def measured(lines: pd.Series) -> pd.DataFrame:
            split = [words_of(line) for line in lines]
            edges = [line_edges(w, longest) if longest > 1 else None for w in split]
            rows = [(run_buckets(w, longest, buckets), len(w), e) for w, e in zip(split, edges)]
            return pd.DataFrame(rows, columns=["buckets", "n_words", "edges"])

        every = self.documents.select("id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        digest = F.unhex(F.md5("line")).alias("digest")
        self.places = stored(every.select("id", "version", "place", digest), "line-places")
        distinct = every.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        lines = distinct.select(digest, "n", measured("line").alias("found")).select("digest", "n", "found.*")
        self.lines = stored(lines, "lines")
        self.crossings = self._crossings(longest, buckets) if longest > 1 else None

    def at_places(self, values: DataFrame) -> DataFrame:
        """Join values of distinct lines, with their digest and n, to all places.

        Common lines are joined by broadcast, so none of them gathers its places in one task.
        """
        common = F.col("n") * COMMON > F.coalesce(self.lines.agg(F.sum("n")).scalar(), F.lit(0))
        hot, rest = F.broadcast(values.filter(common)), values.filter(~common)
        return self.places.join(hot, "digest").unionByName(
            self.places.join(hot.select("digest"), "digest", "left_anti").join(rest, "digest")
        )

    def _crossings(self, longest: int, buckets: int) -> DataFrame:
        @F.pandas_udf("array<int>")
        def crossing(documents: pd.Series) -> pd.Series:
            return pd.Series([crossing_buckets(edges, longest, buckets) for edges in documents])

        with_words = self.at_places(self.lines.filter("n_words > 0").select("digest", "n", "edges"))
        # Equal rows give equal pairs, which the set holds once; the copies are counted apart.
        edges = F.sort_array(F.collect_set(F.struct("place", "edges")))["edges"]
        whole = with_words.groupBy("id", "version").agg(edges.alias("edges"), F.count(F.lit(1)).alias("n_lines"), F.count_distinct("place").alias("n_places"))
        copies = (F.col("n_lines") / F.col("n_places")).cast("long")
        return stored(whole.select("id", "version", copies.alias("n"), crossing("edges").alias("buckets")), "line-crossings")

    def totals(self, buckets: int) -> np.ndarray:
        """How many word runs the table has in each bucket."""
        runs = self.lines.select("n", "buckets")
        if self.crossings is not None:
            runs = runs.unionByName(self.crossings.select("n", "buckets"))
        counted = runs.select("n", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.sum("n").alias("n"))
        total = np.zeros(buckets, dtype=np.int64)
        for row in counted.toLocalIterator():  # a row for each bucket at most
            total[row["bucket"]] = row["n"]
        return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    s_all, t_all, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = (((t + 1) * (s_all + size)) / ((s + 1) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def gumbel_noise(id_: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel number that the seed and id fix, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id, n_features, weight, score and rank of every document.

    Features are the runs of 1 to `longest` consecutive words. A document's
    weight is the mean gain of its features. `percent` of the documents with
    `least_words` words or more are drawn by the highest scores, ties to smaller
    ids, and ranked from 1; others have a null rank. Null texts are empty and
    have weight 0. Repeated rows are kept and ranked one after another. `target`
    needs only the text column.
    """
    corpus = LineCounts(docs, id_col, text_col, longest, buckets)
    wanted = LineCounts(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id", "text", longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(corpus.totals(buckets), wanted.totals(buckets)))

    @F.pandas_udf("long")
    def gained(found: pd.Series) -> pd.Series:
        return pd.Series([int(gains.value[b].sum()) if len(b) else 0 for b in found], dtype="int64")

    none = F.lit(0).cast("long")
    weighed = corpus.lines.select("digest", "n", "n_words", F.size("buckets").cast("long").alias("n_features"), gained("buckets").alias("gain"))
    parts = corpus.at_places(weighed).select("id", "version", "n_words", "n_features", "gain", none.alias("copies"))
    parts = parts.unionByName(corpus.documents.select("id", "version", none.alias("n_words"), none.alias("n_features"), none.alias("gain"), F.lit(1).cast("long").alias("copies")))
    if corpus.crossings is not None:
        size, gain = F.size("buckets").cast("long"), gained("buckets")
        parts = parts.unionByName(corpus.crossings.select("id", "version", none.alias("n_words"), (F.col("n") * size).alias("n_features"), (F.col("n") * gain).alias("gain"), none.alias("copies")))
    sums = parts.groupBy("id", "version").agg(*[F.sum(c).alias(c) for c in ("n_words", "n_features", "gain", "copies")])
    mean = F.coalesce(F.floor(F.try_divide("gain", "n_features")), none)
    # Equal rows were added up: split them again.
    rows = sums.select(
        "id",
        F.expr("n_words div copies >= {}".format(int(least_words))).alias("eligible"),
        F.expr("n_features div copies").alias("n_features"),
        mean.alias("weight"),
        (mean + gumbel_noise(F.col("id"), seed)).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"),
    )
    ranked = with_rank(stored(rows.withColumn("slice", -F.col("score")), "resampling-scores"), ["eligible"], "slice", ["id", "copy"], "place", "size")
    drawn = F.col("eligible") & (F.col("place") < F.floor(F.col("size") * percent / 100))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the stored documents by their likeness to the benchmark texts, word by word."""
    return resample_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), longest=1)
