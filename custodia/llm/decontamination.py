"""Find benchmark items inside documents, however long the documents are.

Items and documents are sets of five-word shingles. A document contains an item
if it holds at least the share `threshold` of the item's shingles. Items are
partitioned by size, and each partition has its own MinHash sketch length: the
shingles with the smallest hashes, one more than an item of that size can lack.
A document that contains the item therefore holds a shingle of its sketch, so
the search misses nothing. Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.frames import packed, unpacked
from custodia.operators.facilities import broadcast_if_small
from custodia.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Words are runs of letters, marks and digits; case and punctuation don't count.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"
#: Sketches are broadcast up to this many entries of some 50 bytes; beyond it they are joined by a shuffle.
BROADCAST_ENTRIES = 500_000


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")


def _starts(items: Column, length: int) -> Column:
    """Shingle starts: one at least if there is any word."""
    last = F.greatest(F.size(items) - length, F.lit(0))
    return F.when(F.size(items) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def shingle_hashes(hashed: Column, length: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of `length` word hashes; a shorter text is one shingle."""
    return F.transform(_starts(hashed, length), lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(length)]))


def shingle_texts(items: Column, length: int = SHINGLE_WORDS) -> Column:
    """The distinct shingles as text, words joined by a blank."""
    return F.array_distinct(F.transform(_starts(items, length), lambda i: F.array_join(F.slice(items, i + 1, length), " ")))


def item_sketches(benchmark: DataFrame, threshold: float, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row (shingle, item) for each sketch entry.

    An item with n shingles is in the partition of sizes up to the next power of
    two, u. Its sketch holds floor((1 - threshold) * u) + 1 shingles, or all.
    """
    hashed = benchmark.select(F.col(item_col).alias("item"), F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("hashed"))
    sets = hashed.select("item", F.array_sort(F.array_distinct(shingle_hashes(F.col("hashed")))).alias("shingles"))
    bound = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles").cast("double"))))
    length = (F.floor(bound * F.lit(round(1 - threshold, 9))) + 1).cast("int")
    return sets.select("item", F.explode_outer(F.slice("shingles", F.lit(1), length)).alias("shingle")).distinct()


def find_contained(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs (document id, item id, containment) with a containment of `threshold` or more.

    Empty and null texts contain nothing and are contained nowhere. A text of
    fewer than five words is a single shingle, so such an item is found only in
    a document of the same words. If an id repeats, the pair has the highest
    containment of its rows. Repeated rows add nothing, and rows without an id
    can't be reported. Without documents or items the result is empty.
    """
    doc_id, item_id = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    sketches = broadcast_if_small(item_sketches(benchmark, threshold, item_col, item_text_col), BROADCAST_ENTRIES)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
    hashed = texts.select("doc", F.transform(words(F.col("doc_text")), lambda w: F.xxhash64(w)).alias("hashed"))
    # explode_outer: for explode, Spark would add a filter that hashes the words again for every shingle.
    shingles = hashed.select("doc", F.explode_outer(shingle_hashes(F.col("hashed"))).alias("shingle"))
    candidates = shingles.join(sketches, "shingle").select("doc", "item").distinct()
    item_words = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words"))
    item_sets = item_words.select("item", shingle_texts(F.col("item_words")).alias("item_shingles")).distinct()
    per_doc = candidates.join(broadcast_if_small(item_sets, BROADCAST_ENTRIES // 50), "item")
    doc_words = texts.join(per_doc, "doc").withColumn("doc_words", words(F.col("doc_text"))).drop("doc_text")
    doc_sets = doc_words.withColumn("doc_shingles", shingle_texts(F.col("doc_words")))
    common = F.size(F.array_intersect("item_shingles", "doc_shingles"))
    found = doc_sets.select("doc", "item", (common / F.size("item_shingles")).alias("containment"))
    # Filter after the aggregate: Spark would push an earlier filter down and build the shingles again in it.
    return (
        found.groupBy("doc", "item")
        .agg(F.max("containment").alias("containment"))
        .filter(F.col("containment") >= threshold)
        .select(F.col("doc").cast(doc_id).alias(id_col), F.col("item").cast(item_id).alias(item_col), "containment")
    )


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that contain no benchmark item.

    Each row is judged by its own text: one without an id goes if it leaks, and
    rows that share an id stay or go one by one.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    rows = packed(docs, key=key, text=F.col(text_col))
    found = find_contained(rows.select("key", "text"), benchmark, threshold, id_col="key").select("key").distinct()
    return unpacked(rows.join(found, "key", "left_anti"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that contains a benchmark item, with the item."""
    return find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
