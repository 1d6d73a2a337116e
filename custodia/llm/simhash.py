"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two documents are linked if their 64-bit fingerprints differ in a few bits at
most. Only distinct fingerprints are compared, so copies cost nothing. The
search first deals fingerprints into groups that agree in some bits, such that
every linked pair meets in a group. Within a group each fingerprint has a table
row: its Hamming distances to fixed reference fingerprints, the pivots. By the
triangle inequality, two fingerprints differ in at least as many bits as any
coordinate of their rows does. Pairs are discarded by the largest coordinate
difference, and the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.components import component_roots
from custodia.llm.frames import packed, stored, unpacked
from custodia.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Reference fingerprints: hashes of 0, 1, 2, ...
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(24)], dtype=np.uint64)
#: A group with more fingerprints is split into tiles of about this many, and pairs of tiles are compared.
TILE = 2048


def simhash(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned 64-bit number; 0 without words.

    A bit is set if more than half of the shingles, repeats included, have it
    set in their hash. ASCII letters are lower-cased. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - length, 0) + 1
    spans = zip(starts[:last].tolist(), ends[min(length, len(words)) - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype=np.uint64, count=last)
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, last, 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text_col: str, length: int):
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, length) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(F.col(text_col))


def agreeing_bits(max_bits: int) -> list[int]:
    """Masks of three blocks each, out of max_bits + 3 blocks of the 64 bits.

    `max_bits` differences touch at most as many blocks, so two linked
    fingerprints agree under one mask at least.
    """
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(np.arange(64), max_bits + 3)]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every link (a, b) one label, the smallest position reached."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, shorter := label[label]):
            label = shorter


def linked_in_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked within each group: a tree for each set, not all its pairs.

    Members are ordered by their distance to the first pivot. Each is compared
    with the members after it, one place further at a time, until that
    coordinate alone is too far off.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    label = np.arange(len(prints))
    left, step = np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        left = left[(group[left] == group[right]) & (table[right, 0] - table[left, 0] <= max_bits)]
        right = left + step
        close = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= max_bits
        a, b = left[close], right[close]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        label = _merge(label, a[close], b[close])
    child = np.flatnonzero(label != np.arange(len(label)))
    return prints[child], prints[label[child]]


def _links(max_bits: int):
    """Searches a partition that is sorted by group; groups may span batches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_group, kept_prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(group, prints):
            a, b = linked_in_groups(group, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.concatenate((kept_group, batch["group"].to_numpy()))
            prints = np.concatenate((kept_prints, batch["print"].to_numpy().view(np.uint64)))
            whole = np.flatnonzero(group != group[-1])
            cut = whole[-1] + 1 if len(whole) else 0
            kept_group, kept_prints = group[cut:], prints[cut:]
            if cut:
                yield found(group[:cut], prints[:cut])
        if len(kept_group):
            yield found(kept_group, kept_prints)

    return search


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_bits` bits of each other.

    `prints` has one column `print` of distinct longs. Groups that exceed TILE
    fingerprints are cut into tiles, and every pair of tiles becomes a group of
    its own, so no task holds a whole large group.
    """
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(agreeing_bits(max_bits))]
    dealt = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    met = dealt.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), tiles).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    paired = met.select("print", "key", tiles.alias("tiles"), own.alias("own")).select("print", "key", "own", other)
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    groups = paired.select(group.alias("group"), "print").repartition("group").sortWithinPartitions("group")
    return groups.mapInArrow(_links(max_bits), "a long, b long").distinct()


def _components(rows: DataFrame, first, max_bits: int) -> DataFrame:
    """Each distinct `print` of the rows, and the `lowest` value of `first` in its near-duplicate group."""
    firsts = stored(rows.groupBy("print").agg(F.min(first).alias("first")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(firsts.select("print"), max_bits))
    members = roots.select(F.col("node").alias("print"), "root").join(firsts, "print")
    lowest = members.groupBy("root").agg(F.min("first").alias("lowest"))
    moved = members.join(lowest, "root").select("print", "lowest")
    return firsts.join(moved, "print", "left").select("print", F.coalesce("lowest", "first").alias("lowest"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The id, `fingerprint` (16 hex digits) and `component_id` of every document.

    Documents are linked if their fingerprints differ in `max_bits` bits or
    fewer; component_id is the smallest id that links reach, and null only if
    all these ids are null. Null, empty and
    blank texts have fingerprint zero and are linked like any others. Repeated
    rows are returned as often as they occur. An empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("print")), "fingerprints")
    components = _components(rows, F.col("id"), max_bits).withColumnRenamed("lowest", "component_id")
    return rows.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Every group keeps exactly one row, also if ids are null or repeated. A null
    id comes after all others; equal ids are ordered by a hash of the whole row.
    """
    keyed = packed(docs, _id=F.col(id_col), _text=F.col(text_col)).withColumn("_key", F.xxhash64("row"))
    rows = stored(keyed.select("_id", "_key", fingerprint_column("_text", shingle_words).alias("print")), "fingerprints")
    first = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_key")
    kept = _components(rows, first, max_bits).select(F.col("lowest._id").alias("_kept"), F.col("lowest._key").alias("_row")).distinct()
    found = keyed.join(kept, F.col("_id").eqNullSafe(F.col("_kept")) & (F.col("_key") == F.col("_row")))
    # Only rows that are alike in every column are left to choose from.
    nth = F.row_number().over(Window.partitionBy("_key", "_id").orderBy("_key"))
    return unpacked(found.withColumn("_nth", nth).filter("_nth = 1"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
