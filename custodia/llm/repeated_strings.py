"""Remove every byte that lies in a long string which the corpus holds elsewhere too.

Strings of LENGTH bytes are compared exactly, wherever they start. Suffix arrays
find them, but one for the whole corpus would not fit a machine. The text is
therefore dealt into shards in which equal strings meet:

1. Every string has an anchor, its first stretch of GRAM bytes with the smallest
   hash. Equal strings have equal anchors at equal places. Neighbouring strings
   with one anchor form blocks, cut at fixed distances from the anchor.
2. The bytes that all strings of a block share are its core. If the core occurs
   nowhere else, none of its strings does. If the whole block occurs elsewhere,
   all of them do.
3. What remains are the edges of repeated passages. These blocks are dealt out by
   core. Each shard gets a suffix array by induced sorting, and its common
   prefixes show the repeated strings.
"""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.frames import stored
from custodia.llm.suffix_array import long_common_prefixes, suffix_array
from custodia.llm.word_table import stored_in_buckets
from custodia.operators.facilities import broadcast_if_small
from custodia.sources.tables import read_table

#: Bytes of a string that must not occur twice.
LENGTH = 400
GRAM = 64
#: Grams in a string, less one.
REACH = LENGTH - GRAM
#: Most strings in a block.
BLOCK = 85
#: Bytes that one suffix array covers, unless a single anchor has more.
SHARD = 1 << 20
#: A core with more different blocks is not given to one task; their strings are counted by hash instead.
SHARED_WIDELY = 4096
#: Bytes of neighbouring texts that are stored as one row, more or less.
PACK = 1 << 20
#: Repeated cores are broadcast up to this many, 8 bytes each.
BROADCAST_CORES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


class RollingHash:
    """64-bit hashes of any stretches of a text, each from two running sums."""

    powers = inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, text: np.ndarray):
        if len(self.powers) <= len(text):
            size = 2 * len(text) + 1
            for name, base in (("powers", _ODD), ("inverses", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[text] * self.powers[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.inverses[start] + (stop - start).astype(np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(32)) * _ODD
        return mixed ^ mixed >> np.uint64(29)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours, by running minima from both ends of blocks."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, values[-1])
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:count], up[width - 1 : width - 1 + count])


def find_blocks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last string of every block, by start, and hashes of its core and of all its bytes."""
    hashes = RollingHash(text)
    starts = np.arange(len(text) - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    smallest = _smallest(grams, REACH + 1)
    changes = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    runs = []  # first string, string after the last, anchor
    for start, stop in zip([0, *changes.tolist()], [*changes.tolist(), len(smallest)]):
        while start < stop:
            anchor = start + int(np.argmax(grams[start : start + REACH + 1] == smallest[start]))
            runs.append((start, min(stop, anchor + 1), anchor))
            start = anchor + 1
    start, stop, anchor = np.array(runs).T
    nearest, furthest = (anchor - stop + 1) // BLOCK, (anchor - start) // BLOCK
    counts = furthest - nearest + 1
    run = np.repeat(np.arange(len(runs)), counts)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + nearest[run]
    anchor = anchor[run]
    first = np.maximum(start[run], anchor - (nth + 1) * BLOCK + 1)
    last = np.minimum(stop[run] - 1, anchor - nth * BLOCK)
    earliest = anchor - np.minimum((nth + 1) * BLOCK - 1, REACH)  # where the block could begin
    core = hashes.of(anchor - nth * BLOCK, earliest + LENGTH) ^ nth.astype(np.uint64) * _ODD
    whole = hashes.of(first, last + LENGTH) ^ (anchor - first).astype(np.uint64) * _ODD
    return first, last, core, whole


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put neighbouring documents into packs, each named by the key of its first."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        cuts = np.flatnonzero(np.diff(ends // PACK)) + 1
        offsets = pa.array([0, *cuts.tolist(), batch.num_rows] if batch.num_rows else [0], pa.int32())
        columns = [pa.ListArray.from_arrays(offsets, batch[c]) for c in ("id", "digest", "text")]
        yield pa.RecordBatch.from_arrays([batch["key"].take(offsets[:-1]), *columns], names=["pack", "ids", "digests", "texts"])


def _packs(batches: Iterator[pa.RecordBatch], found: str) -> Iterator[tuple[int, pa.Array, pa.Array, pa.StructArray]]:
    """Each pack with its ids, its texts and what was found about them."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, texts, about = (batch[c][row].values for c in ("ids", "texts", found))
            yield batch["pack"][row].as_py(), ids, texts, batch[found].values[:0] if about is None else about


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of all long texts; copies of a whole text are one text here."""
    for pack, _, texts, copies in _packs(batches, "copies"):
        again = set(pc.filter(copies.field("doc"), copies.field("again")).to_pylist())
        data = {i: np.frombuffer(text.as_buffer(), dtype=np.uint8) for i, text in enumerate(texts) if i not in again}
        found = {i: find_blocks(text) for i, text in data.items() if len(text) >= LENGTH}
        if found:
            docs = np.repeat(np.array([*found], dtype=np.int32), [len(f[0]) for f in found.values()])
            first, last, core, whole = (np.concatenate(c).view(np.int64) for c in zip(*found.values()))
            columns = [np.full(len(docs), pack), docs, first, last + LENGTH, core, whole]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["pack", "doc", "from", "to", "core", "whole"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the blocks that are listed as edges."""
    for pack, _, texts, edges in _packs(batches, "edges"):
        views = [memoryview(text.as_buffer()) for text in texts]
        doc, start, stop = (edges.field(c).to_pylist() for c in ("doc", "from", "to"))
        cut = pa.array([bytes(views[d][a:b]) for d, a, b in zip(doc, start, stop)], pa.binary())
        columns = [pa.array([pack] * len(edges), pa.int64()), *[edges.field(c) for c in ("doc", "core", "wide", "from")], cut]
        yield pa.RecordBatch.from_arrays(columns, names=["pack", "doc", "core", "wide", "from", "bytes"])


def repeated_starts(places: list[tuple[Hashable, int]], slices: list[bytes]) -> list[np.ndarray]:
    """For each slice, the offsets of strings that also start at another place.

    A place is the text and position that a slice was cut from; slices may
    overlap, and a string is not repeated by its own copy in another slice.
    """
    lengths = np.array([len(s) for s in slices])
    data = np.frombuffer(b"\0".join(slices) + b"\0", dtype=np.uint8).astype(np.int64) + 2
    first = np.cumsum(lengths + 1) - lengths - 1
    data[first + lengths] = 1  # between slices
    data[-1] = 0
    number: dict[Hashable, int] = {}
    base = np.array([(number.setdefault(text, len(number)) << 40) + start for text, start in places])
    place = np.repeat(base - first, lengths + 1) + np.arange(len(data))
    order = suffix_array(data)
    # Later offsets have fewer than LENGTH bytes left in their slice.
    left = np.repeat(first + lengths, lengths + 1) - np.arange(len(data))
    heads = np.flatnonzero(~long_common_prefixes(data, order, LENGTH, left >= LENGTH)[order])
    low, high = (best.reduceat(place[order], heads) for best in (np.minimum, np.maximum))
    repeated = np.empty(len(data), dtype=bool)
    repeated[order] = np.repeat(low < high, np.diff(np.append(heads, len(order))))
    return [np.flatnonzero(repeated[f : f + n - LENGTH + 1]) for f, n in zip(first, lengths)]


_RANGE = pa.schema({"pack": pa.int64(), "doc": pa.int32(), "from": pa.int64(), "to": pa.int64()})


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered ranges from suffix arrays; the rows of a core follow one another."""
    places, slices, size, last = [], [], 0, None

    def covered() -> pa.RecordBatch:
        rows = []
        for (text, start), found in zip(places, repeated_starts(places, slices)):
            for run in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1) if len(found) else ():
                rows.append((*text, start + int(run[0]), start + int(run[-1]) + LENGTH))
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RANGE)], schema=_RANGE)

    for batch in batches:
        for pack, doc, core, start, data in zip(*(batch[c].to_pylist() for c in ("pack", "doc", "core", "from", "bytes"))):
            if size >= SHARD and core != last:
                yield covered()
                places, slices, size = [], [], 0
            places.append(((pack, doc), start))
            slices.append(data)
            size, last = size + len(data), core
    if slices:
        yield covered()


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string of the slices."""
    for batch in batches:
        for pack, doc, core, start, data in zip(*(batch[c].to_pylist() for c in ("pack", "doc", "core", "from", "bytes"))):
            offsets = np.arange(len(data) - LENGTH + 1)
            hashes = RollingHash(np.frombuffer(data, dtype=np.uint8)).of(offsets, offsets + LENGTH).view(np.int64)
            same = [np.full(len(offsets), value) for value in (pack, np.int32(doc), core)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*same, hashes, offsets + start))], names=["pack", "doc", "core", "hash", "from"])


def _by_pack(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    return rows.groupBy("pack").agg(F.collect_list(F.struct(*columns)).alias(name))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges (pack, doc, from, to) that cover all repeated strings of packed texts. A range may reach beyond its text."""
    long_ = texts.select("pack", F.posexplode("digests").alias("doc", "digest")).filter("digest IS NOT NULL")
    twice = long_.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("pack", "doc")).alias("first")).filter("n > 1")
    again = (F.struct("pack", "doc") != F.col("first")).alias("again")
    copies = stored(long_.join(twice, "digest").select("pack", "doc", again), "copies")
    copied = copies.select("pack", "doc", F.lit(0).cast("long").alias("from"), F.lit(sys.maxsize).alias("to"))

    marked = texts.drop("digests").join(_by_pack(copies, "copies", "doc", "again"), "pack", "left")
    blocks = stored(marked.mapInArrow(_blocks, "pack long, doc int, from long, to long, core long, whole long"), "blocks")
    place = F.xxhash64("pack", "doc", "from")
    cores = blocks.groupBy("core").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b").select("core")
    shared = stored(blocks.join(broadcast_if_small(stored(cores, "cores"), BROADCAST_CORES), "core"), "shared-blocks")

    kinds = shared.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("pack", "doc", "from", "to")).alias("place"))
    # Stored, so that a block with very many places is joined as a skewed key and split.
    kinds = stored(kinds, "kinds")
    whole = shared.join(kinds.filter("places > 1").select("core", "whole"), ["core", "whole"]).select("pack", "doc", "from", "to")
    several = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    edges = kinds.join(several, "core").select("core", (F.col("kinds") > SHARED_WIDELY).alias("wide"), "place.*")
    cut = texts.drop("digests").join(_by_pack(edges, "edges", "doc", "from", "to", "core", "wide"), "pack")
    slices = stored(cut.mapInArrow(_slices, "pack long, doc int, core long, wide boolean, from long, bytes binary"), "slices")
    # A fixed number of partitions: sorting takes long for its few bytes, so they must not be merged.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = slices.filter("not wide").repartition(parts, "core").sortWithinPartitions("core")
    edge = sorted_.mapInArrow(_covered, "pack long, doc int, from long, to long")

    strings = slices.filter("wide").mapInArrow(_string_hashes, "pack long, doc int, core long, hash long, from long")
    start = F.struct("pack", "doc", "from")
    twice = strings.groupBy("core", "hash").agg(F.min(start).alias("a"), F.max(start).alias("b")).filter("a <> b")
    widely = strings.join(twice.select("core", "hash"), ["core", "hash"]).select("pack", "doc", "from", (F.col("from") + LENGTH).alias("to"))
    return whole.unionByName(copied).unionByName(edge).unionByName(widely)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's bytes, those removed, the runs of them, and what is left."""
    for _, ids, texts, ranges in _packs(batches, "ranges"):
        data = np.frombuffer(b"\0".join([*texts.to_pylist(), b""]), dtype=np.uint8)  # a byte after each text is never removed
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        first = np.cumsum(sizes + 1) - sizes - 1
        doc, start, stop = (ranges.field(c).to_numpy() for c in ("doc", "from", "to"))
        opened = np.bincount(first[doc] + start, minlength=len(data))
        gone = np.cumsum(opened - np.bincount(first[doc] + np.minimum(stop, sizes[doc]), minlength=len(data))) > 0
        begins = gone & ~np.append(False, gone[:-1])
        removed, spans = (np.add.reduceat(marks, first, dtype=np.int64) for marks in (gone, begins))
        kept = [data[a : a + n][~gone[a : a + n]].tobytes() for a, n in zip(first.tolist(), sizes.tolist())]
        columns = [ids, *map(pa.array, (sizes, removed, spans)), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, n_bytes, n_removed, n_spans and `kept` bytes of every document.

    Every byte goes that lies in a string of LENGTH bytes which also starts
    elsewhere, in the same document or another; all occurrences go alike. Null
    texts count as empty. Copies of a long text, repeated rows included, are
    removed whole. Strings never reach from one document into another.

    Texts are written once, in packs that lie in buckets. What is found about
    them is brought to the packs, so texts are never shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    digest = F.when(F.octet_length(text) >= LENGTH, F.unhex(F.md5(text)))
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), digest.alias("digest"), text.alias("text"))
    packs = rows.mapInArrow(_packed, f"pack long, ids array<{kind}>, digests array<binary>, texts array<binary>")
    texts = stored_in_buckets(packs, "pack")
    ranges = _by_pack(repeated_ranges(texts), "ranges", "doc", "from", "to")
    out = texts.drop("digests").join(ranges, "pack", "left").mapInArrow(_without, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)


def deduplicate_document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings from all stored documents and digest what is left."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
