"""Mix sources to target token counts by entropy balancing.

Every document gets a rate, the number of copies that the mix should hold. Among
all rates that meet the token targets and stay below a limit, entropy balancing
takes those closest to one copy each in relative entropy. They are exponentially
tilted: min(limit, exp(lambda * size)), with one multiplier per source. The
multipliers solve the convex dual problem by Newton steps. Each step is one
distributed aggregate over counts of equal document sizes. The rates are then
rounded to whole copies so that each source stays near its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.frames import WORD, checkpointed, group_key, packed, stored, unpacked
from custodia.llm.ranks import hash_slice, with_rank
from custodia.sources.tables import read_table

#: Most copies of one document, and most repetition of one source.
LIMIT = 3
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: Rates are rounded as whole multiples of 1 / UNIT, so that running sums are exact.
UNIT = 1 << 24
#: Starting points tried for the rounding of each source.
OFFSETS = 64


def text_size(text: Column) -> Column:
    """Words in a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """Share the sum of all source sizes by weight, no source above `limit` times its size.

    `sizes` has one row per source: key, source, source_size. Sources are
    weighted in code point order, null last. What a capped source can't take is
    shared again among the others by weight. Sources fill up in the order of
    limit * size / weight, so running sums over that order find the final share
    in one pass. Adds `target`.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * limit)
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "key")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0))
    rows = rows.withColumn("_left", left).withColumn("_open_weight", F.sum("_weight").over(later))
    rows = rows.withColumn("_full", F.col("_cap") * F.col("_open_weight") <= F.col("_left") * F.col("_weight"))
    # The first source that isn't full sets the share of all that follow it.
    fill = F.struct(F.col("_cap") / F.col("_weight"), "key", (F.col("_left") / F.col("_open_weight")).alias("share"))
    share = F.min(F.when(~F.col("_full"), fill)).over(everything).getField("share")
    target = F.when(F.col("_full"), F.col("_cap").cast("double")).otherwise(share * F.col("_weight"))
    return rows.withColumn("target", target).select("key", "source", "source_size", "target")


def solve_tilts(sizes: DataFrame, targets: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Find each source's multiplier by Newton steps on the dual.

    `sizes` counts documents: key, size, n. `targets` has key, source_size and
    target. The words taken rise with the multiplier, so each step also narrows
    an interval around the root; a step that leaves the interval is replaced by
    its middle. Returns key, mean and tilt, where a document's rate is
    min(limit, exp(tilt * size / mean)). A target at the limit has an infinite
    tilt. The loop ends when every source is within a millionth of its target or
    its interval can't shrink further.
    """
    means = sizes.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    full = F.col("target") >= F.col("source_size") * limit * (1 - 1e-12)
    infinity = F.lit(math.inf)
    state = checkpointed(
        targets.join(means, "key").select(
            "key",
            "target",
            "mean",
            F.when(full, infinity).otherwise(F.lit(0.0)).alias("tilt"),
            F.lit(-math.inf).alias("low"),
            infinity.alias("high"),
            full.alias("done"),
        )
    )
    while not state.filter(~F.col("done")).isEmpty():
        scaled = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("tilt") * scaled, F.lit(math.log(limit))))
        open_rate = F.when(F.col("tilt") * scaled < math.log(limit), rate).otherwise(0.0)
        sums = (
            sizes.join(state.filter(~F.col("done")).select("key", "mean", "tilt"), "key")
            .groupBy("key")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                F.sum(F.col("n") * F.col("size") * scaled * open_rate).alias("slope"),
            )
        )
        over = F.col("taken") - F.col("target")
        moved = state.join(sums, "key", "left").select(
            "key",
            "target",
            "mean",
            "tilt",
            "done",
            over.alias("over"),
            F.when(over < 0, F.greatest("low", "tilt")).otherwise(F.col("low")).alias("low"),
            F.when(over > 0, F.least("high", "tilt")).otherwise(F.col("high")).alias("high"),
            F.when(F.col("slope") > 0, F.col("tilt") - over / F.col("slope")).alias("newton"),
        )
        reach = 1 + 2 * F.abs("tilt")  # bounds a step while one side of the interval is open
        low = F.greatest("low", F.col("tilt") - reach)
        high = F.least("high", F.col("tilt") + reach)
        inside = (F.col("newton") > low) & (F.col("newton") < high)
        following = F.when(inside, F.col("newton")).otherwise((low + high) / 2)
        near = F.abs("over") <= F.col("target") * 1e-6
        stuck = F.col("high") - F.col("low") <= 1e-13 * (1 + F.abs("tilt"))
        done = F.col("done") | near | stuck
        state = checkpointed(
            moved.select("key", "target", "mean", F.when(done, F.col("tilt")).otherwise(following).alias("tilt"), "low", "high", done.alias("done"))
        )
    return state.select("key", "mean", "tilt")


def whole_copies(sizes: DataFrame, tilts: DataFrame, targets: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Round rates to copies for each source and document size.

    Along the sizes of a source, running sums of rates are cut at whole numbers,
    which keeps every partial sum within one copy of its due. Of OFFSETS evenly
    spaced starting points, each source uses the one whose words come nearest to
    its target. Returns key, size, `base` copies for every document of that size
    and the number `extra` of documents that get one more.
    """
    rate = F.exp(F.least(F.when(F.col("size") > 0, F.col("tilt") * F.col("size") / F.col("mean")).otherwise(0.0), F.lit(math.log(limit))))
    units = F.least(F.round(rate * UNIT).cast("long"), F.lit(limit * UNIT))
    before = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.join(tilts, "key").withColumn("units", units)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.col("units") * F.col("n")).over(before), F.lit(0)))
    copies = F.expr(f"(start + units * n + offset) div {UNIT} - (start + offset) div {UNIT}")
    tried = rows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(UNIT - 1), F.lit(UNIT // OFFSETS))))
    best = (
        tried.groupBy("key", "offset")
        .agg(F.sum(copies * F.col("size")).alias("taken"))
        .join(targets.select("key", "target"), "key")
        .groupBy("key")
        .agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), F.col("offset").alias("offset"))).getField("offset").alias("offset"))
    )
    base = F.expr(f"units div {UNIT}")
    return rows.join(best, "key").select("key", "size", base.alias("base"), (copies - base * F.col("n")).alias("extra"))


def _counted(docs: DataFrame, size: Column, id_col: str, source_col: str, limit: int, seed: int) -> DataFrame:
    """The packed input rows with size, source_size, target and copies."""
    hashed = F.xxhash64(F.lit(seed), F.col(id_col))
    tie = F.xxhash64(F.lit(seed + 1), *[F.col(f"`{c}`") for c in docs.columns])
    rows = packed(docs, key=group_key(F.col(source_col)), source=F.col(source_col), size=size, _hash=hashed, _tie=tie)
    counts = rows.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n"), F.first("source").alias("source"))
    sizes = stored(counts, "sizes")
    words = F.sum(F.col("size") * F.col("n")).alias("source_size")
    targets = checkpointed(capped_targets(sizes.groupBy("key").agg(F.first("source").alias("source"), words), limit=limit))
    copies = checkpointed(whole_copies(sizes, solve_tilts(sizes, targets, limit), targets, limit))
    plan = copies.join(targets.select("key", "source_size", "target"), "key")
    rows = rows.drop("source").withColumn("_slice", hash_slice(F.col("_hash")))
    ranked = with_rank(rows, ["key", "size"], "_slice", ["_hash", "_tie"], "_rank", "_n")
    one_more = (F.col("_rank") < F.col("extra")).cast("long")
    return ranked.join(plan, ["key", "size"]).withColumn("copies", F.col("base") + one_more)


def balance_sources(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", limit: int = LIMIT, seed: int = 11
) -> DataFrame:
    """Add size, source_size, target and copies to every document.

    Each source's copies hold about `target` words, and no document has more
    than `limit` copies. Documents of one source and size that differ by a copy
    are told apart by a seeded hash of their id, so reruns agree. Rows without a
    source form a source of their own. Documents without words are kept once. A
    source without words has target 0. An empty table stays empty.
    """
    counted = _counted(docs, size, id_col, source_col, limit, seed)
    return unpacked(counted, "size", "source_size", "target", "copies")


def mixed_copies(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", limit: int = LIMIT, seed: int = 11
) -> DataFrame:
    """The mix itself: the input's rows, each as often as `balance_sources` says."""
    counted = _counted(docs, size, id_col, source_col, limit, seed).filter("copies > 0")
    return counted.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all stored documents to the weighted shares of their sources."""
    docs = stored(read_table(spark, data_dir, "documents").select("doc_id", "source", text_size(F.col("text")).alias("size")), "document-sizes")
    mixed = balance_sources(docs, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
