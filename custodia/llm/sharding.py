"""Shards that all match the corpus mixture.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank is its rank divided by the size of the source. In the order of
fractional ranks every stretch holds the sources in their overall proportions,
so cutting that order into equal stretches gives shards with the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.frames import group_key, packed, unpacked
from custodia.llm.ranks import SLICES, hash_slice, with_rank
from custodia.sources.tables import read_table

SHARDS = 40
#: Bytes that each record takes in a shard file beside its text.
RECORD_OVERHEAD = 16


def interleave_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", source_col: str = "source", seed: int = 7
) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard).

    Shard sizes differ by one row at most. In each shard a source has its
    proportional share of rows, give or take about one. Rows without a source
    form a source of their own. Rows that repeat an id are ordered by all their
    values; fully equal rows are interchangeable. An empty table stays empty.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = packed(
        docs,
        _source=group_key(F.col(source_col)),
        _hash=F.xxhash64(F.lit(seed), F.col(id_col)),
        _tie=F.xxhash64(F.lit(seed + 1), *columns),
    )
    rows = rows.withColumn("_slice", hash_slice(F.col("_hash")))
    ranked = with_rank(rows, ["_source"], "_slice", ["_hash", "_tie"], "_rank", "_size").drop("_slice")
    share = (F.col("_rank") + 0.5) / F.col("_size")
    ranked = ranked.withColumn("_share", share).withColumn("_cut", F.floor(share * SLICES).cast("int"))
    # One constant key: the order runs over the whole table, cut into slices.
    ranked = ranked.withColumn("_all", F.lit(0))
    placed = with_rank(ranked, ["_all"], "_cut", ["_share", "_hash", "_source", "_tie"], "_at", "_total")
    shard = F.expr(f"_at * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    placed = placed.withColumn("shard", shard).withColumn("slot", F.col("_at") - first)
    return unpacked(placed.withColumn("shard", F.col("shard").cast("int")), "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every stored document in one of 40 shards with near-equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleave_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
