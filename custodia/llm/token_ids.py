"""Token-id files in Huffman code.

A file set is a folder with two Parquet tables. `code` holds the code word length
of each id, from counts over the whole corpus. `texts` holds one row for each
document in ascending id order: its packed ids, the bit offsets of its blocks
and its place in the stream of all ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.encoding import shared_encoder, tokenizer_path
from custodia.llm.frames import new_folder
from custodia.llm.huffman import Packer, code_lengths
from custodia.operators.facilities import broadcast_if_small
from custodia.sources.tables import read_table

#: Ids packed or decoded together; a longer document is taken on its own.
TOGETHER = 1 << 18
#: Largest token id that a file holds.
MAX_ID = (1 << 16) - 1


def _groups(sizes: np.ndarray) -> list[slice]:
    """Neighbouring texts with about TOGETHER ids in each group."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]) if a < b]


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            more = np.bincount(np.frombuffer(b"".join(batch["ids"].to_numpy(zero_copy_only=False)), "<u2"))
            if len(more) > len(total):
                total, more = more, total
            total[: len(more)] += more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _with_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the partition and the ids before each of its documents."""
    before, part = 0, TaskContext.get().partitionId()
    for batch in batches:
        ends = before + np.cumsum(batch["n_tokens"].to_numpy())
        starts = pa.array(ends - batch["n_tokens"].to_numpy())
        before = int(ends[-1]) if len(ends) else before
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(ends), pa.int32()), starts], names=[*batch.schema.names, "part", "start_in_part"])


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append `end_id` to it, and write the file set to `path`.

    Null and empty texts have the end id alone. Rows without an id come first,
    and rows that repeat an id follow one another. Token ids above MAX_ID raise an error.
    """
    spark = docs.sparkSession
    encoder = shared_encoder(spark, tokenizer_file)
    end = np.array([end_id], dtype="<u2").tobytes()

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        encode = encoder()
        found = encode.ids_of_all(texts.tolist())
        largest = max((int(ids.max()) for ids in found if len(ids)), default=0)
        if largest > MAX_ID:
            raise ValueError(f"token id {largest} does not fit the file format, which holds ids up to {MAX_ID}")
        return pd.Series([ids.astype("<u2").tobytes() + end for ids in found], dtype=object)

    ids = docs.select(F.col(id_col).alias("doc"), encoded(F.col(text_col)).alias("ids"))
    raw = new_folder(spark, "token-ids")
    ids.write.option("compression", "zstd").parquet(raw)
    ids = spark.read.schema(ids.schema).parquet(raw)

    counts = ids.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # a row for each id of the vocabulary at most
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    totals[counts["id"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(totals)
    code = pd.DataFrame({"id": np.arange(len(lengths)), "length": lengths.astype(np.int32)})
    spark.createDataFrame(code, "id long, length int").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)

    @F.pandas_udf("bits binary, blocks binary, n_tokens long")
    def packed(values: pd.Series) -> pd.DataFrame:
        packer = Packer(shared.value)
        arrays = [np.frombuffer(v, "<u2") for v in values]
        sizes = np.array([len(a) for a in arrays], dtype=np.int64)
        rows = [row for group in _groups(sizes) for row in packer.pack_all(arrays[group])]
        return pd.DataFrame(rows, columns=["bits", "blocks"]).assign(n_tokens=sizes)

    texts = ids.select("doc", packed("ids").alias("packed")).select("doc", "packed.*")
    ordered = texts.repartitionByRange("doc").sortWithinPartitions("doc", "n_tokens", "bits")
    schema = f"doc {docs.schema[id_col].dataType.simpleString()}, bits binary, blocks binary, n_tokens long, part int, start_in_part long"
    ordered.mapInArrow(_with_start, schema).write.parquet(f"{path}/texts")


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The id, start, n_tokens, ids (binary, little-endian unsigned 32-bit) of every document."""
    code = spark.read.parquet(f"{path}/code").toPandas().sort_values("id")
    shared = spark.sparkContext.broadcast(code["length"].to_numpy(dtype=np.uint8))

    @F.pandas_udf("binary")
    def unpacked(bits: pd.Series, blocks: pd.Series, sizes: pd.Series) -> pd.Series:
        packer = Packer(shared.value)
        rows = list(zip(bits, blocks, sizes))
        out: list[bytes] = []
        for group in _groups(sizes.to_numpy()):
            out += [ids.astype("<u4").tobytes() for ids in packer.unpack(rows[group])]
        return pd.Series(out, dtype=object)

    texts = spark.read.parquet(f"{path}/texts")
    # One row for each file partition.
    parts = texts.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = texts.join(broadcast_if_small(offsets), "part")
    return placed.select(F.col("doc").alias(id_col), (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", unpacked("bits", "blocks", "n_tokens").alias("ids"))


def round_trip_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all stored documents, read them back and check-sum them."""
    path = new_folder(spark, "token-files")
    write_token_ids(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
