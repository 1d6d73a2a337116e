"""Token counts through a cache keyed by content.

A digest of the tokenizer and the normalised text finds a stored count. Only
texts without one are encoded, each distinct text once, and their counts are
appended to the cache.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.encoding import shared_encoder, tokenizer_path
from custodia.llm.frames import SPACE, new_folder, stored
from custodia.sources.tables import read_table

#: Longest context that a document may fill.
TOKEN_LIMIT = 2048


def content_digest(text: Column, tokenizer_digest: str, blanks_matter: bool) -> Column:
    """SHA-256 of the tokenizer's digest and the text.

    Where the tokenizer drops white space, runs of blanks count as one and outer
    ones not at all, so texts that differ only there share a count.
    """
    content = text if blanks_matter else F.trim(F.regexp_replace(text, SPACE, " "))
    return F.unhex(F.sha2(F.concat(F.lit(tokenizer_digest), content).cast("binary"), 256))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    blanks_matter: bool = True,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """The id, n_bytes, n_tokens and over_limit of every document.

    `cache_path` names the cache, a Parquet table (digest, n_tokens) that is
    created if missing. A failed run leaves it as it was. Two runs that add the
    same text do no harm. Null texts count as empty and have no tokens. Repeated
    rows and null ids are kept.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    encoder = shared_encoder(spark, tokenizer_file)

    @F.pandas_udf("long")
    def encoded_length(texts: pd.Series) -> pd.Series:
        encode = encoder()
        return pd.Series([len(encode.ids(t)) // 4 for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = content_digest(text, version, blanks_matter).alias("digest")
    rows = stored(docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest), "digests")

    schema = "digest binary, n_tokens long"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(cache_path)
    known = spark.read.schema(schema).parquet(cache_path)
    # One row stands for each new text; only its text is fetched and encoded.
    chosen = rows.groupBy("digest").agg(F.min("id").alias("chosen")).join(known, "digest", "left_anti")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest)
    fetched = texts.join(chosen.withColumnRenamed("digest", "wanted"), F.col("digest").eqNullSafe(F.col("wanted")) & F.col("id").eqNullSafe(F.col("chosen")))
    fetched.select("digest", encoded_length("text").alias("n_tokens")).write.mode("append").parquet(cache_path)

    counts = spark.read.schema(schema).parquet(cache_path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    counted = rows.join(counts, "digest")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all stored documents, starting from an empty cache."""
    docs = read_table(spark, data_dir, "documents")
    # This tokenizer drops white space.
    return count_tokens(docs, tokenizer_path("word_bpe_49k.json"), new_folder(spark, "token-counts"), blanks_matter=False)
