"""Helpers shared by the corpus operators: safe columns, stored tables, word patterns."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
#: A word is a run of any other characters.
WORD = r"[^\x20\x09-\x0D]+"


def packed(df: DataFrame, **values: Column) -> DataFrame:
    """Hide the input columns in one struct `row` beside the named values.

    Operators work on their own columns only, so an input column never clashes
    with one that they add.
    """
    return df.select(F.struct("*").alias("row"), *[v.alias(k) for k, v in values.items()])


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns hidden by `packed`, followed by the added ones.

    An added column replaces an input column of the same name.
    """
    names = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in {a.lower() for a in added}]
    return df.select(*[F.col("row").getField(n).alias(n) for n in names], *added)


def group_key(column: Column) -> Column:
    """A string that is never null and differs for every value, null included."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share.

    It is the one named by spark.checkpoint.dir. A session without that setting
    gets a new temporary folder, which suits a single machine only.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="corpus-checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder in the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage and keeps what several later steps read, so a lost
    executor costs only its own tasks.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small iterated table through the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
