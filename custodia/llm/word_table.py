"""BPE encoding through a table of distinct words, and decoding by a lookup of pieces.

Texts are cut at white space, and each distinct word is encoded once for the
whole corpus. To find its way back, a text becomes a list of positions in the
word list of its block, a run of neighbouring texts. The word lists are dealt by
word, encoded, and returned to their blocks, where positions turn into ids. Only
word lists are dealt by word, never the texts, so a very common word is one row
for each block at most.

This suits tokenizers that drop white space, so that a word has the same ids in
every text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custodia.llm.encoding import shared_encoder, tokenizer_path
from custodia.llm.frames import new_folder
from custodia.sources.tables import read_table

#: A run of characters other than Unicode white space.
WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: A block ends with the text that reaches one of these sizes.
BLOCK_WORDS, BLOCK_DISTINCT = 1 << 22, 1 << 19
#: Documents whose first words lie within so many words of a block get their ids together.
TOGETHER = 1 << 18
#: Shares that the distinct words are dealt into; each is encoded by one task.
SHARES = 2048


def stored_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Write a table to the shared folder in files by `key` and read it back.

    A later join on the key then leaves these rows where they are. The table
    stands in the catalog only until it is read.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "buckets")
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", folder).option("compression", "zstd").bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return table


def _compressed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers byte by byte, all lowest bytes first, which suits compression."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _expanded(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, count * 4, codec="zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _block_cutter(doc_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that turns documents into blocks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        index: dict[str, int] = {}
        places, docs, sizes = array("I"), [], []

        def block() -> pa.RecordBatch:
            words = np.array(list(index), dtype=object)
            found = np.frombuffer(places, np.uint32)
            # The most frequent words get the smallest numbers.
            order = np.argsort(-np.bincount(found, minlength=len(words)), kind="stable")
            number_of = np.empty(len(words), np.uint32)
            number_of[order] = np.arange(len(words), dtype=np.uint32)
            words = words[order]
            shares = np.fromiter((crc32(w.encode()) % SHARES for w in words), np.uint32, len(words))
            by_share = np.argsort(shares, kind="stable")
            used, starts = np.unique(shares[by_share], return_index=True)
            dealt = [{"share": int(s), "words": " ".join(w)} for s, w in zip(used, np.split(words[by_share], starts[1:]))]
            row = ((part << 32) + number, docs, sizes, _compressed(number_of[found]), _compressed(shares), len(words), dealt)
            kinds = (pa.int64(), pa.list_(doc_type), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.struct({"share": pa.int32(), "words": pa.string()})))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=["block", "docs", "sizes", "places", "shares", "n_words", "dealt"])

        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                words = WORD.findall(text.as_py() or "")
                places.extend([index.setdefault(w, len(index)) for w in words])
                docs.append(doc)
                sizes.append(len(words))
                if len(places) >= BLOCK_WORDS or len(index) >= BLOCK_DISTINCT:
                    yield block()
                    index, places, docs, sizes, number = {}, array("I"), [], [], number + 1
                    pa.default_memory_pool().release_unused()
        if docs:
            yield block()

    return cut


def _word_encoder(encoder: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that encodes word lists, which arrive share by share."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder().tokenizer
        current, known = None, {}
        for batch in batches:
            rows = []
            for block, share, text in zip(*(batch[c].to_pylist() for c in ("block", "share", "words"))):
                if share != current:
                    current, known = share, {}
                words = text.split(" ")
                new = [w for w in words if w not in known]
                known.update(zip(new, (e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                ids = [known[w] for w in words]
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids))
                flat = np.fromiter((i for word in ids for i in word), np.uint32, int(sizes.sum()))
                rows.append((block, share, len(flat), _compressed(np.concatenate([sizes, flat]))))
            kinds = {"block": pa.int64(), "share": pa.int32(), "n_ids": pa.int32(), "ids": pa.binary()}
            yield pa.RecordBatch.from_pylist([dict(zip(kinds, row)) for row in rows], schema=pa.schema(kinds))

    return encode


def _decoded(pieces: np.ndarray, ids: np.ndarray) -> str:
    return " ".join(pieces[ids])


def _assembler(doc_type: pa.DataType, pieces: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that puts the ids of a block's words in the places of the words.

    With a table of pieces it adds the decoded texts, so that no second worker has to hold the ids.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                n_words, doc_sizes = row["n_words"].as_py(), row["sizes"].values.to_numpy()
                shares = _expanded(row["shares"].as_py(), n_words)
                sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
                counts = np.bincount(shares, minlength=SHARES)
                for answer in sorted(row["answers"].as_py() or [], key=lambda a: a["share"]):
                    n = int(counts[answer["share"]])
                    numbers = _expanded(answer["ids"], n + answer["n_ids"])
                    sizes.append(numbers[:n].astype(np.int64))
                    ids.append(numbers[n:])
                by_share, flat = np.concatenate(sizes), np.concatenate(ids)
                size, start = np.empty(n_words, np.int64), np.empty(n_words, np.int64)
                order = np.argsort(shares, kind="stable")
                size[order], start[order] = by_share, np.cumsum(by_share) - by_share
                places = _expanded(row["places"].as_py(), int(doc_sizes.sum()))
                first_word = np.concatenate(([0], np.cumsum(doc_sizes)))
                # The documents are put together in groups, so that a large block needs little memory.
                groups = np.flatnonzero(np.diff(first_word[:-1] // TOGETHER)) + 1
                for first, last in zip([0, *groups], [*groups, len(doc_sizes)]):
                    words = places[first_word[first] : first_word[last]]
                    ends = np.cumsum(size[words])
                    # For each token, its place in the ids of the word list.
                    token = np.repeat(start[words] - ends + size[words], size[words]) + np.arange(ends[-1] if len(ends) else 0)
                    found = flat[token].astype("<u4", copy=False)
                    cuts = np.concatenate(([0], ends))[first_word[first : last + 1] - first_word[first]]
                    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(cuts.astype(np.int64) * 4), pa.py_buffer(found)])
                    columns = {"doc": row["docs"].values[first:last].cast(doc_type), "ids": texts.cast(pa.binary())}
                    if pieces is not None:
                        columns["decoded"] = pa.array([_decoded(pieces.value, found[i:j]) for i, j in zip(cuts, cuts[1:])], pa.string())
                    yield pa.RecordBatch.from_pydict(columns)
            pa.default_memory_pool().release_unused()

    return assemble


def encode_by_words(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decoded_col: str | None = None
) -> DataFrame:
    """The id and the token ids (binary, little-endian unsigned 32-bit) of every document.

    The tokenizer must drop white space. Null and empty texts have no ids.
    Repeated rows and null document ids are kept. With `decoded_col` that column
    holds the text that the ids decode to, as `piece_lookup` gives it.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType
    doc_type = pa.schema(docs.select(id_col).limit(0).toArrow().schema).field(0).type
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    schema = f"block long, docs array<{kind.simpleString()}>, sizes array<int>, places binary, shares binary, n_words int, dealt array<struct<share int, words string>>"
    blocks = stored_in_buckets(texts.mapInArrow(_block_cutter(doc_type), schema), "block")
    dealt = blocks.select("block", F.inline("dealt")).repartition("share").sortWithinPartitions("share")
    encoded = dealt.mapInArrow(_word_encoder(shared_encoder(spark, tokenizer_file)), "block long, share int, n_ids int, ids binary")
    # A block gets one answer for each share at most.
    answers = encoded.groupBy("block").agg(F.collect_list(F.struct("share", "n_ids", "ids")).alias("answers"))
    whole = blocks.drop("dealt").join(answers, "block", "left")
    schema = f"doc {kind.simpleString()}, ids binary"
    if decoded_col is None:
        return whole.mapInArrow(_assembler(doc_type), schema).select(F.col("doc").alias(id_col), "ids")
    found = whole.mapInArrow(_assembler(doc_type, piece_table(spark, tokenizer_file)), f"{schema}, decoded string")
    return found.select(F.col("doc").alias(id_col), "ids", F.col("decoded").alias(decoded_col))


def piece_table(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The piece of each token id, one entry for each id of the vocabulary, sent to every worker."""
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 1, None, dtype=object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    return spark.sparkContext.broadcast(pieces)


def piece_lookup(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function that decodes token ids: the pieces of the ids, joined by blanks.

    Every worker has the table of pieces, so no text is moved. Special tokens are kept.
    """
    shared = piece_table(spark, tokenizer_file)

    @F.pandas_udf("string")
    def decoded(texts: pd.Series) -> pd.Series:
        return pd.Series([_decoded(shared.value, np.frombuffer(ids, "<u4")) for ids in texts], dtype=object)

    return decoded


def round_trip_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all stored documents, with digests of both results."""
    file = tokenizer_path("word_bpe_49k.json")
    return encode_by_words(read_table(spark, data_dir, "documents"), file, decoded_col="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
