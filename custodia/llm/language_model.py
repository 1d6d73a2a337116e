"""Score texts with a probabilistic suffix tree learnt from the corpus.

Tokens are runs of non-blank characters, ASCII letters in lower case, and an end
after each text. The tree predicts every token from the tokens before it. Tokens
that no training text has are one event; its chance is the share of training
tokens that occur once. So the chances of all tokens add up to one after any
context. A unigram model serves as base.

Neither the vocabulary nor the tree fits on one machine. Documents are packed into
blocks that number their own words. For the words, and then for each context
length, a block asks what the whole corpus knows: its questions are dealt by hash
into shares, each share sums up the questions of all blocks, and the answers go
back. Blocks lie in buckets, so texts never move.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custodia.llm.suffix_tree import DEPTH, Pairs, Sums, Texts, branches
from custodia.llm.word_table import stored_in_buckets
from custodia.sources.tables import read_table

#: Tokens in a block; a longer document has a block of its own.
BLOCK_TOKENS = 1_000_000
#: Blocks whose tokens would fill a share of the questions.
BLOCKS_A_SHARE = 2
END = b"\n"


class _Numbers(dict):
    """Numbers new words from 0 in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers in compressed form, all their first bytes first, after their count."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, kind) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _joined(words: list[bytes]) -> bytes:
    return _squeezed(np.frombuffer(b" ".join(words), dtype=np.uint8))


def _split(data: bytes) -> list[bytes]:
    return _restored(data, np.uint8).tobytes().split(b" ")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names}


def _batch(schema: pa.Schema, **values: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) for f in schema], schema=schema)


def _packer(id_type: pa.DataType) -> Callable:
    """Packs documents: a block's words with their counts in training texts, and each text as word numbers."""
    binary, many = pa.binary(), pa.list_
    fields = {"block": pa.int64(), "words": binary, "trained": binary, "ids": many(id_type), "held": many(pa.bool_()), "sizes": many(pa.int64()), "tokens": binary}
    schema = pa.schema(fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, texts, docs, waiting = _Numbers({END: 0}), [], [], 0

        def packed() -> pa.RecordBatch:
            tokens, sizes = np.concatenate(texts), [len(t) for t in texts]
            keys, ids, held = map(list, zip(*docs))
            trained = np.bincount(tokens[np.repeat(~np.array(held), sizes)], minlength=len(numbers))
            row = (keys[0], _joined(list(numbers)), _squeezed(trained), ids, held, sizes, _squeezed(tokens))
            return _batch(schema, **{name: [value] for name, value in zip(fields, row)})

        for batch in batches:
            for key, id_, held_out, text in zip(*(batch[c] for c in ("key", "id", "held", "text"))):
                words = (text.as_py() or "").encode().lower().split()
                found = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint32, count=len(words))
                texts.append(np.append(found, np.uint32(0)))
                docs.append((key.as_py(), id_.as_py(), held_out.as_py()))
                waiting += len(texts[-1])
                if waiting >= BLOCK_TOKENS:
                    yield packed()
                    numbers, texts, docs, waiting = _Numbers({END: 0}), [], [], 0
        if texts:
            yield packed()

    return pack


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _cuts(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """The shares of keys in order, with the start and the end of each."""
    share = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.append(True, share[1:] != share[:-1])[: len(share)])
    return list(zip(share[first].tolist(), first.tolist(), [*first[1:].tolist(), len(share)]))


QUESTION = "share int, block long, data array<binary>"
ANSWER = "share int, block long, data array<binary>, tokens long, known long, single long, apart array<struct<context:long,followers:double,seen:double,gain:double>>"
_QUESTION = pa.schema({"share": pa.int32(), "block": pa.int64(), "data": pa.list_(pa.binary())})
_APART = pa.struct({"context": pa.int64(), "followers": pa.float64(), "seen": pa.float64(), "gain": pa.float64()})
_ANSWER = pa.schema([*_QUESTION, *[pa.field(n, pa.int64()) for n in ("tokens", "known", "single")], pa.field("apart", pa.list_(_APART))])


def _word_questions(bits: int) -> Callable:
    """Each block's words and their counts, by share."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, trained = _split(row["words"]), _restored(row["trained"], np.int64)
            codes = _codes(words)
            order = np.argsort(codes, kind="stable")
            words, trained = [words[i] for i in order.tolist()], trained[order]
            cuts = _cuts(codes[order], bits)
            data = [[_joined(words[a:b]), _squeezed(trained[a:b])] for _, a, b in cuts]
            yield _batch(_QUESTION, share=[c[0] for c in cuts], block=[row["block"]] * len(cuts), data=data)

    return ask


def _word_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often all training texts have each word; rows come share by share.

    The first row of a share also says how many training tokens, different words
    and words with a single occurrence the share has.
    """
    for share, rows in groupby(_rows(batches), itemgetter("share")):
        asked, total = list(rows), Counter()
        for row in asked:
            for word, n in zip(_split(row["data"][0]), _restored(row["data"][1], np.int64).tolist()):
                total[word] += n
        counts = np.fromiter(total.values(), np.int64, len(total))
        sums = [int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum())]
        for row in asked:
            words = _split(row["data"][0])
            found = _squeezed(np.fromiter(map(total.__getitem__, words), np.int64, len(words)))
            yield _batch(_ANSWER, share=[share], block=[row["block"]], data=[[found]], tokens=sums[:1], known=sums[1:2], single=sums[2:], apart=[[]])
            sums = [0, 0, 0]


def _put_together(answers: list[dict], part: int, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[_restored(a["data"][part], kind) for a in sorted(answers or [], key=itemgetter("share"))]])


def _walk(row: dict, length: int, train_tokens: int, new_word: float, apart: tuple[Sums, ...]) -> tuple[Texts, np.ndarray]:
    """A block's texts after contexts of `length` tokens, and how often training texts have each token."""
    codes, sizes = _codes(_split(row["words"])), np.array(row["sizes"])
    totals = np.empty(len(codes), dtype=np.int64)
    totals[np.argsort(codes, kind="stable")] = _put_together(row["answers_0"], 0, np.int64)
    tokens = _restored(row["tokens"], np.uint32)
    texts = Texts(tokens, sizes, codes, totals, np.repeat(~np.array(row["held"]), sizes), train_tokens, new_word)
    for k in range(1, length + 1):
        texts.pairs()
        texts.learn(*[_put_together(row[f"answers_{k}"], part, np.uint64) for part in (0, 1)], apart[k - 1])
    return texts, totals[tokens]


def _pair_questions(bits: int, length: int, *known) -> Callable:
    """Each block's pairs of contexts of `length` tokens and what follows, by share."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = _walk(row, length - 1, *known)[0].pairs()
            cuts = _cuts(pairs.keys, bits)
            data = []
            for _, a, b in cuts:
                keys, *others = (column[a:b] for column in pairs)
                data.append([_squeezed(np.diff(keys, prepend=np.uint64(0))), *map(_squeezed, others)])
            yield _batch(_QUESTION, share=[c[0] for c in cuts], block=[row["block"]] * len(cuts), data=data)

    return ask


def _pair_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of the tree for each share, as answers to the blocks; rows come share by share."""
    for share, rows in groupby(_rows(batches), itemgetter("share")):
        blocks, asked = [], []
        for row in rows:
            keys, contexts, counts, priors, apart = row["data"]
            keys = np.cumsum(_restored(keys, np.uint64), dtype=np.uint64)
            asked.append(Pairs(keys, _restored(contexts, np.uint32), _restored(counts, np.uint64), _restored(priors, np.float32), _restored(apart, np.bool_)))
            blocks.append(row["block"])
        *found, sums = branches(Pairs(*map(np.concatenate, zip(*asked))))
        sums = [dict(zip(_APART.names, values)) for values in zip(*(column.tolist() for column in sums))]
        cuts = np.cumsum([len(a.keys) for a in asked])[:-1]
        for block, counts, weights in zip(blocks, *(np.split(f, cuts) for f in found)):
            yield _batch(_ANSWER, share=[share], block=[block], data=[[_squeezed(counts), _squeezed(weights)]], tokens=[0], known=[0], single=[0], apart=[sums])
            sums = []


def _answered(questions: DataFrame, answer: Callable, name: str) -> DataFrame:
    """The answers to each block, in the buckets of the blocks."""
    answers = questions.repartition("share").sortWithinPartitions("share").mapInArrow(answer, ANSWER)
    sums = [F.sum(c).alias(c) for c in ("tokens", "known", "single")]
    apart = F.flatten(F.collect_list("apart")).alias("apart")
    return stored_in_buckets(answers.groupBy("block").agg(F.collect_list(F.struct("share", "data")).alias(name), *sums, apart), "block")


def _sums(answers: DataFrame) -> Sums:
    """The sums of all shares: an entry for each context that is frequent enough to be counted apart, so only few."""
    totals = [F.sum(c).alias(c) for c in ("followers", "seen", "gain")]
    rows = answers.select(F.inline("apart")).groupBy("context").agg(*totals).collect()
    contexts, *others = zip(*rows) if rows else [()] * 4
    return Sums(np.array(contexts, dtype=np.uint32), *[np.array(o, dtype=np.float64) for o in others])


def _scored(id_type: pa.DataType, *known) -> Callable:
    """Scores a block's documents."""
    schema = pa.schema({"id": id_type, "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "score": pa.float64()})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts, totals = _walk(row, DEPTH, *known)
            first = np.cumsum(row["sizes"]) - row["sizes"]
            sums = [np.add.reduceat(v, first) for v in ((totals > 0).astype(np.int64), np.log10(totals + 1.0), np.log10(texts.chance))]
            yield _batch(schema, id=row["ids"], held_out=row["held"], n_tokens=row["sizes"], n_known=sums[0], logs=sums[1], score=sums[2])

    return score


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    `held_out` is a condition on the documents; the models learn from all
    others, and from those where it is null. A null or blank text has the end as
    its only token. Repeated rows are scored, and learnt from, as often as they
    occur. An empty table gives no rows; if everything is held out, nothing is
    known and every token is a new one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    id_type = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    rows = docs.select(
        F.monotonically_increasing_id().alias("key"),
        F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held"),
        F.col(text_col).alias("text"),
    )
    schema = f"block long, words binary, trained binary, ids array<{kind}>, held array<boolean>, sizes array<long>, tokens binary"
    blocks = stored_in_buckets(rows.mapInArrow(_packer(id_type), schema), "block")
    bits = max(5, (blocks.count() // BLOCKS_A_SHARE).bit_length())

    questions = blocks.select("block", "words", "trained").mapInArrow(_word_questions(bits), QUESTION)
    answers = _answered(questions, _word_answers, "answers_0")
    sums = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known", "single")]).first()
    train_tokens, distinct, single = sums
    known = (train_tokens, (single + 1) / (train_tokens + 2) if train_tokens else 1.0)

    apart: tuple[Sums, ...] = ()
    whole = blocks.drop("trained").join(answers.select("block", "answers_0"), "block")
    for length in range(1, DEPTH + 1):
        questions = whole.drop("ids").mapInArrow(_pair_questions(bits, length, *known, apart), QUESTION)
        answers = _answered(questions, _pair_answers, f"answers_{length}")
        apart = (*apart, _sums(answers))
        whole = whole.join(answers.select("block", f"answers_{length}"), "block", "left")

    scored = whole.mapInArrow(_scored(id_type, *known, apart), f"id {kind}, held_out boolean, n_tokens long, n_known long, logs double, score double")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored documents; one in seven is held out by a checksum of its id."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
