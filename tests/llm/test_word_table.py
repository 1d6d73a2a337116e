import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from custodia.llm import word_table
from custodia.llm.encoding import tokenizer_path
from custodia.llm.word_table import encode_by_words, piece_lookup, round_trip_by_words
from custodia.sources.tables import read_table
from tests.llm.corpus import documents, odd_texts, sentence

SPACED = ["a  b\n\n c", "tab\there \x1c\x1d \x85 　 x", "I'll they're 's  's", "end<|endoftext|>of <|startoftext|> text", "été ́x İ ΑΣ", "ONE one One"]


def library_rows(texts):
    """Ids and decoded text of whole texts, straight from the library."""
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_equals_the_library(spark, monkeypatch):
    rng = random.Random(41)
    texts = odd_texts(rng) + SPACED + [sentence(rng, rng.randint(0, 60)) for _ in range(100)]
    docs = documents(spark, texts, clash="block")
    docs = docs.union(docs.filter("doc_id < 9")).union(docs.filter("doc_id = 12").selectExpr("null", "text", "lang", "source", "n_chars", "block"))
    expected = Counter()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for (i, _), (ids, decoded) in zip(rows, library_rows(t for _, t in rows)):
        expected[i, tuple(ids), decoded] += 1
    file = tokenizer_path("word_bpe_49k.json")
    for words in (1 << 22, 50):  # one block for each partition, and many small ones
        monkeypatch.setattr(word_table, "BLOCK_WORDS", words)
        got = encode_by_words(docs.repartition(3), file).withColumn("text", piece_lookup(spark, file)("ids"))
        assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text) for r in got.collect()) == expected
    assert encode_by_words(docs.limit(0), file).count() == 0


def test_large_blocks_are_put_together_in_parts(monkeypatch):
    monkeypatch.setattr(word_table, "TOGETHER", 4)
    pack = lambda *numbers: word_table._compressed(np.array(numbers, np.uint32))
    # Two words with the ids 7 and 8, 9, dealt to one share.
    block = {"docs": [1, 2, 3, 4, 5], "sizes": [3, 3, 0, 5, 1], "places": pack(*[0, 1] * 6), "shares": pack(0, 0), "n_words": 2}
    block["answers"] = [{"share": 0, "n_ids": 3, "ids": pack(1, 2, 7, 8, 9)}]
    parts = list(word_table._assembler(pa.int64())([pa.RecordBatch.from_pylist([block])]))
    assert [part["doc"].to_pylist() for part in parts] == [[1, 2], [3, 4], [5]]
    found = [np.frombuffer(ids, "<u4").tolist() for part in parts for ids in part["ids"].to_pylist()]
    assert found == [[7, 8, 9, 7], [8, 9, 7, 8, 9], [], [7, 8, 9, 7, 8, 9, 7], [8, 9]]


def test_stored_documents(spark, sf0001):
    rows = read_table(spark, sf0001, "documents").collect()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = {r.doc_id: (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text.encode())) for r, (ids, text) in zip(rows, library_rows(r.text for r in rows))}
    assert {r[0]: tuple(r[1:]) for r in round_trip_by_words(spark, sf0001).collect()} == expected
