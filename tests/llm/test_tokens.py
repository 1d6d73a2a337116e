import heapq
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from custodia.llm import encoding, token_ids
from custodia.llm.encoding import PieceEncoder, tokenizer_path
from custodia.llm.huffman import Packer, code_lengths
from custodia.llm.token_counts import count_tokens
from custodia.llm.token_ids import read_token_ids, write_token_ids
from tests.llm.corpus import documents, odd_texts, sentence

SPACED = ["a  b\n\n c", "  lead", "trail  ", "tab\there \x1c\x1d \x85 　 x", "I'll they're 's  's", "end <|endoftext|>  of <|startoftext|> text", "x\r\n y\n  z 12 345", "a  b"]


def huffman_cost(counts):
    """Total bits of an unlimited Huffman code."""
    heap, cost = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_is_optimal_and_limited():
    rng = np.random.default_rng(23)
    for n in (2, 3, 50, 700):
        counts = rng.integers(0, 1000, n) + (np.arange(n) < 2)
        assert (code_lengths(counts, 18) * counts).sum() == huffman_cost(counts.tolist())
    lengths = code_lengths(2 ** np.arange(40), 8)
    assert lengths.max() == 8 and (0.5 ** lengths.astype(float)).sum() <= 1
    with pytest.raises(ValueError):
        code_lengths(np.ones(5), 2)


def test_packing_round_trip():
    rng = np.random.default_rng(24)
    counts = (1e6 / np.arange(1, 3000) ** 2).astype(np.int64) + 1
    packer = Packer(code_lengths(counts))
    texts = [rng.integers(0, len(counts), n) for n in (0, 1, 255, 256, 257, 0, 5000)]
    got = packer.unpack([(*packer.pack(t), len(t)) for t in texts])
    assert all(np.array_equal(a, b) for a, b in zip(texts, got, strict=True))
    assert packer.pack_all(texts) == [packer.pack(t) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_the_library(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 50)
    monkeypatch.setattr(encoding, "SPLIT_TOGETHER", 2000)
    rng = random.Random(27)
    signs = "ab e'sté×ªʰж9²½,.-_\n\t  \r\x1c\x00\u3000中\u0308~Z"
    texts = [*SPACED, None, "", " ", "  ", *("".join(rng.choices(signs, k=rng.randrange(15))) for _ in range(3000))]
    with open(tokenizer_path(name), encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for text, ids in zip(texts, encoder.ids_of_all(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_files_hold_the_ids_in_order(spark, scratch_dir):
    texts = odd_texts(random.Random(25)) + SPACED
    path, file = f"{scratch_dir}/ids", tokenizer_path("byte_bpe_50k.json")
    write_token_ids(documents(spark, texts, clash="bits").repartition(5), path, file, end_id=2)
    tokenizer, start = Tokenizer.from_file(file), 0
    for r in sorted(read_token_ids(spark, path).collect()):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    write_token_ids(documents(spark, texts).limit(0), f"{path}-none", file, end_id=2)
    assert read_token_ids(spark, f"{path}-none").count() == 0


def test_counts_come_from_the_cache(spark, scratch_dir):
    rng = random.Random(26)
    texts = odd_texts(rng) + SPACED + [sentence(rng, 40)] * 3
    file, cache = tokenizer_path("word_bpe_49k.json"), f"{scratch_dir}/counts"
    docs = documents(spark, texts, clash="digest")
    tokenizer = Tokenizer.from_file(file)
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in enumerate(texts)]
    for _ in range(2):
        got = count_tokens(docs.union(docs), file, cache, blanks_matter=False)
        assert sorted(map(tuple, got.collect())) == sorted(expected * 2)
    stored = spark.read.parquet(cache)
    assert stored.select("digest").distinct().count() < len(texts) - 4
    # A planted count shows that stored texts aren't encoded again.
    stored.selectExpr("digest", "n_tokens + 100000 as n_tokens").write.parquet(f"{cache}-planted")
    got = count_tokens(docs, file, f"{cache}-planted", blanks_matter=False)
    assert got.filter("n_tokens < 100000").count() == 0
    assert count_tokens(docs.limit(0), file, cache).count() == 0


def test_ids_that_do_not_fit_raise(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_ID", 1000)
    with pytest.raises(PythonException, match="does not fit"):
        write_token_ids(documents(spark, ["some rarer wording"]), f"{scratch_dir}/ids", tokenizer_path("byte_bpe_50k.json"), end_id=2)
