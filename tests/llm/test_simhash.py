import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from custodia.llm import simhash as module
from custodia.llm.components import component_roots
from custodia.llm.simhash import fingerprint_links, near_duplicates, one_per_group, simhash
from tests.llm.corpus import documents, odd_texts, sentence


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, near):
    """Smallest member reached by links, by repeated relabelling."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints(spark):
    rng = random.Random(9)
    texts = odd_texts(rng)[:-1] + [sentence(rng, n) for n in (2, 3, 4, 50)]
    assert [simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


def test_components_of_documents(spark):
    rng = random.Random(10)
    texts = odd_texts(rng)
    for _ in range(30):
        words = sentence(rng, 300).split()
        for _ in range(3):
            words[rng.randrange(300)] = "edit"
            texts.append(" ".join(words))
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts, clash="print")).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    label = plain_groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == label
    assert len(set(label.values())) < len(texts) - 10
    kept = one_per_group(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_groups_with_null_or_repeated_ids_keep_one_row(spark):
    rng = random.Random(33)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (None, e), (9, e), (8, e)]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)


def test_links_of_a_large_group_are_whole_and_few(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE", 16)
    rng = random.Random(11)
    centre, prints = rng.getrandbits(64), set()
    while len(prints) < 150:  # chains of small steps round one fingerprint
        centre ^= 1 << rng.randrange(64)
        prints.add(centre)
        prints.add(rng.getrandbits(64))
    rows = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = fingerprint_links(rows)
    assert links.count() < 20 * 10 * len(prints)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    label = plain_groups([signed(p) for p in prints], lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {p: roots.get(p, p) for p in label} == label


def test_chain_components(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(5000, 4999), (5000, 5000), (None, 3), (7000, 7000)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(chain.union(more)).collect()}
    assert roots == {**{i: 0 for i in range(3001)}, 4999: 4999, 5000: 4999}
    assert component_roots(chain.limit(0)).count() == 0


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
    assert np.uint64(0) == simhash("")
