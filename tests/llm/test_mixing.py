import math
import random

import pytest
from pyspark.sql import functions as F

from custodia.llm.mixing import balance_sources, capped_targets, mixed_copies, text_size
from tests.llm.corpus import SCHEMA, documents, odd_texts, sentence


def reshared(sizes: dict, weights=(1, 2, 3), limit=3) -> dict:
    """Targets by repeated sharing, as one would by hand."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > sizes[s] * limit]
        if not over:
            return {**full, **share}
        full.update({s: sizes[s] * limit for s in over})


def test_targets_reshare_the_excess(spark):
    rng = random.Random(3)
    for _ in range(5):
        sizes = {s: rng.choice([0, 1, 10, 500, 20_000]) for s in ["a", "b", "B", "é", "", None, "z"]}
        rows = [(repr(s), s, n) for s, n in sizes.items()]
        got = capped_targets(spark.createDataFrame(rows, "key string, source string, source_size long"))
        expected = reshared(sizes)
        for r in got.collect():
            assert math.isclose(r.target, expected[r.source], rel_tol=1e-9, abs_tol=1e-9)


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(5, 300)), "en", "abcdefg"[i % 20 % 7], 1) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = balance_sources(docs, text_size(F.col("text")))
    assert got.agg(F.max("copies")).first()[0] <= 3
    for r in got.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, abs=max(20, 0.01 * r.target))
    again = balance_sources(docs.repartition(5), text_size(F.col("text")))
    assert sorted(got.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())


def test_rates_are_exponentially_tilted(spark):
    """In a source that must shrink, the share of copies falls with the document's size."""
    rows = [(i, "w " * (10 if i % 2 else 40), "en", "a" if i < 400 else "b", 1) for i in range(800)]
    got = balance_sources(spark.createDataFrame(rows, SCHEMA), text_size(F.col("text")))
    small, large = (got.filter(f"source = 'a' and size = {n}").agg(F.avg("copies")).first()[0] for n in (10, 40))
    # exp(t * 10) and exp(t * 40) with one t
    assert math.log(large) / math.log(small) == pytest.approx(4, abs=0.2)


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(random.Random(5)), clash="copies")
    got = balance_sources(docs.union(docs), text_size(F.col("text")))
    assert got.count() == 20 and got.filter("size = 0 and copies <> 1").count() == 0
    mixed = mixed_copies(docs, text_size(F.col("text")))
    assert mixed.columns == docs.columns and mixed.filter("copies <> 'kept'").count() == 0
    assert balance_sources(docs.limit(0), text_size(F.col("text"))).count() == 0
