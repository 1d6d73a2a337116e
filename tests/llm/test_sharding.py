import random
from collections import Counter

from custodia.llm.sharding import interleave_shards
from tests.llm.corpus import SCHEMA, documents, odd_texts, sentence


def test_shards_match_the_mixture(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 3), "en", "big" if i % 3 else f"s{i % 4}", 1) for i in range(1003)]
    got = interleave_shards(spark.createDataFrame(rows, SCHEMA), shards=10).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    totals = Counter(r.source for r in got)
    for (source, _), n in Counter((r.source, r.shard) for r in got).items():
        assert abs(n - totals[source] / 10) <= 2
    assert sorted(r.doc_id for r in got) == list(range(1003))


def test_order_is_shuffled_and_repeatable(spark):
    docs = documents(spark, [str(i) for i in range(200)])
    first = {r.doc_id: (r.shard, r.slot) for r in interleave_shards(docs, 4).collect()}
    again = {r.doc_id: (r.shard, r.slot) for r in interleave_shards(docs.repartition(7), 4).collect()}
    assert first == again
    assert first != {r.doc_id: (r.shard, r.slot) for r in interleave_shards(docs, 4, seed=8).collect()}


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(random.Random(2)), clash="slot")
    doubled = docs.union(docs)
    got = interleave_shards(doubled, shards=3)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert got.count() == 20 and got.select("shard", "slot").distinct().count() == 20
    assert interleave_shards(docs.limit(0)).count() == 0
    # More shards than rows: the rest stay empty.
    assert interleave_shards(docs, shards=50).select("slot").distinct().collect()[0].slot == 0
