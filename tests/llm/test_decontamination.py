import random
import re

from custodia.llm.decontamination import find_contained, item_sketches, without_benchmark
from tests.llm.corpus import documents, odd_texts, sentence


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 100)), "item_id long, text string")


def test_same_pairs_as_brute_force(spark):
    rng = random.Random(6)
    benchmark = [sentence(rng, rng.randint(5, 60)) for _ in range(30)] + ["one two", "", None]
    texts = []
    for i in range(120):
        words = benchmark[i % 30].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = "changed"
        passage = ", ".join(words).upper() if i % 2 else " ".join(words)
        texts.append(sentence(rng, rng.randint(0, 400)) + " " + passage + "\n" + sentence(rng, rng.randint(0, 400)))
    texts += ["One, two!", "one two three"]
    expected = {}
    for d, text in enumerate(texts):
        for b, item in enumerate(benchmark, 100):
            if (s := shingles(item)) and len(s & shingles(text)) / len(s) >= 0.8:
                expected[d, b] = len(s & shingles(text)) / len(s)
    got = {(r.doc_id, r.item_id): r.containment for r in find_contained(documents(spark, texts), items(spark, benchmark)).collect()}
    assert got == expected and len(got) > 40


def test_sketch_is_longer_than_what_may_lack(spark):
    rng = random.Random(7)
    texts = [sentence(rng, n) for n in range(5, 90, 7)]
    lengths = {r["item"]: r["count"] for r in item_sketches(items(spark, texts), 0.8).groupBy("item").count().collect()}
    for i, text in enumerate(texts, 100):
        assert 0.2 * len(shingles(text)) < lengths[i] <= len(shingles(text))


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(random.Random(8)), clash="containment")
    benchmark = items(spark, ["same text here now", None, ""])
    assert {r.doc_id for r in find_contained(docs.union(docs), benchmark).collect()} == {6, 7}
    assert without_benchmark(docs, benchmark).count() == 8
    assert without_benchmark(docs, benchmark).columns == docs.columns
    assert find_contained(docs.limit(0), benchmark).count() == 0 == find_contained(docs, benchmark.limit(0)).count()
