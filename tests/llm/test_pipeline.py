"""The corpus pipeline on made-up documents with odd ids and column names."""

import random

import corpus_pipeline
from custodia.llm.language_model import score_texts
from tests.llm.corpus import SCHEMA, sentence

#: Columns that could clash with those of an operator, and a name with a dot.
CLASHES = ("_text", "_found", "row", "key", "text_size", "group", "a.b")


def test_stages_keep_clean_documents_whatever_their_ids_and_columns(spark, scratch_dir):
    rng = random.Random(71)
    leak, copy = sentence(rng, 60), sentence(rng, 200)
    rows = [(i, sentence(rng, 150)) for i in range(60)]
    rows += [(None, sentence(rng, 150)), (None, sentence(rng, 90) + " " + leak), (5, sentence(rng, 150)), (5, sentence(rng, 90) + " " + leak)]
    rows += [(70, copy), (71, copy), (None, copy), (80, None), (81, ""), (82, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], SCHEMA)
    for name in CLASHES:
        docs = docs.selectExpr("*", f"'kept' as `{name}`")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns[: len(columns)] == columns
        counts[name] = docs.count()
        if name == "benchmark decontamination":
            assert docs.filter(docs.text.contains(leak)).count() == 0
            assert docs.filter("doc_id = 5").count() == 2
            assert docs.filter("doc_id is null").count() >= 1
    assert counts["quality rules"] == 67
    assert counts["near duplicates"] == 65
    assert counts["benchmark decontamination"] == 63
    assert counts["sharding"] == counts["source mixing"] > 0


def test_chances_of_all_words_sum_to_one_at_most(spark):
    words = [a + b + c + d for a in "abcdef" for b in "abcdef" for c in "abcdef" for d in "abcdef"]
    docs = spark.createDataFrame([(i, w, False) for i, w in enumerate(words)] + [(-1, "", True), (-2, "unseen", True)], "doc_id long, text string, held boolean")
    scored = score_texts(docs, docs.held)
    assert scored.selectExpr("sum(pow(10, score))").first()[0] <= 1
