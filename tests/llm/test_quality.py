import random
import re
from collections import Counter

import pytest

from custodia.llm.quality import chi_square_4, chi_square_4_quantile, judge, keep_clean, text_statistics
from tests.llm.corpus import SCHEMA, documents, odd_texts, sentence


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rng = random.Random(12)
    texts = odd_texts(rng) + ["a b c a b c a b c d", "x\nx\n \n \ny\nx", " lead and trail ", "a a a a a"]
    texts += [" ".join(rng.choices("abc", k=n)) + "\n" + sentence(rng, 4) for n in (1, 5, 30, 200)]
    rows = text_statistics(documents(spark, texts, clash="n_words")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.row.text)


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(13)
    clean = [sentence(rng, rng.randint(60, 400)) for _ in range(300)]
    junk = [" | ".join(sentence(rng, 60).split()) for _ in range(80)]
    rows = [(i, t, "en", f"s{i % 3}", 1) for i, t in enumerate(clean + junk)]
    kept = {r.doc_id for r in keep_clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(300))


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(random.Random(14)), clash="kept")
    judged = judge(text_statistics(docs.union(docs)), ["lang", "source"])
    assert judged.count() == 20 and judged.filter("kept is null or base_failed is null").count() == 0
    assert [r.doc_id for r in keep_clean(docs).collect()] == [9] and keep_clean(docs).columns == docs.columns
    assert keep_clean(docs.limit(0)).count() == 0


def test_chi_square():
    assert chi_square_4(9.487729) == pytest.approx(0.95, abs=1e-6)
    assert chi_square_4_quantile(0.05) == pytest.approx(9.487729, abs=1e-5)
