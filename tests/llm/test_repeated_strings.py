import random
import re
from collections import Counter

from custodia.llm import repeated_strings as module
from custodia.llm.repeated_strings import remove_repeated_strings
from tests.llm.corpus import documents, odd_texts, sentence


def plain_removal(texts):
    """Mark every string of 400 bytes that a table of all strings has twice."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def corpus(rng):
    passage = sentence(rng, 120)
    texts = odd_texts(rng)[:-1] + [sentence(rng, 200), "ab" * 700, "x" * 399, "y" * 400, "z" * 401, "é" * 450]
    for _ in range(25):
        texts.append(f"{sentence(rng, rng.randint(0, 90))} {passage} {sentence(rng, rng.randint(0, 90))}")
        words = texts[9].split()
        words[rng.randrange(200)] = "edit"
        texts.append(" ".join(words))
    return texts + texts[9:12]


def check(spark, texts):
    got = remove_repeated_strings(documents(spark, texts, clash="digest")).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain_removal(texts)


def test_same_as_brute_force(spark):
    check(spark, corpus(random.Random(21)))


def test_widely_shared_cores(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARED_WIDELY", 3)
    check(spark, corpus(random.Random(22)))


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, ["a"]).limit(0)).count() == 0


def test_texts_are_not_shuffled(spark):
    rng = random.Random(23)
    passage = sentence(rng, 120)
    kept = remove_repeated_strings(documents(spark, [f"{sentence(rng, 60)} {passage}" for _ in range(9)]))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    shuffled = re.findall(r"\) Exchange\s+Input \[\d+\]: (.*)", kept._jdf.queryExecution().explainString(mode))
    assert shuffled and not any("text" in columns for columns in shuffled)
