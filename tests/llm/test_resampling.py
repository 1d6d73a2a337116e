import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from custodia.llm.resampling import resample_documents, resample_towards
from custodia.sources.tables import read_table
from tests.llm.corpus import documents, odd_texts, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def features(text, longest, buckets):
    words = WORD.findall((text or "").translate(UPPER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % buckets for r in runs]


def plain_resampling(rows, targets, longest, buckets=10_000, least=20, percent=10):
    """The same draw from whole texts, without lines."""
    found = [(i, *features(t, longest, buckets)) for i, t in rows]
    s, t = Counter(), Counter()
    for _, _, f in found:
        s.update(f)
    for text in targets:
        t.update(features(text, longest, buckets)[1])
    top, low = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * top / ((s[b] + 1) * low))) for b in range(buckets)]
    scored = []
    for i, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    order = sorted((r for r in scored if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = order[: percent * len(order) // 100]
    out = Counter((r[:4], None) for r in scored)
    for rank, r in enumerate(drawn, 1):
        out[r[:4], None] -= 1
        out[r[:4], rank] += 1
    return +out


def as_counts(df):
    return Counter((tuple(r)[:4], r["rank"]) for r in df.collect())


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_a_draw_from_whole_texts(spark, longest):
    rng = random.Random(31)
    lines = [sentence(rng, n) for n in (0, 1, 2, 3, 5, 9, 9, 14)] + ["", " . ", "A-b c", "É été 漢字"]
    texts = odd_texts(rng) + ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]
    targets = ["\n".join(rng.choices(lines[:4], k=9)) for _ in range(5)] + [None]
    docs = documents(spark, texts, clash="digest")
    docs = docs.union(docs.filter("doc_id in (20, 21)")).union(docs.filter("doc_id = 30").selectExpr("null", "text", "lang", "source", "n_chars", "digest"))
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = resample_towards(docs.repartition(4), target, longest=longest, percent=30)
    assert as_counts(got) == plain_resampling(rows, targets, longest, percent=30)


def test_empty_tables(spark):
    docs = documents(spark, ["some words here"])
    assert resample_towards(docs.limit(0), docs).count() == 0
    assert resample_towards(docs, docs.limit(0)).count() == 1


def test_stored_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    targets = [r.text for r in read_table(spark, sf0001, "benchmark").collect()]
    assert as_counts(resample_documents(spark, sf0001)) == plain_resampling(rows, targets, 1)
