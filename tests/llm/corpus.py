"""Small made-up corpora for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne ru sa ti vo pe du gra sto bel fin".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_texts(rng: random.Random) -> list:
    """Null, empty, blank, one word, non-ASCII, symbols only, repeated and very long texts."""
    long_text = sentence(rng, 30_000)
    return [None, "", "  \n\t ", "word", "Été çà\xa0là 漢字 😀", "*** $$$", "same text here now", "same text here now", "a\x0bb\x0cc", long_text]


def documents(spark, texts, clash: str | None = None):
    """Documents with ids from 0, a null language or source now and then, and optionally a further column."""
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", f"'kept' as {clash}") if clash else df
