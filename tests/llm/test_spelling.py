import random

import numpy as np

from custodia.llm import spelling
from custodia.llm.spelling import WordIndex, count_words, document_variants, near_pairs, spelling_variants
from tests.llm.corpus import documents, odd_texts


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(rng, letters, number, longest=10):
    return sorted({"".join(rng.choices(letters, k=rng.randint(6, longest))) for _ in range(number)})


def test_index_finds_one_difference_before_an_exact_end():
    rng = random.Random(51)
    words = made_up_words(rng, "abé", 300, 8)
    asked = words[::2] + ["zzzzzz", "abababz"]
    half = np.array([len(w) // 2 for w in asked])
    a, b = WordIndex(words).near(asked, half)
    found = {(asked[i], words[j]) for i, j in zip(a, b)}
    expected = {(v, w) for v in asked for w in words if one_apart(v, w) and w.endswith(v[len(v) // 2 :])}
    assert expected <= found and all(one_apart(v, w) for v, w in found)


def test_pairs_equal_brute_force(spark, monkeypatch):
    rng = random.Random(52)
    words = made_up_words(rng, "abc", 400) + ["abcabc" + x + y for x in "defgh" for y in "klmno"]
    words = sorted(set(words))
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    expected = {(v, w, i + 1) for v in words for i, w in enumerate(words) if one_apart(v, w)}
    for size in (8192, 16):  # the small size splits common halves
        monkeypatch.setattr(spelling, "INDEX_WORDS", size)
        assert {tuple(r) for r in near_pairs(table).collect()} == expected


def test_forms_and_roots(spark):
    counts = {"letter": 500, "leter": 20, "leters": 4, "lettes": 100, "lettre": 3, "better": 500, "bettor": 100, "bettors": 9, "aloneé": 7}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert got["leters"] == ("leter", "letter", 4, 1, 20)
    for word, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_apart(word, v))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        root = word
        while root in got and got[root][0]:
            root = got[root][0]
        assert got[word] == (form, root, n, len(near), counts[form] if form else None)


def test_words_of_texts(spark):
    texts = odd_texts(random.Random(53)) + ["Letters, LETTERS\nletters x-lettersÉ Études short"]
    docs = documents(spark, texts, clash="word")
    got = {r.word: r.n for r in count_words(docs.filter("doc_id = 10")).collect()}
    assert got == {"letters": 3, "lettersÉ": 1, "Études": 1}
    assert count_words(docs).count() > 100
    assert document_variants(docs.limit(0)).count() == 0
