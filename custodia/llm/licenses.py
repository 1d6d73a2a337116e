"""Find licence texts and notices by a positional index of rare words.

The index maps words of the licence templates to their places there. Every
template is looked up by its own places with the rarest words in the corpus, so
licences in one file don't compete. Each place gives the position at which the
template would start in the file; where several rare words agree on a start, the
template is compared word by word. It counts only if its mandatory key phrase
stands there too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.tables import read_table

#: Phrases that name a licence wherever they stand, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices and opening passages: label, mandatory key phrase, text.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "under the mit license", "released under the mit license"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0"),
    ("gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "under cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc", "under cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "under cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
)

#: Rare words that must agree on a start.
AGREEING = 2
#: Least share of a template's words at their places.
LEAST_SCORE = 0.7

RESULT = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")

#: Lower-cases ASCII letters and turns all other ASCII but digits into blanks.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every position where the phrase's words stand one after another."""
    last, places, at = phrase[-1], [], len(phrase) - 2
    while True:
        try:
            at = words.index(last, at + 1)
        except ValueError:
            return places
        start = at - len(phrase) + 1
        if words[start : at + 1] == phrase:
            places.append(start)


class LicenseIndex:
    """Postings of each template's rarest words.

    A template has so many places in the index that AGREEING of them match
    wherever LEAST_SCORE of its words do. No such stretch is missed.
    """

    def __init__(self, rarity: dict[bytes, float], templates=TEMPLATES):
        self.templates = [(label, key.encode().split(), text.encode().split()) for label, key, text in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, (_, _, text) in enumerate(self.templates):
            must_match = sum(matched / len(text) < LEAST_SCORE for matched in range(len(text)))
            rarest = sorted(range(len(text)), key=lambda p: (-rarity.get(text[p], math.inf), p))
            for position in rarest[: len(text) - must_match + AGREEING]:
                self.postings[text[position]].append((t, position))

    def find(self, words: list[bytes], present: set[bytes]) -> tuple[set[str], float]:
        """Labels of the licences in a file, and the share of words that the best one matches."""
        wanted = {t for t, (_, key, _) in enumerate(self.templates) if present.issuperset(key) and phrase_places(words, key)}
        if not wanted:
            return set(), 0.0
        starts: Counter[tuple[int, int]] = Counter()
        for word in self.postings.keys() & present:
            if places := [(t, p) for t, p in self.postings[word] if t in wanted]:
                for at in phrase_places(words, [word]):
                    starts.update((t, at - p) for t, p in places)
        labels, best = set(), 0.0
        for (t, start), votes in starts.items():
            if votes < AGREEING:
                continue
            label, key, text = self.templates[t]
            stretch = words[max(start, 0) : start + len(text)]
            matched = sum(a == b for a, b in zip(stretch, text[max(-start, 0) :]))
            score = matched / len(text)
            if score >= LEAST_SCORE and phrase_places(stretch, key):
                labels.add(label)
                best = max(best, score)
        return labels, best


def word_rarity(docs: DataFrame, text_col: str = "text") -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of every template word."""
    vocabulary = {w.encode() for _, _, text in TEMPLATES for w in text.split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch[text_col]:
                seen[b""] += 1
                seen.update(vocabulary & set(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    found = {bytes(word): n for word, n in counts}  # a row for each template word at most
    total = found.pop(b"", 0)
    return {w: math.log((total + 1) / (n + 1)) for w, n in found.items()}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its words, named licences and found licences.

    n_base counts the places of the phrases in NAMES, and first_word and
    last_word are the smallest and largest word position among them. `labels`
    adds the licences found by the index to base_labels. `score` is the share of
    words that the best-matching template has in place, 0 without one. A null or
    empty text has no words and no labels. Repeated rows are scanned alike.
    """
    rarity = word_rarity(docs, text_col)
    names = [(phrase.encode().split(), label) for phrase, label in NAMES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(rarity)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text.as_py())
                present = set(words)
                places, base = [], set()
                for phrase, label in names:
                    if present.issuperset(phrase) and (found := phrase_places(words, phrase)):
                        places += found
                        base.add(label)
                labels, score = index.find(words, present)
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch["id"], *[pa.array(c, t) for c, t in zip(columns, types)]], names=["id", *RESULT])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every stored document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
