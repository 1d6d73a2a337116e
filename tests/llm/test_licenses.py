import random

from custodia.llm.licenses import TEMPLATES, scan_licenses
from tests.llm.corpus import documents, odd_texts, sentence


def test_templates_are_found_in_prose(spark):
    rng = random.Random(27)
    texts = [f"{sentence(rng, rng.randint(0, 300))}\n{text.capitalize()}.\n{sentence(rng, 50)}" for _, _, text in TEMPLATES]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, (label, _, _) in enumerate(TEMPLATES):
        assert label in got[i].labels.split(",") and got[i].score == 1


def test_licences_in_one_file_do_not_hide_each_other(spark):
    rng = random.Random(31)
    everything = "\n".join(f"{text}\n{sentence(rng, 20)}" for _, _, text in TEMPLATES)
    mit = TEMPLATES[0][2]
    notices = {label: text for label, _, text in TEMPLATES if label.startswith("cc-")}
    texts = [everything, *[f"{mit}\n{notice}" for notice in notices.values()]]
    # Many texts with the words of the short notices make these words common.
    texts += ["licensed under cc by nc sa 4 0"] * 20
    got = [set(r.labels.split(",")) for r in sorted(scan_licenses(documents(spark, texts)).collect())]
    assert got[0] == {label for label, _, _ in TEMPLATES}
    assert got[1 : 1 + len(notices)] == [{"mit", label} for label in notices]


def test_changed_words_do_not_hide_a_licence(spark):
    label, key, text = next(t for t in TEMPLATES if t[0] == "isc")
    words, fixed = text.split(), len(key.split())
    changed = int(len(words) * 0.3)
    # The changed words still stand in the file, but elsewhere.
    moved = words[:fixed] + ["other"] * changed + words[fixed + changed :] + words[fixed : fixed + changed]
    assert scan_licenses(documents(spark, [" ".join(moved)])).first().labels == label


def test_named_phrases_and_odd_rows(spark):
    texts = odd_texts(random.Random(28)) + ["MIT-License, mit license; the mit licensed", "mit\nlicense mit license", "general public license", "an APACHE license and a general public license"]
    got = [tuple(r) for r in sorted(scan_licenses(documents(spark, texts, clash="labels")).collect())]
    assert got[0][1:] == (0, 0, None, None, "", "", 0.0) == got[1][1:]
    # A no-break space isn't ASCII, so it belongs to a word.
    assert got[4][1] == 4 and got[9][1] == 30_000
    assert [r[1:6] for r in got[10:]] == [(7, 2, 0, 2, "mit"), (4, 2, 0, 2, "mit"), (2, 0, None, None, ""), (8, 2, 1, 5, "apache,gpl")]
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_key_phrase_is_mandatory(spark):
    text = dict((label, text) for label, _, text in TEMPLATES)["bsd"].replace("binary forms", "printed forms")
    assert scan_licenses(documents(spark, [text])).first().labels == ""
