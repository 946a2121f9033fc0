"""Accuracy on held-out texts of invented languages, and odd texts."""

import random

from farebox.llm import language_id

# Made-up languages: two share most syllables, two others share theirs.
SYLLABLES = {"aa": "the ing and for er", "ab": "the ing ont for est", "ba": "que éau ción ment la", "bb": "que éau llo ment ez"}


def text(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = [(i, lang, text(rng, lang, rng.randint(20, 80))) for i in range(600) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.fit(docs.where("doc_id % 3 > 0"))
    assert sorted(model.families) == [["aa", "ab"], ["ba", "bb"]]
    found = language_id.identify(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, lang, text(rng, lang, 30), None) for i in range(20) for lang in SYLLABLES]
    # Made-up odd rows: null, empty, no letter, one letter, very long, and a language column that is null.
    odd = [(1, None, None, "x"), (2, None, "", "x"), (3, None, "12 - 34", "x"), (4, None, "é", "x"), (5, None, "theing " * 60_000, "x"), (5, None, "theing " * 60_000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, score string")
    model = language_id.fit(docs)
    found = language_id.identify(docs.where("lang IS NULL"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and [r.score for r in found[:3]] == [0, 0, 0]
    assert all(r.lang_pred in SYLLABLES for r in found[3:]) and len(found) == 6
    assert language_id.identify(docs.limit(0), model).count() == 0
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
