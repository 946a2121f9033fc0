"""Mined phrases equal those of a count of everything, however poor the sample."""

import random
import re
from collections import Counter, defaultdict

import pytest

from farebox.llm import collocations


def plain_collocations(rows, min_count=10, longest=3, covered=50, top=2000):
    found, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        kept = []
        for p, a in candidates.items():
            if p in inside and 100 * inside[p] >= covered * a:
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_texts():
    """Random word sequences with frequent and rare words, odd separators and one repeated text."""
    rng = random.Random(11)
    vocabulary = ["New", "york", "city", "de", "la", "É", "éa", "x\xa0y", "A", "b"] + [f"w{i}" for i in range(60)]
    weights = [12] * 10 + [1] * 60
    for _ in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randrange(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]) for w in words)
        yield rng.choice(["en", "en", "es", None, "und"]), text
    yield from [("en", "Once upon a time, once upon a time"), ("en", None), (None, ""), ("es", " .,\n ")] * 12


@pytest.mark.parametrize("share, top", [(0.3, 2000), (0.0001, 7)])
def test_equals_a_count_of_everything(spark, monkeypatch, share, top):
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", share)
    rows = list(made_up_texts())
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, phrase string").repartition(5)
    found = collocations.mine_collocations(docs, top=top)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, top=top)


def test_longer_phrases(spark):
    rows = list(made_up_texts())
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.mine_collocations(docs, min_count=3, longest=4)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, min_count=3, longest=4)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_texts_are_counted_in_small_batches(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, during = spark.conf.get(name), []
    count = collocations._count_phrases

    def noted(*args):
        during.append(spark.conf.get(name))
        return count(*args)

    monkeypatch.setattr(collocations, "_count_phrases", noted)
    docs = spark.createDataFrame(list(made_up_texts()), "lang string, text string")
    assert collocations.mine_collocations(docs).count() > 0
    assert set(during) == {"4m"} and spark.conf.get(name) == before
