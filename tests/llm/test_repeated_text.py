"""Removed text and merged suffixes against brute force."""

import random

import numpy as np

from farebox.llm.repeated_text import WINDOW, anchor_tables, remove_repeated_text, shared_stretches
from farebox.llm.suffix_merge import repeated_windows


def test_merged_suffixes_are_sorted():
    rng = random.Random(6)
    for shards in (1, 2, 3, 5):
        strings = [[bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(1, 20))) for _ in range(12)] for _ in range(shards)]
        packed = []
        for group in strings:
            ends = np.cumsum([len(s) for s in group])
            packed.append((np.frombuffer(b"".join(group), dtype=np.uint8), ends - [len(s) for s in group], ends))
        places, groups = repeated_windows(packed, 4)
        suffixes = [[c + 1 for c in s[i:]] + [0] for g in strings for s in g for i in range(len(s) + 1)]
        found = [suffixes[p] for p in places]
        assert found == sorted(suffixes)
        for i in range(1, len(found)):
            assert (groups[i] == groups[i - 1]) == (found[i][:4] == found[i - 1][:4])


def plain_removal(rows):
    earliest = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - WINDOW + 1):
            key = data[i : i + WINDOW]
            earliest[key] = min(doc_id, earliest.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1):
            if earliest[data[i : i + WINDOW]] < doc_id:
                gone[i : i + WINDOW] = b"\x01" * WINDOW
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g), sum(gone)))
    return sorted(out)


def test_removal_matches_brute_force(spark):
    # Made-up corpus: copies, shared passages of about the window's length, one letter again and again, and odd rows.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioučntrs") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.choice([6, 9, 10, 11, 12, 14, 40]))) for _ in range(40)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.25 else word() for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += [texts[5], texts[5] + "x", "y" + texts[7], "a" * 49, "a" * 50, "a" * 400, "ba" * 90, "a" * 51, "", None, "  "]
    rows = list(zip(rng.sample(range(10**9), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    found = remove_repeated_text(docs).collect()
    actual = sorted((r.doc_id, r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in found)
    assert actual == plain_removal(rows)
    assert all(a.end < b.start for r in found for a, b in zip(r.removed, r.removed[1:]))


def test_odd_rows(spark):
    text = "an invented sentence that is longer than the fifty bytes a repeat needs"
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text)], "doc_id long, text string")
    found = {(r.doc_id, len(r.kept)) for r in remove_repeated_text(docs).collect()}
    assert found == {(2, len(text)), (None, len(text)), (3, 0)}
    assert remove_repeated_text(docs.limit(0)).count() == 0


def test_texts_are_moved_only_where_surroundings_differ(spark):
    # Made-up words: one text twice, one passage in two different texts, and many texts that share nothing.
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    copied, passage = words(60), words(12)
    texts = [copied, copied, f"{words(20)} {passage} {words(20)}", f"{words(20)} {passage} {words(20)}", *(words(100) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    tables = spark.sparkContext.broadcast(anchor_tables(docs))
    found = shared_stretches(docs, tables, distinct=True).collect()
    assert {r.low for r in found} <= {0, 1, 2, 3}
    assert all(r.content is None for r in found if r.low < 2)
    assert any(r.content is not None for r in found if r.low >= 2)
    # Marks are spread over the whole table.
    marked = np.flatnonzero(tables.value[0])
    assert marked.min() < len(tables.value[0]) / 4 and marked.max() > len(tables.value[0]) * 3 / 4
