"""Exact copies against a plain grouping of the normalised texts."""

import hashlib
import re
from collections import defaultdict

from farebox.llm.exact_dedup import drop_exact_copies, find_exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=str)


def test_copies_match_plain_grouping(spark):
    # Made-up rows: nulls, empty texts, white space variants, repeated rows and a large group of copies.
    rows = [(9, None), (8, ""), (7, "a b"), (3, "a \n\tb"), (4, "a b "), (4, "a b "), (None, "a b"), (None, "z"), (5, "a\xa0b"), (6, "é" * 50_000)]
    rows += [(100 + i, "same  text" if i % 2 else "same text") for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, content string")
    assert sorted(map(tuple, find_exact_copies(docs).collect()), key=str) == expected(rows)
    assert find_exact_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (2, "a ", "t"), (None, None, "u"), (None, "", "v"), (3, "b", None)], "doc_id long, text string, text_sha256 string")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect() if r.doc_id) == [(1, "a"), (2, "a "), (3, "b")]
    assert kept.count() == 4
