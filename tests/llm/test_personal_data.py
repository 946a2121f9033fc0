"""Fixed formats against plain Python, and identifiers found by their surroundings.

All addresses, card and phone numbers here are made up for the tests.
"""

import random
import re

from farebox.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(number) <= 19 and luhn(number),
                "phone": 10 <= len(number) <= 15,
            }[kind]
            if valid:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def test_formats_match_plain_python(spark):
    rng = random.Random(9)
    parts = ["a.b+c@d-e.f.gh", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.4", "4532 0151 1283 0366", "4532015112830366", "4532-0151--1283", "+1 (555) 010-9999", "+1 (555) 010-9999 )", "+", "é", "🙂", " ", "\n", "7", "-", ".", "word"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "é "]) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "1 " * 30_000, "9" * 50_000, "a" * 50_000 + "@b.c", "1." * 20_000, "x@" + "a." * 20_000 + "a", texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    for row in find_personal_data(docs).collect():
        assert [tuple(s) for s in row.base] == plain_spans(texts[row.doc_id]), texts[row.doc_id]
        assert {tuple(s) for s in row.base} <= {tuple(s) for s in row.spans}


def test_patterns_find_unseen_identifiers(spark):
    rng = random.Random(2)
    number = lambda: f"+1 555 010 {rng.randint(1000, 9999)}"
    rows = [(i, f"Some words. Please call {number()} today, order {rng.randint(10**6, 10**7)} is ready.") for i in range(60)]
    rows += [(100, "Now please call 5550104242 soon."), (101, "The order 5550104242 came."), (None, "please call 5550104243"), (None, None)]
    found = {r.doc_id if r.doc_id is not None else -len(r.spans): r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[100].spans] == [("phone", 16, 26)] and found[100].base == []
    assert found[101].spans == [] and len(found[-1].spans) == 1 and found[0].spans is not None
    assert all(found[i].spans == found[i].base for i in range(60))
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_patterns_find_usual_written_forms(spark):
    rng = random.Random(3)
    rows = [(i, f"Please call +1 555 010 {rng.randint(1000, 9999)} today or write to user{i}@mail.example now.") for i in range(60)]
    forms = ["555 010 4242", "(555) 010-4242", "(555)010 4242", "555-010-4242", "5550104242", "01 55 50 10 42"]
    rows += [(100 + i, f"Now please call {form} soon.") for i, form in enumerate(forms)]
    rows += [(200, "Just write to jane.doe@intranet."), (201, "please call 5550104242 24 times"), (202, "please call 12 people")]
    rows += [(300, "1 " * 30_000 + "a"), (301, "12 34-" * 10_000 + "a"), (302, "a." * 30_000), (303, "@" * 30_000)]
    texts = dict(rows)
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id BETWEEN 100 AND 299").collect()
    marked = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    expected = {100 + i: [("phone", form)] for i, form in enumerate(forms)}
    assert marked == expected | {200: [("email", "jane.doe@intranet")], 201: [("phone", "5550104242")], 202: []}
