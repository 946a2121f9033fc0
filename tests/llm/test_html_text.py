"""Main text of invented pages, and the cut against brute force."""

import random
from itertools import product

from farebox.llm.html_text import extract_main_text, main_text, minimum_cut


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        scores = [rng.choice([-3, -1.5, -0.5, 0.25, 1, 2.5]) for _ in range(n)]
        ties = {(i, j): rng.choice([0.5, 1, 2]) for j in range(n) for i in range(j) if rng.random() < 0.6}
        cost = lambda labels: sum(abs(s) for s, c in zip(scores, labels) if (s > 0) != c) + sum(w for (i, j), w in ties.items() if labels[i] != labels[j])
        assert abs(cost(minimum_cut(scores, ties)) - min(map(cost, product([False, True], repeat=n)))) < 1e-6


LONG = "This is a long invented sentence that stands for the content of the page, and it goes on for a while. "


def test_pages():
    page = (
        "<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
        "<div class='ad box'>Buy this</div><article><h1>One &amp;  two</h1><p>First\n <b>bold</b>&nbsp;text<br><p>Second &lt;b&gt;"
        "<!-- <p>hidden --><div class=\"comments\"><p>I disagree</div><form>Mail <input></form><p>Ok.</article><footer>&copy; me</footer></body></html>"
    )
    assert main_text(page) == "One & two\nFirst bold text\nSecond <b>\nOk."
    plain = f"<body><div id=menu><a href=a>A</a> <a href=b>B</a></div><div><p>{LONG * 2}<p>Short.<p>{LONG * 2}</div><div class=footer>{LONG}</div>"
    assert main_text(plain) == f"{(LONG * 2).strip()}\nShort.\n{(LONG * 2).strip()}"
    assert main_text("<article>cut off <p>in a <b") == "cut off\nin a <b"
    assert main_text("<script>x") == main_text(None) == main_text("") == ""


def test_articles_in_marked_elements_are_content():
    article = f"<article class='post category-social'><p>{LONG}</article>"
    text = LONG.strip()
    assert main_text(f"<body class='home has-sidebar sidebar'>{article}</body>") == text
    assert main_text(f"<div class='content with-ads'><p>{LONG * 2}</div>") == (LONG * 2).strip()
    assert main_text(f"<div id=search-page><p>Before.</p>{article}</div><div class=sidebar>{LONG}</div>").endswith(text)
    assert main_text(f"<form>{article}</form>") == text
    assert main_text(f"{article}<div id=comments><article class=comment-body>{LONG}</article></div>") == text
    assert main_text(f"{article}<aside><article>{LONG}</article></aside>") == text


def test_head_may_be_left_open():
    article = f"<article>{LONG}</article>"
    for page in (f"<head><title>T</title><meta a=b><body>{article}", f"<head><noscript><link a=b><body>{article}", f"<head><style>p</style>{article}"):
        assert main_text(page) == LONG.strip()
    assert main_text("<head><title>T</title></head><article>a</article>") == "a"


def test_all_pages_come_back(spark):
    # Made-up pages: null, empty, repeated and very long ones, and a column that the result replaces.
    rows = [(1, None, "x"), (2, "", "x"), (None, f"<main>{'<p>a b' * 40_000}</main>", None), (4, "<main>a</main>", "x"), (4, "<main>a</main>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted((r.page_id or 0, len(r.text)) for r in found.collect()) == [(0, 4 * 40_000 - 1), (1, 0), (2, 0), (4, 1), (4, 1)]
    assert extract_main_text(pages.limit(0)).count() == 0
