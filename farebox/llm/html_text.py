"""The main text of web pages, by a minimum cut between content and boilerplate.

A page's text falls into blocks. A scorer turns each block's place in the page
and its words into a cost for calling it boilerplate and one for calling it
content. These are the capacities of edges to two terminals; neighbouring
blocks are joined by edges that are stronger the closer the blocks are in the
document tree. The minimum cut labels all blocks of a page at once, so a short
paragraph follows the text around it and a long advert does not.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.text_arrays import slices

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose text is never shown as part of the page.
UNSEEN = frozenset("script style noscript template head title svg math iframe object select textarea button".split())
#: Elements that run within a line of text; any other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around a page's content, and elements beside it.
CONTENT, BESIDE = frozenset(("article", "main")), frozenset("nav header footer aside menu dialog".split())
#: Words in class, id or role that mark something beside the content.
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie consent notice nav navigation menu breadcrumb breadcrumbs "
    "header footer sidebar side aside widget related recommended share social comment comments reply replies disqus "
    "newsletter subscribe signup login popup modal pagination complementary contentinfo search".split()
)
#: First words of class names that tell what a page has, not what an element is.
TRAITS = frozenset("has with no without".split())
#: Elements that can stand in a page's head; any other ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head".split())

SMOOTHNESS = 1.0


def stands_beside(name: str, attributes: str | None) -> bool:
    """Do an element's class, id or role mark it as something beside the content?"""
    if not attributes or name in ("html", "body", "main"):
        return False
    for m in NAMES.finditer(attributes):
        for word in (m[1] or m[2] or m[3] or "").lower().split():
            parts = re.split("[_-]+", word)
            # Articles also carry the names of their topics, such as "category-social".
            if parts[0] not in TRAITS and not BESIDE_WORDS.isdisjoint(parts[:1] if name == "article" else parts):
                return True
    return False


def page_blocks(html: str) -> list[tuple[str, float, tuple]]:
    """A page's blocks in order: text, score (positive: content) and path in the tree.

    Unclosed and stray end tags are tolerated: an end tag closes the nearest
    open element of its name, if there is one. Forms and elements with a name
    that marks them as boilerplate are none if they hold an article or main.
    """
    blocks, pieces, linked = [], [], 0
    path: list[tuple[str, int, bool, bool, bool]] = []  # name, number, unseen, beside, content
    position, number = 0, 0
    marked: set[int] = set()  # elements that are boilerplate unless they hold an article

    def state():
        return path[-1][2:] if path else (False, False, False)

    def close_block():
        nonlocal pieces, linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            _, beside, content = state()
            letters = len(text)
            score = 6.0 if content else min(letters / 60, 2.5) - 1 - 3 * linked / letters
            blocks.append((text, -8.0 if beside else score, tuple(p[1] for p in path)))
        pieces, linked = [], 0

    def take(text):
        nonlocal linked
        if path and path[-1][0] == "head" and text.strip():
            path.pop()
        if text and not state()[0]:
            pieces.append(text)
            if any(p[0] == "a" for p in path[-3:]):
                linked += len(text)

    while True:
        found = TOKEN.search(html, position)
        take(html[position : found.start() if found else len(html)])
        if not found:
            break
        position = found.end()
        end, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if end:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == name:
                    del path[depth:]
                    break
            continue
        if name == "p" and path and path[-1][0] == "p":
            path.pop()
        if name not in IN_HEAD:
            heads = [depth for depth, p in enumerate(path) if p[0] == "head"] if name == "body" else []
            if heads:
                del path[heads[0] :]
            elif path and path[-1][0] == "head":
                path.pop()
        if name in VOID:
            continue
        number += 1
        unseen, beside, content = state()
        if name == "form" or stands_beside(name, attributes):
            marked.add(number)
        elif name in CONTENT and not unseen and not beside:
            marked.difference_update(p[1] for p in path)
        path.append((name, number, unseen or name in UNSEEN, beside or name in BESIDE, content or name in CONTENT))
        if name in ("script", "style", "textarea", "title"):
            finish = re.compile(rf"</{name}\s*>", re.I).search(html, position)
            position = finish.end() if finish else len(html)
            path.pop()
    close_block()
    return [(text, score if marked.isdisjoint(place) else -8.0, place) for text, score, place in blocks]


def tie(a: tuple, b: tuple) -> float:
    """Strength between two blocks: less with each tree step between them."""
    shared = 0
    for x, y in zip(a, b):
        if x != y:
            break
        shared += 1
    return SMOOTHNESS / max(1, len(a) + len(b) - 2 * shared)


def minimum_cut(scores: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (True: content) with the least sum of overruled scores and cut ties."""
    around: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), strength in ties.items():
        around[a][b] = around[a].get(b, 0) + strength
        around[b][a] = around[b].get(a, 0) + strength
    scores, label = list(scores), [None] * len(scores)
    # A block whose score outweighs all its ties keeps its side in any minimum cut.
    sure = deque(range(len(scores)))
    while sure:
        i = sure.popleft()
        if label[i] is None and abs(scores[i]) >= sum(around[i].values()):
            label[i] = scores[i] > 0
            for j, strength in around[i].items():
                scores[j] += strength if label[i] else -strength
                del around[j][i]
                sure.append(j)
            around[i] = {}
    rest = [i for i, known in enumerate(label) if known is None]
    if rest:
        reached = residual_side(rest, scores, around)
        for i in rest:
            label[i] = i in reached
    return label


def residual_side(nodes: list[int], scores: list[float], around: list[dict[int, float]]) -> set[int]:
    """Nodes still reachable from the content terminal after a maximum flow."""
    room = {i: {**around[i]} for i in nodes}
    room["content"], room["other"] = {}, {}
    for i in nodes:
        source, sink = ("content", i) if scores[i] > 0 else (i, "other")
        room[source][sink] = abs(scores[i])
        room[sink].setdefault(source, 0.0)
    while True:
        came, queue = {"content": None}, deque(["content"])
        while queue and "other" not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if "other" not in came:
            return set(came)
        steps, j = [], "other"
        while came[j] is not None:
            steps.append((came[j], j))
            j = came[j]
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line; empty if there are none."""
    blocks = page_blocks(html or "")
    ties: dict[tuple[int, int], float] = {}
    last_child: dict[int, int] = {}
    for i, (_, _, path) in enumerate(blocks):
        parent = path[-2] if len(path) > 1 else 0
        for j in {i - 1, last_child.get(parent, i - 1)} if i else ():
            ties[j, i] = tie(blocks[j][2], path)
        last_child[parent] = i
    labels = minimum_cut([score for _, score, _ in blocks], ties)
    return "\n".join(text for (text, _, _), content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` instead of the html; a column of that name is replaced.

    Null and empty pages and pages without content have an empty text.
    """
    rest = [c for c in pages.columns if c not in (html_column, "text")]
    pages = pages.select(*rest, pages[html_column].alias("_html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields[:-1])

    def extract(batches):
        for batch in batches:
            for part in slices(batch, "_html"):
                texts = pa.array(map(main_text, part.column("_html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*rest, "text"])

    return pages.mapInArrow(extract, f"{schema}, text string" if schema else "text string")
