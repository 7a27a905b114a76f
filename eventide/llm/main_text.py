"""The main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks. A small classifier turns each block's surroundings, links
and length into a cost for calling it content or boilerplate. Neighbouring blocks, and blocks in
the same container, pay for being labelled apart. The cheapest labelling of all blocks together
is a minimum cut between a source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
#: Of the hidden elements, only svg and math can close themselves.
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<(?P<hidden>{_HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements inside a line of text; every other element starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group when they start.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("ul ol dl table article section div main body aside nav header footer form".split())

#: What an element says about the text inside it, in favour of content.
TAG_EVIDENCE = {"article": 5.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0,
                "dialog": -9.0, "head": -20.0}
#: The same for words in class, id and role.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus dialog footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promoted recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story text".split())
#: Names such as ``has-sidebar`` describe a page's layout, not the element's own text.
_LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_]+[a-z]+")
#: Costs of labelling neighbours apart: next to each other on the page, and in one container.
ADJACENT, SAME_CONTAINER = 1.0, 1.0


def _evidence(name: str, attributes: str, in_article: bool) -> tuple[float, float]:
    """What an element says about its text, and what it says if it wraps the page's content."""
    weight = TAG_EVIDENCE.get(name, 0.0)
    if name == "header" and not in_article:
        weight = -9.0
    wrapping = 0.0 if name == "form" else weight
    if attributes:
        words = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", _LAYOUT.sub(" ", "".join(found).lower()))}
        if words & CONTENT_WORDS:
            wrapping += 2.0
        if words & BOILERPLATE_WORDS:
            weight -= 9.0
        elif words & CONTENT_WORDS:
            weight += 2.0
    return weight, wrapping


def _inherited(elements: list[tuple[str, int, float, float]], sizes: list[int]) -> list[float]:
    """Per element, the evidence of itself and all around it.

    ``elements`` has each one's name, parent and evidence, parents first; ``sizes`` the characters right inside it.
    Boilerplate evidence counts, however much text it covers, unless the element is a mere wrapper: it lies around the
    page's article, is a form around the headline, or its article has no text besides.
    """
    whole, free = list(sizes), list(sizes)  # All text inside, and the part of it outside of inner boilerplate.
    headed = [name == "h1" for name, *_ in elements]
    lifted = [name in ("html", "body") for name, *_ in elements]
    marked = [weight < 0 for _, _, weight, _ in elements]
    for i in range(len(elements) - 1, 0, -1):
        name, parent, *_ = elements[i]
        lifted[i] |= name == "form" and headed[i]
        marked[i] &= not lifted[i]
        whole[parent] += whole[i]
        headed[parent] |= headed[i]
        free[parent] += 0 if marked[i] else free[i]
    covered = list(marked)
    for i, (_, parent, _, _) in enumerate(elements):
        covered[i] |= covered[parent]
    # The article has the page's headline, or else lies outside of all boilerplate; of several, it is the longest.
    article = max((i for i, (name, _, weight, _) in enumerate(elements) if name in ("article", "main") and weight > 0),
                  key=lambda i: (headed[i], not covered[i], whole[i]), default=0)
    if covered[article] and not headed[article] and free[0]:
        article = 0
    at = article
    while at:
        at = elements[at][1]
        lifted[at] = True
    # Outermost boilerplate within the article, or within other boilerplate, that may be a wrapper after all.
    around, wrappers = [0] * len(elements), {}
    for i, (name, parent, _, wrapping) in enumerate(elements):
        around[i] = i if marked[i] or i == article else around[parent]
        if i and marked[i] and (name == "form" or wrapping > 0):
            wrappers[around[parent]] = max(wrappers.get(around[parent], i), i, key=whole.__getitem__)
    at = article
    while not free[at] and at in wrappers:
        at = wrappers[at]
        lifted[at] = True
    total = [0.0] * len(elements)
    for i, (_, parent, weight, wrapping) in enumerate(elements):
        total[i] = (total[parent] if i else 0.0) + (wrapping if lifted[i] else weight)
    return total


def text_blocks(html: str) -> list[tuple[str, float, int]]:
    """The page's blocks in order: text, evidence for content, and the number of its container."""
    blocks: list[tuple[str, float, int, int]] = []
    elements, sizes = [("", 0, 0.0, 0.0)], [0]
    # Open elements: name, place in ``elements``, container, whether an article is around, whether a link is.
    stack = [("", 0, 0, False, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, containers, at = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            length = len(text)
            own = 0.5 + min(2.0, length / 80) - 4.0 * min(1.0, linked / length)
            blocks.append((text, own, stack[-1][2], stack[-1][1]))
            sizes[stack[-1][1]] += length
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        opened.subtract(element[0] for element in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if stack[-1][4]:
                linked += len(text)

    for tag in _TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if tag["end"]:
            if opened[name]:
                leave(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == name))
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            # A new block ends an open paragraph, and an item the item before it.
            ends = {"p"} | _CLOSES.get(name, set())
            for depth in range(len(stack) - 1, 0, -1) if any(opened[end] for end in ends) else ():
                if stack[depth][0] in ends:
                    leave(depth)
                elif stack[depth][0] in _SCOPE:
                    break
        _, parent, container, in_article, in_link = stack[-1]
        if name in _SCOPE:
            containers += 1
            container = containers
        opened[name] += 1
        elements.append((name, parent, *_evidence(name, tag["attributes"], in_article)))
        sizes.append(0)
        stack.append((name, len(sizes) - 1, container,
                      in_article or name == "article", in_link or name == "a"))
    add(html[at:])
    close_block()
    inherited = _inherited(elements, sizes)
    return [(text, own + inherited[element], container) for text, own, container, element in blocks]


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling of nodes, True for the source's side.

    ``costs`` is what it costs to put a node on the sink's side (negative: on the source's);
    ``edges`` is what it costs to part two nodes.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    costs, label = list(costs), [None] * len(costs)
    # A node whose own cost outweighs all its edges is on that side of every minimum cut.
    waiting = deque(range(len(costs)))
    while waiting:
        node = waiting.popleft()
        if label[node] is None and abs(costs[node]) >= sum(near[node].values()):
            label[node] = costs[node] >= 0
            for other, weight in near[node].items():
                del near[other][node]
                costs[other] += weight if label[node] else -weight
                waiting.append(other)
            near[node] = {}
    rest = [i for i, side in enumerate(label) if side is None]
    if rest:
        reached = _flow({i: near[i] for i in rest}, costs)
        for i in rest:
            label[i] = i in reached
    return label


def _flow(near: dict[int, dict[int, float]], costs: list[float]) -> set[int]:
    """Nodes still reachable from the source once no path to the sink has room."""
    room = {i: dict(edges) for i, edges in near.items()}
    source = {i: costs[i] for i in near if costs[i] > 0}
    sink = {i: -costs[i] for i in near if costs[i] < 0}
    while True:
        # Nodes by their distance from the source; flow only moves to the next distance.
        level = {i: 0 for i, left in source.items() if left > 1e-9}
        starts, waiting, open_sink = list(level), deque(level), False
        while waiting:
            node = waiting.popleft()
            open_sink |= sink.get(node, 0.0) > 1e-9
            for other, left in room[node].items():
                if left > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    waiting.append(other)
        if not open_sink:
            return set(level)
        onward = {i: [other for other in room[i] if level.get(other) == level[i] + 1] for i in level}
        for start in starts:
            path = [start]
            while path and source[start] > 1e-9:
                node = path[-1]
                if sink.get(node, 0.0) > 1e-9:
                    steps = list(zip(path, path[1:]))
                    least = min(source[start], sink[node], *(room[a][b] for a, b in steps))
                    source[start] -= least
                    sink[node] -= least
                    for a, b in steps:
                        room[a][b] -= least
                        room[b][a] += least
                    path = [start]
                elif not onward[node]:
                    path.pop()
                    if path:
                        onward[path[-1]].pop()
                elif room[node][onward[node][-1]] > 1e-9:
                    path.append(onward[node][-1])
                else:
                    onward[node].pop()


def main_text(html: str | None) -> str:
    """The page's content blocks in order, joined by one space; empty if there are none."""
    blocks = text_blocks(html or "")
    costs = [evidence for _, evidence, _ in blocks]
    hubs: dict[int, int] = {}
    edges: dict[tuple[int, int], float] = {}
    for i, (_, _, container) in enumerate(blocks):
        if i:
            edges[i - 1, i] = ADJACENT if container == blocks[i - 1][2] else ADJACENT / 2
        if container not in hubs:
            hubs[container] = len(costs)
            costs.append(0.0)
        edges[i, hubs[container]] = SAME_CONTAINER
    content = minimum_cut(costs, edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages``, from the whole of its ``html``.

    A null or empty page, or one without content, has an empty text. Repeated rows repeat.
    """
    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.select("page_id", "url", extracted(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text")
                        ).withColumn("n_chars", F.char_length("text").cast("long"))
