"""Extract the main text of web pages by tag-path ratios.

The text nodes of a page are grouped by their path of tags from the root. A path whose nodes hold
much text and punctuation each belongs to the article; menus and the like have paths of short
nodes. The two ratios are smoothed along the page, multiplied and held against their spread.
The element around the chosen nodes is the article, with its headings and short blocks, but
without elements that are marked as something else (navigation, adverts, forms, comments, ...).
The ratios overrule such marks: a ``content has-sidebar`` around the article is no sidebar.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from statistics import pstdev

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED_TAGS = frozenset("head title script style noscript template svg math iframe object canvas audio video nav footer aside button select textarea input dialog menu".split())
#: Words in class, id or role that mark an element as page furniture.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those that mark texts by others or of other pages, which read like articles and often are ``article`` elements.
FOREIGN_WORDS = frozenset("comment comments disqus related replies".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Open elements that the start of another element ends.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}
#: An open element outside these is not ended by a start tag inside them.
_SCOPES = frozenset("table ul ol dl td th div article section body".split())
#: Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 200
_OPEN_TAG = re.compile(r"</?[A-Za-z][^<>]*\Z")
_COMMENT_END = re.compile(r"--!?>")
_MARKS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")


class _Page(HTMLParser):
    """The page's text as blocks, each a list of (element ids from the root, tag path, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []  # tag, element id, skipped
        self.deeper: Counter[str] = Counter()  # open elements that are nested too deeply for the stack
        self.at: tuple[int, tuple[int, ...], str] = (0, (), "")  # the innermost element that has text, its elements and path
        self.elements = 0
        self.blocks: list[list[tuple[tuple[int, ...], str, str]]] = [[]]
        self.tags: dict[int, str] = {}
        self.marked: dict[int, dict[str, set[str]]] = {}  # element id: the names that mark it as furniture, with their words
        self.around: dict[str, set[int]] = {"article": set(), "main": set()}  # the elements that hold one

    def parse_comment(self, i, report=True):
        """Skip a comment; one that is never closed takes the rest of the page."""
        # "<!-->" and "<!--->" are whole comments.
        end = re.compile("-?>").match(self.rawdata, i + 4) or _COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        """Skip a declaration, however malformed: it ends at the next ">"."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        for i in range(len(self.stack) - 1, -1, -1):
            if tag in ENDED_BY.get(self.stack[i][0], ()):
                del self.stack[i:]
                break
            if self.stack[i][0] in _SCOPES:
                break
        if tag not in INLINE_TAGS:
            self.blocks.append([])
        if tag == "br":
            self._add(" ")
        if tag in VOID_TAGS:
            return
        if len(self.stack) >= DEEPEST and (self.stack[-1][2] or tag not in SKIPPED_TAGS):
            self.deeper[tag] += 1
            return
        self.elements += 1
        self.tags[self.elements] = tag
        inside = {t for t, _, _ in self.stack}
        skipped = bool(self.stack and self.stack[-1][2]) or tag in SKIPPED_TAGS or tag == "header" and not inside & {"article", "main"}
        if not skipped and tag not in ("html", "body", "article", "main"):
            skipped = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            names = {name: SKIPPED_WORDS.intersection(x.lower() for x in _MARKS.findall(name)) for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()}
            names["<form>"] = {"form"} if tag == "form" else set()
            if any(names.values()):
                self.marked[self.elements] = {name: words for name, words in names.items() if words}
        elif not skipped and tag in self.around:
            self.around[tag].update(e for _, e, _ in self.stack)
        self.stack.append((tag, self.elements, skipped))

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.blocks.append([])
        if self.deeper[tag]:
            self.deeper[tag] -= 1
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self._add(data)

    def _add(self, text):
        if self.stack and self.stack[-1][2]:
            return
        if self.at[0] != (innermost := self.stack[-1][1] if self.stack else 0):
            self.at = innermost, tuple(e for _, e, _ in self.stack), "/".join(t for t, _, _ in self.stack)
        self.blocks[-1].append((*self.at[1:], text))


def _smooth(values: list[float]) -> list[float]:
    """Mean with both neighbours, the value itself counting twice."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _dense(nodes: list[tuple[tuple[int, ...], str, str]]) -> list[tuple[tuple[int, ...], str, str]]:
    """The nodes whose ratios are those of an article."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, path, text in nodes:
        length[path] += len(text.strip())
        marks[path] += len(_PUNCTUATION.findall(text))
        count[path] += 1
    by_text = _smooth([length[p] / count[p] for _, p, _ in nodes])
    by_marks = _smooth([marks[p] / count[p] for _, p, _ in nodes])
    fused = [a * (1 + b) for a, b in zip(by_text, by_marks)]
    limit = min(pstdev(fused), max(fused))
    return [node for node, value in zip(nodes, fused) if value >= limit]


def _furniture(page: _Page, nodes: list[tuple[tuple[int, ...], str, str]]) -> set[int]:
    """The marked elements that are no part of the article.

    An element stays if it holds an ``article`` or ``main``. A name means no furniture on this page
    if the elements that bear it hold most of the dense text together, as when each paragraph has a
    ``widget-container`` of its own. A name like ``ad``, which says nothing else, needs such text inside
    the ``article`` or ``main`` of pages that have one: it may be short. Comments may be longer than the article, and are ``article``
    elements on many pages, so they only stay around ``main`` or nearly all dense text.
    """
    gone: set[int] = set()
    told = not {"article", "main"}.isdisjoint(page.tags.values())
    for foreign, percent, around in ((True, 90, page.around["main"]), (False, 50, page.around["main"] | page.around["article"])):
        left = [node for node in nodes if gone.isdisjoint(node[0])]
        held, total = Counter(), 0
        for elements, _, text in _dense(left) if left and page.marked else ():
            size = len(text.strip())
            total += size
            outside = told and all(page.tags[e] not in ("article", "main") for e in elements)
            for name in {name for e in elements if e in page.marked for name in page.marked[e]}:
                if not (outside and name.lower() in SKIPPED_WORDS):
                    held[name] += size
        for element, names in page.marked.items():
            excused = set().union(*(words for name, words in names.items() if 100 * held[name] > percent * total))
            words = set().union(*names.values()) - excused
            if element not in around and (words & FOREIGN_WORDS if foreign else words - FOREIGN_WORDS):
                gone.add(element)
    return gone


def _article(page: _Page, nodes: list[tuple[tuple[int, ...], str, str]]) -> int:
    """The id of the element that holds the article (0: the whole page)."""
    chosen = [elements for elements, _, _ in _dense(nodes)]
    common = chosen[0]
    for elements in chosen:
        common = common[: next((i for i, (a, b) in enumerate(zip(common, elements)) if a != b), min(len(common), len(elements)))]
    for element in common:
        if page.tags[element] in ("article", "main"):
            return element
    while common and page.tags[common[-1]] in INLINE_TAGS | {"p", "li", "h1", "h2", "h3"}:
        common = common[:-1]
    return common[-1] if common else 0


def main_text(html: str) -> str:
    """The article of one page: white space inside a block is one space, blocks are two newlines apart."""
    page = _Page()
    page.feed(_OPEN_TAG.sub("", html))
    page.close()
    gone = _furniture(page, [node for block in page.blocks for node in block if node[2].strip()])
    blocks = [[node for node in block if gone.isdisjoint(node[0])] for block in page.blocks]
    nodes = [node for block in blocks for node in block if node[2].strip()]
    if not nodes:
        return ""
    article = _article(page, nodes)
    kept = (" ".join("".join(t for elements, _, t in block if not article or article in elements).split()) for block in blocks)
    return "\n\n".join(text for text in kept if text)


def extract_text(html: Column) -> Column:
    """The main text of each page; empty for a NULL or empty page and where no text is left.

    Broken markup is read as far as it goes: elements left open end with the element around them, a
    declaration ends at the next ``>``, and a comment or tag that is never closed takes the rest of the page.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())

    return extract(html)
