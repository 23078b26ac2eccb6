"""Job cards out of one stored search-result page (runs inside Spark tasks).

HTML is not something Spark's built-in functions can parse, so this is the
one per-row Python step of the library: the standard ``html.parser`` builds a
small element tree and a few CSS selector forms pick the card fields.

Tree rules: void elements never hold children; an end tag closes the most
recent open element of that name (and everything opened inside it), and an
end tag with no open element of its name is ignored, so unclosed ``p`` or
``footer`` tags simply contain what follows them. Script and style contents
are text, never markup, and do not count as element text.

Selector forms: ``tag``, ``.class``, ``[attr]``, ``[attr=value]`` (quoted or
not) and their compounds, joined by descendant (space) or child (``>``)
combinators.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urlsplit

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))

# Card containers and field selectors: (primary, fallback).
CARD_SELECTOR = "div.job_seen_beacon"
CARD_FALLBACK = "div.jobsearch-ResultsList > div"
FIELDS = (
    ("job_title", "h2.jobTitle a", "a[data-jk]"),
    ("company", "span.css-63koeb", "[data-testid='company-name']"),
    ("location", "div.css-1p0sjhy", "[data-testid='text-location']"),
    ("salary_text", "div.salary-snippet-container", "[data-testid='attribute_snippet_testid']"),
    ("description", "div.css-9446fg", "ul"),
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter_elements(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text(self) -> str:
        """Text nodes below this element, each stripped, joined without separator."""
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in RAW_TEXT:
                    stack.extend(reversed(node.children))
            else:
                s = node.strip()
                if s:
                    parts.append(s)
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, dict(attrs), self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, dict(attrs), self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser hands over text in pieces at a stray "<"; they are one text node.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        # A comment parts the text before it from the text after it.
        self.stack[-1].children.append(Element("[comment]", {}, self.stack[-1]))


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


_TOKEN = re.compile(
    r"""\s*(>)\s*|(\s+)|([A-Za-z][\w-]*)|\.([\w-]+)|\[\s*([\w-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\]\s]*))\s*)?\]"""
)


def parse_selector(selector: str) -> list:
    """A selector as ``[compound, combinator, compound, ...]``; a compound is
    ``(tag, classes, attrs)`` and a combinator ``' '`` or ``'>'``."""
    parts: list = []
    tag, classes, attrs = None, [], []
    pos = 0
    text = selector.strip()

    def flush():
        nonlocal tag, classes, attrs
        parts.append((tag, tuple(classes), tuple(attrs)))
        tag, classes, attrs = None, [], []

    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {selector!r}")
        pos = m.end()
        if m.group(1) or m.group(2):
            flush()
            parts.append(">" if m.group(1) else " ")
        elif m.group(3):
            tag = m.group(3).lower()
        elif m.group(4):
            classes.append(m.group(4))
        else:
            value = next((g for g in (m.group(6), m.group(7), m.group(8)) if g is not None), None)
            attrs.append((m.group(5).lower(), value))
    flush()
    return parts


def _matches_compound(el: Element, compound) -> bool:
    tag, classes, attrs = compound
    if tag is not None and el.tag != tag:
        return False
    if classes:
        have = el.classes()
        if any(c not in have for c in classes):
            return False
    for name, value in attrs:
        if name not in el.attrs:
            return False
        if value is not None and el.attrs[name] != value:
            return False
    return True


def _matches(el: Element, parts: list, i: int) -> bool:
    if not _matches_compound(el, parts[i]):
        return False
    if i == 0:
        return True
    combinator = parts[i - 1]
    anc = el.parent
    if combinator == ">":
        return anc is not None and anc.tag != "[document]" and _matches(anc, parts, i - 2)
    while anc is not None and anc.tag != "[document]":
        if _matches(anc, parts, i - 2):
            return True
        anc = anc.parent
    return False


def select(scope: Element, selector: str) -> list[Element]:
    parts = parse_selector(selector)
    return [el for el in scope.iter_elements() if _matches(el, parts, len(parts) - 1)]


def select_one(scope: Element, selector: str) -> Element | None:
    parts = parse_selector(selector)
    for el in scope.iter_elements():
        if _matches(el, parts, len(parts) - 1):
            return el
    return None


def site_root(url: str | None) -> str:
    if not url:
        return ""
    u = urlsplit(url)
    return f"{u.scheme}://{u.netloc}" if u.scheme else ""


def extract_cards(html: str | None, page_url: str | None) -> list[dict]:
    """Every card of a page in order (untitled ones included), with its
    ``card_pos`` from 1 and fields as text or None when the element is missing."""
    if html is None:
        return []
    doc = parse_html(html)
    cards = select(doc, CARD_SELECTOR) or select(doc, CARD_FALLBACK)
    base = site_root(page_url)
    out = []
    for pos, card in enumerate(cards, start=1):
        row: dict = {"card_pos": pos}
        title_el = None
        for name, primary, fallback in FIELDS:
            el = select_one(card, primary) or select_one(card, fallback)
            row[name] = el.text() if el is not None else None
            if name == "job_title":
                title_el = el
        href = title_el.attrs.get("href") if title_el is not None else None
        row["url"] = (href if href.startswith("http") else base + href) if href else None
        out.append(row)
    return out
