"""Small HTML walker used inside Spark tasks to read fetched pages.

Pages come from a live site and are not well formed: unclosed ``p`` and ``br``,
nested lists, markup inside scripts and comments. A single regular expression
finds the markup; a tag stack records the elements with the usual forgiving
rules, the ones Python's ``html.parser`` and the tree builders on top of it
follow:

* a void element (``br``, ``img``, ...) never holds children;
* an end tag closes the most recent open element of that name and everything
  opened after it; an end tag with no open element of that name is ignored;
* comments and the contents of ``script`` and ``style`` hold no elements and
  contribute no text; neither does text inside ``template``;
* entities are decoded in text and attribute values;
* tag and attribute names are case-insensitive;
* a class selector matches any one of the element's space-separated tokens.

Elements are kept in document order in one flat list; each knows the span of
the list holding its descendants and the span of the text pieces inside it, so
finding the first matching descendant or the text of an element is a slice,
not a tree walk. The Spark operators in ``spendcrawl.operators.pages`` run these
functions over Arrow batches.
"""

from __future__ import annotations

import re
from html import unescape

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

_TOKEN = re.compile(
    r"([^<]+)"  # text
    r"|<!--.*?--\s*>"  # comment (an unterminated one is text)
    r"|<(/?)([a-zA-Z][^\t\n\r\f />\x00]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"  # start or end tag
    r"|<!(?!--)[^>]*>?|<\?[^>]*>?"  # declaration, processing instruction
    r"|(<)",  # a lone '<' is text
    re.S,
)
_ATTRIBUTE = re.compile(
    r"((?<=['\"\s/])[^\s/>][^\s/=>]*)(\s*=+\s*('[^']*'|\"[^\"]*\"|(?!['\"])[^>\s]*))?(?:\s|/(?!>))*"
)
_RAW_END = {name: re.compile(rf"</\s*{name}\s*>", re.I) for name in RAW_TEXT_ELEMENTS}


class Element:
    __slots__ = ("tag", "raw", "_attrs", "index", "last", "text_start", "text_end")

    def __init__(self, tag: str, raw: str, index: int, text_start: int):
        self.tag = tag
        self.raw = raw
        self._attrs = None
        self.index = index
        self.last = None
        self.text_start = text_start
        self.text_end = None

    @property
    def attrs(self) -> dict:
        """Attributes, parsed on first use: most elements are never asked for theirs."""
        if self._attrs is None:
            self._attrs = _attributes(self.raw) if self.raw else {}
        return self._attrs

    def has_class(self, token: str) -> bool:
        if token not in self.raw and "&" not in self.raw:
            return False
        value = self.attrs.get("class")
        return bool(value) and token in value.split()

    def matches(self, tag: str, cls: str | None = None) -> bool:
        return self.tag == tag and (cls is None or self.has_class(cls))


class Page:
    """Elements of a page in document order, with the text pieces between them."""

    def __init__(self):
        self.elements: list[Element] = []
        self.texts: list[str] = []

    def descendants(self, element: Element | None):
        if element is None:
            return self.elements
        return self.elements[element.index + 1 : element.last + 1]

    def find(self, within: Element | None, tag: str, cls: str | None = None) -> Element | None:
        for node in self.descendants(within):
            if node.tag == tag and (cls is None or node.has_class(cls)):
                return node
        return None

    def find_all(self, within: Element | None, tag: str, cls: str | None = None) -> list:
        return [
            node
            for node in self.descendants(within)
            if node.tag == tag and (cls is None or node.has_class(cls))
        ]

    def text(self, element: Element) -> str:
        return "".join(self.texts[element.text_start : element.text_end])


def _attributes(raw: str) -> dict:
    values = {}
    for match in _ATTRIBUTE.finditer(raw):
        name, rest, value = match.group(1, 2, 3)
        if not rest:
            value = ""
        elif value[:1] == value[-1:] and value[:1] in ("'", '"') and len(value) >= 2:
            value = value[1:-1]
        values[name.lower()] = unescape(value) if value else value
    return values


def parse(html: str | None, stop_on=None, gaps: bool = False) -> tuple[Page, Element | None]:
    """Record the elements of a page.

    With ``stop_on``, reading stops as soon as the first element accepted by it
    is closed; that element is returned as well (None when there is none). With
    ``gaps``, every tag and comment reads as a space.
    """
    page = Page()
    elements, texts = page.elements, page.texts
    stack: list[Element] = []
    target = None
    in_template = 0
    html = html or ""
    n = len(html)

    def close(tag: str) -> bool:
        nonlocal in_template
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag == tag:
                last, text_end = len(elements) - 1, len(texts)
                for node in stack[depth:]:
                    node.last, node.text_end = last, text_end
                    if node.tag == "template":
                        in_template -= 1
                closed = stack[depth:]
                del stack[depth:]
                return target is not None and target in closed
        return False

    pos = 0
    while pos < n:
        for match in _TOKEN.finditer(html, pos):
            kind = match.lastindex
            if kind == 1 or kind == 5:
                if not in_template:
                    texts.append(unescape(match.group(kind)))
                continue
            if gaps:
                texts.append(" ")
            if kind is None:
                continue  # comment, declaration or processing instruction
            closing, name, raw = match.group(2, 3, 4)
            tag = name.lower()
            if closing:
                if close(tag):
                    return page, target
                continue
            node = Element(tag, raw, len(elements), len(texts))
            elements.append(node)
            if stop_on is not None and target is None and stop_on(node):
                target = node
            if tag in VOID_ELEMENTS:
                node.last, node.text_end = node.index, len(texts)
                continue
            stack.append(node)
            if tag == "template":
                in_template += 1
            if raw.rstrip().endswith("/"):
                if close(tag):
                    return page, target
            elif tag in RAW_TEXT_ELEMENTS:
                # The element's content is raw text: skip to its end tag and go on from there.
                end = _RAW_END[tag].search(html, match.end())
                pos = n if end is None else end.end()
                if end is not None and close(tag):
                    return page, target
                break
        else:
            pos = n
    for node in stack:
        node.last, node.text_end = len(elements) - 1, len(texts)
    return page, target


def first_text(html: str | None, tag: str, cls: str) -> str | None:
    """Descendant text of the first ``tag.cls`` element of a page, or None if absent.

    Stops reading once that element is closed, and skips the page altogether
    when the class name does not occur in it.
    """
    if not html or cls not in html:
        return None
    page, target = parse(html, stop_on=lambda node: node.matches(tag, cls))
    return None if target is None else page.text(target)


def texts_by_class(html: str | None, classes: dict[str, str]) -> dict[str, str | None]:
    """For each field, the text of the page's first element with the field's class token.

    Tags and comments separate words, runs of white space become one space, and the ends
    are stripped. None where the page has no such element.
    """
    found = dict.fromkeys(classes)
    if not html:
        return found
    page, _ = parse(html, gaps=True)
    for node in page.elements:
        for field, cls in classes.items():
            if found[field] is None and node.has_class(cls):
                found[field] = " ".join(page.text(node).split())
    return found


def posting_id(urn: str | None) -> tuple[str | None, str | None]:
    """Fourth ``:``-separated field of a card's entity URN, and an error when there is none."""
    if urn is None:
        return None, "bad urn"
    fields = urn.split(":")
    if len(fields) < 4:
        return None, "bad urn"
    return fields[3], None


# The card fields: element, class token and, for text fields, the field name.
TEXT_FIELDS = (
    ("title", "h3", "base-search-card__title"),
    ("company", "h4", "base-search-card__subtitle"),
    ("location", "span", "job-search-card__location"),
)


def card_fields(page: Page, card: Element) -> dict:
    """The five fields of one job card, each from the first matching descendant."""
    holder = link = None
    found = {}
    for node in page.descendants(card):
        tag = node.tag
        if holder is None and tag == "div" and node.has_class("base-card"):
            holder = node
        elif link is None and tag == "a" and node.has_class("base-card__full-link"):
            link = node
        else:
            for field, field_tag, cls in TEXT_FIELDS:
                if field not in found and tag == field_tag and node.has_class(cls):
                    found[field] = node
                    break
    if holder is None:
        ident, error = None, None
    else:
        ident, error = posting_id(holder.attrs.get("data-entity-urn"))
    fields = {"id": ident}
    for field, _, _ in TEXT_FIELDS:
        node = found.get(field)
        fields[field] = None if node is None else page.text(node).strip()
    fields["url"] = None if link is None else link.attrs.get("href")
    fields["error"] = error
    return fields


def job_cards(html: str | None, first_page: bool) -> list | None:
    """Job cards of a results page, in document order.

    A first results page holds its cards as the ``li`` elements, at any depth,
    of its first ``ul.jobs-search__results-list``; None when it has no such list.
    A paged result fragment is a bare run of cards: every ``li`` counts.
    """
    if first_page:
        if not html or "jobs-search__results-list" not in html:
            return None
        # Nothing after the first results list matters: stop once it is closed.
        page, container = parse(
            html, stop_on=lambda node: node.matches("ul", "jobs-search__results-list")
        )
        if container is None:
            return None
    else:
        page, container = parse(html)
    cards = []
    for pos, item in enumerate(page.find_all(container, "li")):
        fields = card_fields(page, item)
        fields["card_pos"] = pos
        cards.append(fields)
    return cards


def list_items(html: str | None) -> list:
    """Stripped text of every ``li`` of a page, in document order."""
    if not html or "<li" not in html.lower():
        return []
    page, _ = parse(html)
    return [page.text(item).strip() for item in page.find_all(None, "li")]
