"""Reference walker for differential tests: the same rules on the standard library's parser.

Slow but simple; the library's own walker must agree with it on every page.

Pages come from a live site and are not well formed: unclosed ``p`` and ``br``,
nested lists, markup inside scripts and comments. The standard library's
``html.parser`` tokenizes them; a tag stack builds a light element tree with the
usual forgiving rules:

* a void element (``br``, ``img``, ...) never holds children;
* an end tag closes the most recent open element of that name and everything
  opened after it; an end tag with no open element of that name is ignored;
* comments and the contents of ``script`` and ``style`` hold no elements and
  contribute no text;
* entities are decoded in text and attribute values;
* a class selector matches any one of the element's space-separated tokens.

The functions here are plain Python over one page; the Spark operators in
``spendcrawl.operators.pages`` run them over Arrow batches.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is code or styling, not content.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def has_class(self, token: str) -> bool:
        value = self.attrs.get("class")
        return bool(value) and token in value.split()

    def matches(self, tag: str, cls: str | None = None) -> bool:
        return self.tag == tag and (cls is None or self.has_class(cls))

    def iter_descendants(self):
        """Descendant elements in document order (pre-order), excluding self."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, tag: str, cls: str | None = None) -> "Element | None":
        for node in self.iter_descendants():
            if node.matches(tag, cls):
                return node
        return None

    def find_all(self, tag: str, cls: str | None = None) -> list:
        return [node for node in self.iter_descendants() if node.matches(tag, cls)]

    def text(self) -> str:
        """All descendant text in document order, scripts and styles left out."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in NON_TEXT_ELEMENTS or node is self:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _Stop(Exception):
    pass


class _TreeBuilder(HTMLParser):
    def __init__(self, stop_on=None):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.stop_on = stop_on
        self.target: Element | None = None

    def handle_starttag(self, tag, attrs):
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        parent = self.stack[-1]
        node = Element(tag, values, parent)
        parent.children.append(node)
        if self.stop_on is not None and self.target is None and self.stop_on(node):
            self.target = node
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._close(tag)

    def handle_endtag(self, tag):
        self._close(tag)

    def _close(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                closed = self.stack[depth:]
                del self.stack[depth:]
                if self.target is not None and self.target in closed:
                    raise _Stop
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self.stack[-1].children.append(data[6:])


def parse(html: str | None, stop_on=None) -> _TreeBuilder:
    """Build the element tree of a page.

    With ``stop_on``, parsing stops as soon as the first element accepted by it
    is closed; ``builder.target`` is that element.
    """
    builder = _TreeBuilder(stop_on)
    try:
        builder.feed(html or "")
        builder.close()
    except _Stop:
        pass
    return builder


def first_text(html: str | None, tag: str, cls: str) -> str | None:
    """Descendant text of the first ``tag.cls`` element of a page, or None if absent.

    Stops parsing once that element is closed, and skips parsing altogether when
    the class name does not occur in the page.
    """
    if not html or cls not in html:
        return None
    builder = parse(html, stop_on=lambda node: node.matches(tag, cls))
    return None if builder.target is None else builder.target.text()


def posting_id(urn: str | None) -> tuple[str | None, str | None]:
    """Fourth ``:``-separated field of a card's entity URN, and an error when there is none."""
    if urn is None:
        return None, "bad urn"
    fields = urn.split(":")
    if len(fields) < 4:
        return None, "bad urn"
    return fields[3], None


def _stripped_text(node: Element | None) -> str | None:
    return None if node is None else node.text().strip()


def card_fields(card: Element) -> dict:
    """The five fields of one job card, each from the first matching descendant."""
    holder = card.find("div", "base-card")
    if holder is None:
        ident, error = None, None
    else:
        ident, error = posting_id(holder.attrs.get("data-entity-urn"))
    link = card.find("a", "base-card__full-link")
    return {
        "id": ident,
        "title": _stripped_text(card.find("h3", "base-search-card__title")),
        "company": _stripped_text(card.find("h4", "base-search-card__subtitle")),
        "location": _stripped_text(card.find("span", "job-search-card__location")),
        "url": None if link is None else link.attrs.get("href"),
        "error": error,
    }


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
        container = parse(
            html, stop_on=lambda node: node.matches("ul", "jobs-search__results-list")
        ).target
        if container is None:
            return None
    else:
        container = parse(html).root
    cards = []
    for pos, item in enumerate(container.find_all("li")):
        fields = card_fields(item)
        fields["card_pos"] = pos
        cards.append(fields)
    return cards


def list_items(html: str | None) -> list:
    """Stripped text of every ``li`` of a page, in document order."""
    if not html or "<li" not in html.lower():
        return []
    root = parse(html).root
    return [item.text().strip() for item in root.find_all("li")]
