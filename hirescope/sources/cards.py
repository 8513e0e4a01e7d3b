"""Card extraction from stored result pages: a small element tree and the two board profiles.

This is the per-page helper that Spark runs inside ``mapInArrow`` (see
:mod:`hirescope.sources.extract`).  It depends only on the standard
library so it can be shipped to Python workers by value.

The tree follows the lenient rules of a forgiving HTML parser: tag names
are lower-cased, void elements never take children, an end tag closes the
most recent open element of that name (and everything opened inside it),
and an end tag with no open element of its name is ignored.  Text inside
``script``, ``style`` and ``template`` and comments never count as element
text.  Entities are decoded in text and attribute values.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Text below these elements is not element text.
HIDDEN_TEXT_TAGS = frozenset(["script", "style", "template", "rt", "rp"])


class Element:
    __slots__ = ("tag", "attrs", "children", "hidden")

    def __init__(self, tag: str, attrs: dict, hidden: bool):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.hidden = hidden

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, tag: str, cls: re.Pattern | None = None, limit: int | None = None, href: bool = False):
        out = []
        for el in self.iter():
            if el.tag != tag:
                continue
            if cls is not None:
                value = el.attrs.get("class")
                if value is None or not cls.search(" ".join(value.split())):
                    continue
            if href and "href" not in el.attrs:
                continue
            out.append(el)
            if limit is not None and len(out) >= limit:
                break
        return out

    def find(self, tag: str, cls: re.Pattern | None = None, href: bool = False):
        for el in self.iter():
            if el.tag != tag:
                continue
            if cls is not None:
                value = el.attrs.get("class")
                if value is None or not cls.search(" ".join(value.split())):
                    continue
            if href and "href" not in el.attrs:
                continue
            return el
        return None

    def text(self) -> str:
        """Text pieces of all descendants, each stripped, empty ones dropped, joined with nothing."""
        parts = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    stack.append(iter(child.children))
                    break
                if not self.hidden and not child[1]:
                    piece = child[0].strip()
                    if piece:
                        parts.append(piece)
            else:
                stack.pop()
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, False)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        values = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        el = Element(tag, values, parent.hidden or tag in HIDDEN_TEXT_TAGS)
        parent.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # (text, hidden) pairs; hidden text is kept for structure only.  The parser hands over text
        # with a bare "<" in pieces, which belong together.
        children = self.stack[-1].children
        if children and not isinstance(children[-1], Element):
            data = children.pop()[0] + data
        children.append((data, self.stack[-1].hidden))


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class Place(NamedTuple):
    """Where a value may stand: an element with a class containing one of ``names`` (none: any class)."""

    tag: str
    names: tuple[str, ...] = ()

    def pattern(self) -> re.Pattern | None:
        return re.compile("|".join(map(re.escape, self.names))) if self.names else None


class Board(NamedTuple):
    """How a board lays out its cards. Places are tried in order; the first element found counts."""

    cards: tuple[Place, ...]
    fields: dict[str, tuple[Place, ...]]
    defaults: dict[str, str]
    required: tuple[str, ...]
    candidates: int | None = None
    holds: tuple[Place, ...] = ()
    origin: str = ""
    #: Fields for which an attribute of the element, if it has it, goes before its text.
    attributes: dict[str, str] = {}


NOT_GIVEN = {"location": "Ireland", "salary": "Not specified"}
BOARDS = {
    "NetCards": Board(
        cards=(Place("div", ("base-card",)), Place("li", ("result-card", "jobs-search"))),
        fields={
            "title": (Place("h3", ("base-search-card__title",)), Place("h3"), Place("span", ("title",))),
            "company": (Place("h4", ("base-search-card__subtitle",)), Place("h4"), Place("a", ("hidden-nested-link",))),
            "location": (Place("span", ("location",)),),
            "posted": (Place("time"), Place("span", ("listed-time", "date"))),
        },
        defaults=NOT_GIVEN,
        required=("title", "company"),
        attributes={"posted": "datetime"},
    ),
    "VacancyHub.example": Board(
        cards=(Place("div", ("job", "vacancy", "listing")),),
        fields={
            "title": (Place("h2"), Place("h3"), Place("a", ("title",))),
            "company": (Place("span", ("company", "employer")), Place("p", ("company",))),
            "location": (Place("span", ("location", "city")),),
            "salary": (Place("span", ("salary",)),),
            "posted": (Place("span", ("date", "posted", "time")),),
        },
        defaults=NOT_GIVEN | {"company": "Not specified"},
        required=("title",),
        candidates=50,
        holds=(Place("h2"), Place("h3"), Place("a", ("title", "job"))),
        origin="https://www.vacancyhub.example",
    ),
}
UNREADABLE = "unreadable page"


def _first_at(element: Element, places: tuple[Place, ...]) -> Element | None:
    return next((found for place in places if (found := element.find(place.tag, place.pattern()))), None)


def find_cards(root: Element, board: Board) -> list[Element]:
    """The page's card elements, from the first place that has any."""
    for place in board.cards:
        if found := root.find_all(place.tag, place.pattern(), limit=board.candidates):
            return [card for card in found if not board.holds or _first_at(card, board.holds)]
    return []


def read_card(card: Element, board: Board, card_no: int) -> dict:
    """The fields of one card, with the ``reason`` to reject it or None."""
    out: dict = {"card_no": card_no} | dict.fromkeys(("title", "company", "location", "salary", "posted", "url"))
    out |= board.defaults
    for field, places in board.fields.items():
        if found := _first_at(card, places):
            out[field] = found.attrs.get(board.attributes.get(field, ""), found.text())
    if link := card.find("a", href=True):
        href = link.attrs["href"]
        out["url"] = board.origin + href if href.startswith("/") else href
    missing = [field for field in board.required if not out[field]]
    return out | {"reason": f"missing {missing[0]}" if missing else None}


def extract_page(source: str, html: str | None):
    """``(parsed, n_cards, cards)`` for one page.

    ``n_cards`` counts the card elements of the board's layout, before any
    is rejected; each card dict carries ``reason`` (None when accepted).
    A null page or an unknown board gives ``(False, 0, [])``.  A page that
    can't be read gives one rejected card numbered 0 that names the error,
    so that it shows up in the quarantine.
    """
    board = BOARDS.get(source)
    if html is None or board is None:
        return False, 0, []
    try:
        found = find_cards(parse_html(html), board)
        return True, len(found), [read_card(card, board, i + 1) for i, card in enumerate(found)]
    except (ValueError, AssertionError, RecursionError) as error:
        return True, 1, [{"card_no": 0, "reason": f"{UNREADABLE}: {type(error).__name__}"}]


def _choice(element: Element, places: tuple[Place, ...]) -> int:
    return next((i for i, place in enumerate(places, 1) if element.find(place.tag, place.pattern())), 0)


def used_places(source: str, html: str | None):
    """``(parsed, n_cards, choices)``: how many of the page's cards took each field from which place.

    Each of ``choices`` holds a ``field``, the position from 1 of the first of its places that a card has
    (0: none), and the number of such ``cards``, rejected ones included. On boards with several kinds of
    card elements, the field ``card`` tells which was used. ``parsed`` and ``n_cards`` are those of
    :func:`extract_page`; the one card that stands for an unreadable page has no place for any field.
    """
    board = BOARDS.get(source)
    if html is None or board is None:
        return False, 0, []
    kinds = [place.tag for place in board.cards]
    fields = [*board.fields, "url"] + ["card"] * (len(kinds) > 1)
    try:
        found = find_cards(parse_html(html), board)
    except (ValueError, AssertionError, RecursionError):
        return True, 1, [{"field": field, "choice": 0, "cards": 1} for field in fields]
    counts: Counter = Counter()
    for card in found:
        counts.update((field, _choice(card, places)) for field, places in board.fields.items())
        counts["url", int(card.find("a", href=True) is not None)] += 1
        if len(kinds) > 1:
            counts["card", kinds.index(card.tag) + 1] += 1
    return True, len(found), [{"field": f, "choice": c, "cards": n} for (f, c), n in counts.items()]


# Pages converted to Python objects at a time: bounds worker memory however
# large the Arrow batches Spark sends are (pages are tens of kilobytes each).
PAGES_PER_SLICE = 256


def parse_batches(batches):
    """``mapInArrow`` body: page batches in, one parsed-page row per page out."""
    import pyarrow as pa

    out_schema = _arrow_schema()
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_PER_SLICE):
            batch = whole.slice(start, PAGES_PER_SLICE)
            parsed, n_cards, found = [], [], []
            for source, html in zip(batch.column("source").to_pylist(), batch.column("html").to_pylist()):
                ok, n, cards = extract_page(source, html)
                parsed.append(ok)
                n_cards.append(n)
                found.append(cards)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("run_id"),
                    batch.column("source"),
                    batch.column("search_term"),
                    batch.column("page_no"),
                    batch.column("fetched_at"),
                    pa.array(parsed, pa.bool_()),
                    pa.array(n_cards, pa.int32()),
                    pa.array(found, out_schema.field("cards").type),
                ],
                schema=out_schema,
            )


def used_place_batches(batches):
    """``mapInArrow`` body: page batches in, one row per page out with what :func:`used_places` finds."""
    import pyarrow as pa

    choice = pa.struct([("field", pa.string()), ("choice", pa.int32()), ("cards", pa.int64())])
    for whole in batches:
        keys = [field for field in whole.schema if field.name != "html"]
        found = [pa.field("parsed", pa.bool_()), pa.field("n_cards", pa.int32()), pa.field("choices", pa.list_(choice))]
        for start in range(0, whole.num_rows, PAGES_PER_SLICE):
            pages = whole.slice(start, PAGES_PER_SLICE).to_pylist()
            for page in pages:
                page["parsed"], page["n_cards"], page["choices"] = used_places(page["source"], page.pop("html"))
            yield pa.RecordBatch.from_pylist(pages, pa.schema(keys + found))


def _arrow_schema():
    import pyarrow as pa

    card = pa.struct(
        [("card_no", pa.int32())]
        + [(c, pa.string()) for c in ("title", "company", "location", "salary", "posted", "url", "reason")]
    )
    return pa.schema(
        [
            ("run_id", pa.int64()),
            ("source", pa.string()),
            ("search_term", pa.string()),
            ("page_no", pa.int32()),
            ("fetched_at", pa.timestamp("us")),
            ("parsed", pa.bool_()),
            ("n_cards", pa.int32()),
            ("cards", pa.list_(card)),
        ]
    )
