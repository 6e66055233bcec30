"""Extract raw text from HTML pages. This is the library's only per-row Python code.

Captured pages are not valid XML, so Spark's ``xpath`` functions reject them. This module only
locates elements; all casting, validation and ordering happens downstream in Spark. It depends only
on the standard library, so it can be serialized with the task and shipped to the executors.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from html.entities import html5

_RAW_TEXT = "|".join(
    rf"{name}[\s/>].*?(?:</{name}(?=[\s/>])[^>]*>|\Z)"
    for name in ("script", "style", "title", "textarea")
)
_TAG = r"""(/?+[a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+)>?"""
_COMMENT = r"!(?=--).*?(?:--!?>|\Z)|[!?][^>]*+>?"
# The two-letter lookahead lets most tags skip the comparison with each raw-text tag name.
_MARKUP = re.compile(
    rf"<(?:(?=[sStT][cCtTiIeE])(?i:{_RAW_TEXT})|{_TAG}|{_COMMENT})",
    re.ASCII | re.DOTALL,
)
_NAME = re.compile(r"/?[^\s/]*", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")

# HTML element groups: void elements have no content; block elements close an open paragraph.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote dd details div dl dt fieldset figure footer form header hr "
    "li main nav ol p pre section table ul".split()
)
_CELL_TAGS = {"td", "th"}
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_TAGS = {"table", "tr"} | _CELL_TAGS | _TABLE_SECTION_TAGS
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, {"p"}),
    **dict.fromkeys(_HEADING_TAGS, {"p"} | _HEADING_TAGS),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(_TABLE_SECTION_TAGS, _TABLE_TAGS - {"table"}),
    "tr": {"tr"} | _CELL_TAGS,
    "a": {"a"},
}
# A list item implicitly closes the previous one, unless another list or block opened in between.
_ITEM_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_ITEM_SCOPE = _BLOCK_TAGS - {"address", "div", "p"}


def _tokenize_html(html: str) -> tuple[tuple[str | None, ...], list[str]]:
    """Split a page into tags (None for a comment or script) and the decoded text after each."""
    parts = _MARKUP.split(html)
    texts = parts[2::2]
    if "&" in html:
        texts = [unescape(text) if "&" in text else text for text in texts]
    return tuple(parts[1::2]), texts


def _get_span_text(texts: list[str], span: slice | None) -> str | None:
    return None if span is None else "".join(texts[span])


def _decode_entity(match: re.Match) -> str:
    """Decode an attribute entity. Unlike in text, ``&copy`` in ``?a=1&copy=2`` is preserved."""
    return unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]


class _ElementFinder:
    """Finds elements in a sequence of tags, representing each as the slice of tags it spans."""

    def __init__(self, tags: tuple[str | None, ...]):
        self._tags = tags
        name_by_tag = {tag: _NAME.match(tag or "")[0].lower() for tag in set(tags)}
        self._names = [name_by_tag[tag] for tag in tags]
        self._ends = [len(tags)] * len(tags)
        self._opened: list[int] = []
        self._opened_as: dict[str, list[int]] = defaultdict(list)
        for index, name in enumerate(self._names):
            if self._opened and name == "/" + self._names[self._opened[-1]]:
                self._end_from(self._opened[-1], index)
            elif name[:1] == "/":
                self._close(
                    _HEADING_TAGS if name[1:] in _HEADING_TAGS else {name[1:]}, index
                )
            elif name:
                if name in _ITEM_SIBLINGS:
                    self._close(_ITEM_SIBLINGS[name], index, _ITEM_SCOPE)
                if name in _IMPLICITLY_CLOSED_TAGS:
                    self._close(_IMPLICITLY_CLOSED_TAGS[name], index)
                if name in _VOID_TAGS:
                    self._ends[index] = index
                else:
                    self._opened.append(index)
                    self._opened_as[name].append(index)

    def _innermost(self, names: Iterable[str]) -> list[int]:
        return [starts[-1] for name in names if (starts := self._opened_as.get(name))]

    def _close(
        self, names: set[str], end: int, scope: Iterable[str] = ("table",)
    ) -> None:
        """Close the ``names`` elements in the innermost ``scope``, and their open descendants."""
        scope_start = max(self._innermost(scope), default=0)
        if starts := [
            start for start in self._innermost(names) if start >= scope_start
        ]:
            self._end_from(min(starts) if names <= _TABLE_TAGS else max(starts), end)

    def _end_from(self, start: int, end: int) -> None:
        while self._opened and self._opened[-1] >= start:
            self._ends[self._opened_as[self._names[self._opened.pop()]].pop()] = end

    def attribute(self, element: slice | None, name: str) -> str | None:
        """Return the decoded value of an attribute, or None if it is missing."""
        if element is not None:
            for attr_name, *values in _ATTRIBUTE.findall(self._tags[element.start])[1:]:
                if attr_name.lower() == name:
                    return _ENTITY.sub(_decode_entity, "".join(values))
        return None

    def find(
        self, name: str = "", inside: slice | None = None, **attrs: str
    ) -> Iterator[slice]:
        """Yield elements matching tag ``name`` (any if empty) and the substrings in ``attrs``."""
        for index in (
            range(inside.start + 1, inside.stop) if inside else range(len(self._tags))
        ):
            if self._names[index] == name if name else self._names[index][:1].isalpha():
                element = slice(index, self._ends[index])
                if all(
                    self._contains(element, key, part) for key, part in attrs.items()
                ):
                    yield element

    def _contains(self, element: slice, key: str, part: str) -> bool:
        tag = self._tags[element.start]
        may_match = part in tag or "&" in tag
        return may_match and part in (self.attribute(element, key.rstrip("_")) or "")

    def first(
        self, name: str, inside: slice | None = None, **attrs: str
    ) -> slice | None:
        """Return the first match from :meth:`find`, or None."""
        return next(self.find(name, inside, **attrs), None)

    def of_class(self, *class_names: str, inside: slice | None = None) -> slice | None:
        """Return the first element with all ``class_names`` as whole class tokens, or None."""
        for element in self.find(inside=inside, class_=class_names[-1]):
            if set(class_names) <= set(self.attribute(element, "class").split()):
                return element
        return None


def _locate_fields(
    tags: tuple[str | None, ...],
) -> tuple[dict, dict, list[list[slice]]]:
    """Return an auction page's flags, text field elements and bid history cells."""
    finder = _ElementFinder(tags)
    candidates = finder.find(id="bid-history")
    table = next(
        (el for el in candidates if finder.attribute(el, "id") == "bid-history"), None
    )
    rows = (
        [list(finder.find("td", row)) for row in finder.find("tr", table)]
        if table
        else []
    )
    lock = finder.first(
        "div", class_="tooltip-bottom locked big", style="display: block;"
    )
    flags = {"is_locked": lock is not None}
    elements = {}
    if won_price := finder.of_class("won_price"):
        breakdown = finder.of_class("price-breakdown")
        elements = {
            "won_price": won_price,
            "winner": finder.of_class("won_username"),
            "retail_value": breakdown
            and finder.of_class("float-right", inside=breakdown),
            "voucher": finder.of_class("tooltip-bottom", "voucher-on"),
        }
        flags["has_bidomatic"] = (
            finder.of_class("tooltip-bottom", "bidomatic-on") is not None
        )
    elif table:
        elements = {"timer": finder.first("p", class_="time large-timer")}
    return flags, elements, rows


AUCTION_PAGE_FIELDS = (
    "struct<won_price: string, winner: string, retail_value: string, voucher: string,"
    " has_bidomatic: boolean, timer: string, is_locked: boolean, rows: array<array<string>>>"
)


def read_auction_pages(pages: Iterable[str], max_rows: int | None) -> Iterator[dict]:
    """Yield each page's lock status and bid cells, plus the outcome if closed or timer if live.

    Successive polls usually differ only in their text, so locations are cached by tag sequence.
    """
    locate_cached = lru_cache(maxsize=1024)(_locate_fields)
    for tags, texts in map(_tokenize_html, pages):
        flags, elements, rows = locate_cached(tags)
        yield {
            **flags,
            **{
                name: _get_span_text(texts, element)
                for name, element in elements.items()
            },
            "rows": [
                ["".join(texts[cell]) for cell in cells] for cells in rows[:max_rows]
            ],
        }


LISTING_PAGE_FIELDS = "array<struct<href: string, price: string, timer: string>>"


def read_listing_pages(pages: Iterable[str]) -> Iterator[list[dict]]:
    """Yield the raw link, price and timer of every auction card on each home page."""
    for tags, texts in map(_tokenize_html, pages):
        finder = _ElementFinder(tags)
        yield [
            {
                "href": finder.attribute(finder.first("a", card), "href"),
                "price": _get_span_text(texts, finder.first("h3", card)),
                "timer": _get_span_text(
                    texts, finder.first("h2", card, class_="time bold")
                ),
            }
            for card in finder.find("div", class_="auction-item-wrapper normal")
        ]
