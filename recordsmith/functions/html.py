"""One-pass extraction of the parts of a fetched web page that the listing jobs use.

Regular expressions cannot follow nested or implicitly closed elements, so each
page is walked once inside an Arrow-batched pandas UDF. The walk reads every
character once and knows the open elements by name, so broken or hostile pages
take no longer than others of their length. It returns, per page:

* ``links``: the ``href`` of every ``<a>`` element, in document order, with
  entities decoded and surrounding white space removed; comments and script
  bodies are not markup, so links inside them do not count;
* ``payload``: the object passed to ``dataLayer.push`` in the last
  ``<script type="text/javascript">`` containing ``dataLayer.push({"``, as a
  JSON object of text values (a repeated key keeps its last value), or NULL;
* ``items``: the cleaned text of each ``<li>`` in the first ``div`` of class
  ``card aviso-datos`` (an ``<li>`` ends at the next ``<li>`` or at the end of
  its list; items nested more than 100 deep belong to the item around them), or
  NULL when there is no such div;
* ``description``: the cleaned text of the second ``div.span8`` less its first
  11 characters; ``location_address``: the first ``div`` of class
  ``card location`` less its first 9 characters; NULL when absent.

Cleaning deletes tabs, carriage returns and line breaks, then trims white space. Element text
includes the text of nested elements. A page that ends inside a tag or a comment
ends before it.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

PAGE_PARTS_SCHEMA = StructType([
    StructField("links", ArrayType(StringType())),
    StructField("payload", StringType()),
    StructField("items", ArrayType(StringType())),
    StructField("description", StringType()),
    StructField("location_address", StringType()),
])

_NOT_BLANK = re.compile(r"\S")
PAYLOAD_MARKER = 'dataLayer.push({"'
FEATURES_CLASS = "card aviso-datos"
DESCRIPTION_CLASS = "span8"
LOCATION_CLASS = "card location"
# Leading characters dropped from the description and address sections (their headings).
DESCRIPTION_SKIP = 11
LOCATION_SKIP = 9

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


def _has_class(attrs: dict, wanted: str) -> bool:
    value = attrs.get("class")
    if value is None:
        return False
    if " " in wanted:
        return " ".join(value.split()) == wanted
    return wanted in value.split()


_BREAKS = str.maketrans("", "", "\t\r\n")


def clean_text(text: str) -> str:
    return text.translate(_BREAKS).strip()


_TAG_NAME = re.compile(r"[a-zA-Z][^\s/>\x00]*+")
_END_TAG_NAME = re.compile(r"</\s*+([a-zA-Z][^\s/>\x00]*+)")
_ATTRIBUTE = re.compile(r"[\s/]*+(=?[^\s/>=]*+)\s*+(=*+)\s*+")
_BARE_VALUE = re.compile(r"[^\s>]*+")
_COMMENT_END = re.compile(r"--\s*+>")
_RAW_TEXT_END = {name: re.compile(rf"</\s*+{name}\s*+>", re.IGNORECASE) for name in ("script", "style")}
DEEPEST_ITEM = 100


def _attributes(html: str, at: int) -> tuple[dict[str, str | None], int, bool] | None:
    """Attributes of a start tag from the end of its name, where it ends, and whether it closes itself.

    The first of equal names counts. None if the page ends inside the tag.
    """
    found: dict[str, str | None] = {}
    while True:
        start, part = at, _ATTRIBUTE.match(html, at)
        at = part.end()
        if at == len(html):
            return None
        if not part[1]:
            return found, at + 1, at > start and html[at - 1] == "/"
        value = None
        if part[2] and html[at] in "\"'":
            end = html.find(html[at], at + 1)
            if end < 0:
                return None
            value, at = html[at + 1 : end], end + 1
        elif part[2]:
            value = _BARE_VALUE.match(html, at)[0]
            at += len(value)
        found.setdefault(part[1].lower(), value and unescape(value))


class _PageWalker:
    def __init__(self) -> None:
        self.links: list[str] = []
        self.scripts: list[str] = []
        self.items: list[str] | None = None
        self.span8: list[str] = []
        self.location: str | None = None
        self._text: list[str] = []
        # Open elements: name, place in the text, and what takes their text.
        self._open: list[tuple[str, int, list[Callable[[str], None]]]] = []
        self._places: dict[str, list[int]] = defaultdict(list)  # in _open, by name
        self._features_done = False
        self._in_features = False
        self._location_done = False

    def _close_to(self, place: int) -> None:
        while len(self._open) > place:
            tag, start, takers = self._open.pop()
            self._places[tag].pop()
            for take in takers:
                take("".join(self._text[start:]))

    def _last(self, tag: str) -> int:
        places = self._places[tag]
        return places[-1] if places else -1

    def _start(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag == "a" and "href" in attrs:
            self.links.append((attrs["href"] or "").strip())
        if tag in _VOID:
            return
        if tag == "li" and self._last("li") > max(self._last("ul"), self._last("ol")):
            self._close_to(self._last("li"))
        takers: list[Callable[[str], None]] = []
        if tag == "div":
            if not self._features_done and not self._in_features and _has_class(attrs, FEATURES_CLASS):
                self._in_features = True
                self.items = []
                takers.append(self._end_features)
            if _has_class(attrs, DESCRIPTION_CLASS) and len(self.span8) < 2:
                slot = len(self.span8)
                self.span8.append("")
                takers.append(lambda text: self.span8.__setitem__(slot, text))
            if not self._location_done and _has_class(attrs, LOCATION_CLASS):
                self._location_done = True
                takers.append(lambda text: setattr(self, "location", text))
        elif tag == "li" and self._in_features and len(self._places["li"]) < DEEPEST_ITEM:
            place = len(self.items)  # an outer item comes before those nested in it
            self.items.append("")
            takers.append(lambda text: self.items.__setitem__(place, clean_text(text)))
        elif tag == "script" and attrs.get("type") == "text/javascript":
            takers.append(self.scripts.append)
        self._places[tag].append(len(self._open))
        self._open.append((tag, len(self._text), takers))

    def _end(self, tag: str) -> None:
        if self._places[tag]:
            self._close_to(self._last(tag))

    def _end_features(self, _text: str) -> None:
        self._in_features = False
        self._features_done = True

    def _tag(self, html: str, at: int) -> int | None:
        """Read the start tag at ``at`` and any raw text in it; where to go on, or None at the end of the page."""
        name = _TAG_NAME.match(html, at + 1)
        found = _attributes(html, name.end())
        if found is None:
            return None
        attrs, at, closed = found
        tag = name[0].lower()
        self._start(tag, attrs)
        if closed:
            self._end(tag)
        elif tag in _RAW_TEXT_END:
            end = _RAW_TEXT_END[tag].search(html, at)
            if end is None:
                return None
            self._text.append(html[at : end.start()])
            return end.start()
        return at

    def walk(self, html: str) -> None:
        at: int | None = 0
        while at is not None and at < len(html):
            tag = html.find("<", at)
            text_end = len(html) if tag < 0 else tag
            if text_end > at:
                self._text.append(unescape(html[at:text_end]))
            if tag < 0:
                break
            after = html[tag + 1 : tag + 2]
            if after.isascii() and after.isalpha():
                at = self._tag(html, tag)
            elif after in ("/", "!", "?"):
                if html.startswith("<!--", tag):
                    end = _COMMENT_END.search(html, tag + 4)
                    at = end and end.end()
                    continue
                end_tag = _END_TAG_NAME.match(html, tag)
                at = html.find(">", tag) + 1 or None
                if end_tag and at:
                    self._end(end_tag[1].lower())
            else:
                self._text.append("<")
                at = tag + 1
        self._close_to(0)


def payload_json(scripts: list[str]) -> str | None:
    """JSON text of the object pushed by the last payload script, values as text."""
    chosen = None
    for text in scripts:
        if PAYLOAD_MARKER in text:
            chosen = text
    if chosen is None:
        return None
    start = chosen.find(PAYLOAD_MARKER) + len("dataLayer.push(")
    try:
        fields = json.dumps(_source_values(chosen, start), ensure_ascii=False)
    except (ValueError, RecursionError):
        return None
    return fields.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _source_values(text: str, start: int) -> dict[str, str]:
    """Fields of the JSON object at ``start``: strings decoded, other values as written."""
    decoder = json.JSONDecoder()
    _, end = decoder.raw_decode(text, start)
    fields, at = {}, _NOT_BLANK.search(text, start + 1).start()
    while at < end - 1:
        key, at = decoder.raw_decode(text, at)
        at = _NOT_BLANK.search(text, text.index(":", at) + 1).start()
        value, after = decoder.raw_decode(text, at)
        fields[key] = value if isinstance(value, str) else text[at:after]
        at = _NOT_BLANK.search(text, after).start()
        if text[at] == ",":
            at = _NOT_BLANK.search(text, at + 1).start()
    return fields


def page_parts_of(html: str | None) -> dict | None:
    """The parts of one page (see the module docstring); None for a NULL page."""
    if html is None:
        return None
    walker = _PageWalker()
    walker.walk(html)
    description = None
    if len(walker.span8) >= 2:
        description = clean_text(walker.span8[1])[DESCRIPTION_SKIP:]
    location = None
    if walker.location is not None:
        location = clean_text(walker.location)[LOCATION_SKIP:]
    return {
        "links": walker.links,
        "payload": payload_json(walker.scripts),
        "items": walker.items,
        "description": description,
        "location_address": location,
    }


def _page_parts_batch(html: pd.Series) -> pd.DataFrame:
    """Arrow-batched ``page_parts_of`` over a column of HTML text."""
    rows = [page_parts_of(h) for h in html.tolist()]
    empty = {"links": None, "payload": None, "items": None, "description": None,
             "location_address": None}
    return pd.DataFrame([r if r is not None else empty for r in rows],
                        columns=list(empty))


# Parsing is a pure function, but it is declared non-deterministic so that the
# optimizer does not copy it into a pushed-down filter, which would parse
# every page a second time.
page_parts = F.pandas_udf(_page_parts_batch, PAGE_PARTS_SCHEMA).asNondeterministic()
