"""Field extraction from stored pages of the player site.

The pages are real HTML with nested `div`s, which regular expressions do
not select reliably, and Spark has no HTML functions. Each page is
therefore parsed once, inside a vectorised (Arrow-batched) pandas UDF, with
the standard library's tokenizer into a light element tree; the UDF returns
every field of the page as one struct so no page is parsed twice. Character
references are decoded (`&iacute;` is í) and CRLF pages read like LF pages.
A page that cannot be read yields the no-data default, never an error.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import NO_DATA, SITE_ROOT
from touchline.functions.shipping import ship_to_workers

# Class attribute of the profile's details block, matched exactly.
DETAILS_CLASS = "col taula-dades pl-0 pr-0 pb-0 pt-0 pt-2 pb-2 d-flex align-items-center"

# Labels of the profile rows read by label, in output order: birth date,
# birthplace, birth country, height and weight.
PROFILE_LABELS = [
    "Fecha de nacimiento:",
    "Lugar de nacimiento:",
    "País de nacimiento:",
    "Altura:",
    "Peso:",
]

# Elements that never hold content, so they are never left open.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# One word, or two words joined by any one character, letters of any script.
_POSITION = re.compile(r"[^\W\d_]+(?:.[^\W\d_]+)?")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return (c for c in self.children if isinstance(c, Element))

    def descendants(self):
        waiting = [*self.elements()][::-1]
        while waiting:
            el = waiting.pop()
            yield el
            waiting.extend([*el.elements()][::-1])

    def find(self, tag: str, cls: str | None = None, exact_class: str | None = None):
        for el in self.descendants():
            if el.tag != tag:
                continue
            if cls is not None and cls not in el.classes():
                continue
            if exact_class is not None and el.attrs.get("class") != exact_class:
                continue
            return el
        return None

    def find_all(self, tag: str, cls: str | None = None):
        return [el for el in self.descendants() if el.tag == tag and (cls is None or cls in el.classes())]

    def text(self) -> str:
        parts, waiting = [], self.children[::-1]
        while waiting:
            c = waiting.pop()
            if isinstance(c, Element):
                waiting.extend(c.children[::-1])
            else:
                parts.append(c)
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(el)
        if tag not in _VOID:
            self.current = el

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(el)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    builder.close()
    return builder.root


def first_link(html: str | None) -> str | None:
    """href of the first link with an href inside the page's first table."""
    if not html:
        return None
    try:
        table = parse(html).find("table")
        if table is None:
            return None
        for a in table.find_all("a"):
            if "href" in a.attrs:
                return a.attrs["href"]
    except Exception:
        return None
    return None


def _collapse(text: str) -> str:
    return " ".join(text.split())


def detail_rows(root: Element) -> list[Element]:
    """Rows of the details block, minus the second to last when there are two or more."""
    block = root.find("div", exact_class=DETAILS_CLASS)
    if block is None:
        return []
    rows = block.find_all("div", "row")
    if len(rows) >= 2:
        del rows[-2]
    return rows


def _photo(root: Element) -> str:
    holder = root.find("div", "carousel-inner")
    img = holder.find("img") if holder is not None else None
    if img is None or "src" not in img.attrs:
        return NO_DATA
    return SITE_ROOT + img.attrs["src"][6:]


def _full_name(rows: list[Element]) -> str:
    if not rows:
        return NO_DATA
    cell = rows[0].find("div", "col-md-9")
    if cell is None:
        return NO_DATA
    return cell.text().replace("  ", "").replace("\n", "").replace("\r", "")


def _labelled(rows: list[Element], label: str) -> str:
    for row in rows:
        children = list(row.elements())
        if children and children[0].text().strip() == label:
            return children[1].text().strip() if len(children) > 1 else NO_DATA
    return NO_DATA


def _position(rows: list[Element]) -> str:
    for row in rows:
        cell = row.find("div", "float-left")
        if cell is not None:
            text = cell.text().strip()
            return text if _POSITION.fullmatch(text) else NO_DATA
    return NO_DATA


def profile_fields(html: str | None) -> dict:
    """All fields of one profile page; missing ones are the no-data default."""
    empty = {
        "photo": NO_DATA, "rows": [], "full_name": NO_DATA,
        "labels": [{"label": lb, "value": NO_DATA} for lb in PROFILE_LABELS], "position": NO_DATA,
    }
    if not html:
        return empty
    try:
        root = parse(html)
        rows = detail_rows(root)
        return {
            "photo": _photo(root),
            "rows": [_collapse(r.text()) for r in rows],
            "full_name": _full_name(rows),
            "labels": [{"label": lb, "value": _labelled(rows, lb)} for lb in PROFILE_LABELS],
            "position": _position(rows),
        }
    except Exception:
        return empty


PROFILE_TYPE = T.StructType([
    T.StructField("photo", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StringType())),
    T.StructField("full_name", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("value", T.StringType()),
    ]))),
    T.StructField("position", T.StringType()),
])


@F.pandas_udf(PROFILE_TYPE)
def _profile_udf(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([profile_fields(h) for h in pages], columns=[f.name for f in PROFILE_TYPE.fields])


@F.pandas_udf(T.StringType())
def _first_link_udf(pages: pd.Series) -> pd.Series:
    return pd.Series([first_link(h) for h in pages], dtype=object)


def profile(html: Column) -> Column:
    """Struct of photo, rows, full_name, labels (label, value) and position.

    Marked nondeterministic so that Spark parses a page once instead of
    copying the call into every filter and column that uses it.
    """
    ship_to_workers()
    return _profile_udf.asNondeterministic()(html)


def search_first_link(html: Column) -> Column:
    """The first result link of a search page, as written, or null."""
    ship_to_workers()
    return _first_link_udf(html)
