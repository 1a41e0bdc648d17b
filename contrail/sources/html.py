"""Review field extraction from stored HTML listing pages.

Spark's XPath functions need well-formed XML and fail on the unclosed ``<br>``
tags real pages carry, so pages are parsed with Python's lenient
``html.parser`` inside a Python UDF: one pass per page, no
shuffle, and every other column stays in the JVM.

Selectors supported are the ones listing pages need: ``tag[attr='value']``
and ``.class`` (matched against whole class tokens). A node's text is the
concatenation of all descendant text with entities decoded; tags, including
``<br>``, add no characters. An end tag closes the nearest open element with
that name; a stray end tag is ignored; a truncated page yields the nodes that
were opened before the cut.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workers get this module's parser with the UDF itself, so they need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                           "meta", "param", "source", "track", "wbr"})


@dataclass(frozen=True)
class Selector:
    """``tag[attr='value']`` when ``attr`` is set, or ``.css_class`` when ``css_class`` is set."""
    tag: str | None = None
    attr: str | None = None
    value: str | None = None
    css_class: str | None = None

    def matches(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.attr is not None and attrs.get(self.attr) != self.value:
            return False
        if self.css_class is not None and self.css_class not in (attrs.get("class") or "").split():
            return False
        return True


# The review fields of a listing page, in output order.
REVIEW_FIELDS = {
    "rating": Selector(tag="span", attr="itemprop", value="ratingValue"),
    "date": Selector(tag="time", attr="itemprop", value="datePublished"),
    "header": Selector(css_class="text_header"),
    "body": Selector(css_class="text_content"),
}
REVIEW_CONTAINER = Selector(tag="article", attr="itemprop", value="review")
REVIEW_KEY_CLASS = re.compile(r"^review-(\d+)$")


class _FieldParser(HTMLParser):
    def __init__(self, fields: dict[str, Selector]):
        super().__init__(convert_charrefs=True)
        self.fields = fields
        self.texts: dict[str, list[list[str]]] = {name: [] for name in fields}
        self.keys: dict[str, list[int | None]] = {name: [] for name in fields}
        self.stack: list[tuple[str, list[list[str]], int | None]] = []
        self.open_buffers: list[list[str]] = []

    def _current_key(self) -> int | None:
        for _, _, key in reversed(self.stack):
            if key is not None:
                return key
        return None

    def handle_starttag(self, tag, attrs):
        a = {k: (v or "") for k, v in attrs}
        buffers = []
        for name, sel in self.fields.items():
            if sel.matches(tag, a):
                buf: list[str] = []
                self.texts[name].append(buf)
                self.keys[name].append(self._current_key())
                buffers.append(buf)
        if tag in VOID_ELEMENTS:
            return
        key = None
        if REVIEW_CONTAINER.matches(tag, a):
            for token in (a.get("class") or "").split():
                m = REVIEW_KEY_CLASS.match(token)
                if m:
                    key = int(m.group(1))
                    break
        self.stack.append((tag, buffers, key))
        self.open_buffers.extend(buffers)

    def handle_startendtag(self, tag, attrs):
        # <x/> has no content: a matching node gets empty text
        a = {k: (v or "") for k, v in attrs}
        for name, sel in self.fields.items():
            if sel.matches(tag, a):
                self.texts[name].append([])
                self.keys[name].append(self._current_key())

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                # open buffers follow the stack, so the closed nodes' buffers are the last ones
                closed = sum(len(buffers) for _, buffers, _ in self.stack[i:])
                del self.open_buffers[len(self.open_buffers) - closed:]
                del self.stack[i:]
                return

    def handle_data(self, data):
        for b in self.open_buffers:
            b.append(data)


def extract_fields(html: str | None, fields: dict[str, Selector] = REVIEW_FIELDS):
    """Texts of every node matching each selector, in document order, plus the
    review key of the enclosing review container (None outside one)."""
    p = _FieldParser(fields)
    if html:
        p.feed(html)
        p.close()
    return ({name: ["".join(b) for b in p.texts[name]] for name in fields},
            {name: p.keys[name] for name in fields})


PAGE_FIELDS_TYPE = T.StructType(
    [T.StructField(name, T.ArrayType(T.StringType())) for name in REVIEW_FIELDS]
    + [T.StructField(f"{name}_keys", T.ArrayType(T.LongType())) for name in REVIEW_FIELDS])


# Pages are large: an Arrow batch would hold 10,000 of them at once, a plain UDF gets few at a time.
@F.udf(PAGE_FIELDS_TYPE, useArrow=False)
def _page_fields_udf(html: str | None) -> tuple:
    texts, keys = extract_fields(html)
    return (*[texts[name] for name in REVIEW_FIELDS], *[keys[name] for name in REVIEW_FIELDS])


def review_fields(html: str | Column) -> Column:
    """Struct of arrays: ``rating``, ``date``, ``header``, ``body`` texts in document
    order and, for each, ``<field>_keys`` with the enclosing review key."""
    # Spark copies a deterministic expression into every filter and column that uses it.
    parse_once = _page_fields_udf.asNondeterministic()
    return parse_once(F.col(html) if isinstance(html, str) else html)


@dataclass
class _Article:
    """A review container: its depth among open elements, its key, its field texts, and whether its end tag was seen."""
    depth: int
    key: int | None
    texts: dict[str, list[list[str]]]
    ended: bool = False


class _ArticleParser(_FieldParser):
    """Also notes in which review container each field stands."""

    def __init__(self, fields: dict[str, Selector]):
        super().__init__(fields)
        self.articles: list[_Article] = []
        self.open_articles: list[_Article] = []

    def _start(self, handle, tag, attrs):
        before = {name: len(texts) for name, texts in self.texts.items()}
        handle(tag, attrs)
        if self.open_articles:
            for name, texts in self.texts.items():
                self.open_articles[-1].texts[name].extend(texts[before[name]:])

    def handle_starttag(self, tag, attrs):
        self._start(super().handle_starttag, tag, attrs)
        if REVIEW_CONTAINER.matches(tag, {k: (v or "") for k, v in attrs}):
            article = _Article(len(self.stack) - 1, self.stack[-1][2], {name: [] for name in self.fields})
            self.articles.append(article)
            self.open_articles.append(article)

    def handle_startendtag(self, tag, attrs):
        self._start(super().handle_startendtag, tag, attrs)

    def handle_endtag(self, tag):
        before = len(self.stack)
        super().handle_endtag(tag)
        depth = len(self.stack)
        while depth < before and self.open_articles and self.open_articles[-1].depth >= depth:
            # Elements inside the one that the tag names close without an end tag of their own.
            article = self.open_articles.pop()
            article.ended = article.depth == depth


def whole_articles(html: str | None) -> list[tuple[int, str | None, str, str, str]]:
    """``(review key, rating, date, header, body)`` of every whole review container, in document order.

    A whole one has its end tag, a key, one date, one header, one body and at
    most one rating. A field belongs to the innermost container around it.
    """
    p = _ArticleParser(REVIEW_FIELDS)
    p.feed(html or "")
    p.close()
    found = []
    for article in p.articles:
        texts = {name: ["".join(t) for t in article.texts[name]] for name in REVIEW_FIELDS}
        single = all(len(texts[name]) == 1 for name in ("date", "header", "body"))
        if article.ended and article.key is not None and single and len(texts["rating"]) <= 1:
            found.append((article.key, *[texts[name][0] if texts[name] else None for name in REVIEW_FIELDS]))
    return found


ARTICLES_TYPE = T.StructType([T.StructField("review_key", T.ArrayType(T.LongType()))] + [
    T.StructField(f"{name}_text", T.ArrayType(T.StringType())) for name in REVIEW_FIELDS])


@F.udf(ARTICLES_TYPE, useArrow=False)
def _articles_udf(html: str | None) -> tuple:
    articles = whole_articles(html)
    return tuple([article[i] for article in articles] for i in range(len(ARTICLES_TYPE)))


def review_articles(html: str | Column) -> Column:
    """Struct of arrays with one place for each whole review container of a page (see ``whole_articles``)."""
    return _articles_udf.asNondeterministic()(F.col(html) if isinstance(html, str) else html)
