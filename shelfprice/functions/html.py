"""HTML helpers: tag and attribute expressions, plus a small element tree for
the pages whose fields need real nesting (run inside Arrow-batched pandas UDFs).
"""

from __future__ import annotations

import html as _html
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def tags(body: Column, tag: str) -> Column:
    """All opening tags ``<tag ...>`` in a document, in order."""
    return F.regexp_extract_all(body, F.lit(rf"(?is)<{tag}\b[^>]*>"), 0)


def attr(tag_text: Column, name: str) -> Column:
    """An attribute value from one tag's text (double, single or no quotes)."""
    dq = rf'(?is)\s{name}\s*=\s*"([^"]*)"'
    sq = rf"(?is)\s{name}\s*=\s*'([^']*)'"
    bare = rf'(?is)\s{name}\s*=\s*([^\s"\'>]+)'
    return (F.when(tag_text.rlike(dq), F.regexp_extract(tag_text, dq, 1))
            .when(tag_text.rlike(sq), F.regexp_extract(tag_text, sq, 1))
            .when(tag_text.rlike(bare), F.regexp_extract(tag_text, bare, 1)))


def has_attr_value(tag_text: Column, name: str, value: str) -> Column:
    """True when the tag's ``name`` attribute equals ``value`` (case-insensitive)."""
    return F.lower(attr(tag_text, name)) == value.lower()


@pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML/XML character references (named, decimal and hex)."""
    return s.map(lambda v: None if v is None else _html.unescape(v))


# ------------------------------------------------------------ element tree

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "text_parts")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.text_parts = []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        out = []
        for part in self.text_parts:
            out.append(part if isinstance(part, str) else part.text())
        return "".join(out)

    def walk(self):
        for c in self.children:
            yield c
            yield from c.walk()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        self.cur.text_parts.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        self.cur.text_parts.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.text_parts.append(data)


def parse_tree(doc: str) -> Node:
    b = _TreeBuilder()
    b.feed(doc)
    b.close()
    return b.root
