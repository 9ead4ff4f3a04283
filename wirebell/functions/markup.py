"""A small streaming HTML scanner for article and search pages.

Spark has no HTML parser (``xpath`` rejects unclosed ``<br>``), so page
extraction runs this scanner on Arrow batches: each task scans its own
pages in one pass.  ``wirebell.functions.tags`` cuts the page into tokens, and
entities are decoded with the standard library's HTML5 rules.  Tree building
follows HTML5 closely enough for news pages: void elements, end tags that
close open descendants, an implied ``</p>`` before block elements, one open
``<a>`` and ``<li>`` at a time, and an implied ``<body>``.

What it records:

* anchors in document order with ``href`` (entities decoded, ``None`` when the
  attribute is absent) and descendant text;
* the heading: the first element that is an ``h1`` or carries one of the
  heading classes, and the text of ``<title>``;
* the article container: the first ``<article>`` or element with one of the
  body classes, with its inner HTML and text, and the same for ``<body>``;
* ``<strong>`` blocks (nested ones too) with inner HTML and text, and whether
  they lie inside the container or the body.

Inner HTML is re-serialised the way DOM serialisers do: tag names lower case,
attributes double-quoted, and ``&``, ``<``, ``>`` and NBSP escaped in text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from html.entities import html5

from wirebell.functions.tags import tokens

# JavaScript's white space for String.prototype.trim: tab, LF, VT, FF, CR,
# space separators (Zs), line and paragraph separators, and the BOM.
JS_WHITESPACE = ("\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                 "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff")

VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
                           "link", "meta", "param", "source", "track", "wbr"})
RAW_TEXT_ELEMENTS = frozenset({"script", "style", "xmp", "iframe", "noembed", "noframes", "plaintext"})
# start tags that close an open <p>
CLOSES_P = frozenset({"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
                      "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
                      "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p",
                      "pre", "section", "summary", "table", "ul", "dd", "dt"})
HEAD_ELEMENTS = frozenset({"html", "head", "title", "meta", "link", "style", "script", "base", "noscript",
                           "template"})

HEADING_TAGS = ("h1",)
HEADING_CLASSES = ("title", "article-title", "headline")
CONTAINER_TAGS = ("article",)
CONTAINER_CLASSES = ("article-content", "content", "article-body", "text")


def js_trim(text: str) -> str:
    return text.strip(JS_WHITESPACE)


def escape_text(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\xa0", "&nbsp;")


def escape_attr(value: str) -> str:
    return value.replace("&", "&amp;").replace('"', "&quot;").replace("\xa0", "&nbsp;")


def _start_tag(tag: str, attrs) -> str:
    parts = [tag]
    for name, value in attrs:
        parts.append(f'{name}="{escape_attr(value or "")}"')
    return "<" + " ".join(parts) + ">"


class _Record:
    __slots__ = ("tag", "attrs", "text", "html", "in_container", "in_body")

    def __init__(self, tag, attrs, want_html):
        self.tag = tag
        self.attrs = attrs
        self.text = []
        self.html = [] if want_html else None
        self.in_container = False
        self.in_body = False

    def text_value(self) -> str:
        return "".join(self.text)

    def html_value(self) -> str:
        return "".join(self.html) if self.html is not None else ""


def _has_class(attrs, classes) -> bool:
    for name, value in attrs:
        if name == "class" and value:
            tokens = value.split()
            return any(c in tokens for c in classes)
    return False


_ATTR = re.compile(r"""([^\s"'>/=][^\s"'>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
# raw elements in whose contents references are decoded
_RAW_TEXT_DECODED = frozenset({"textarea", "title"})


_REFERENCE = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*)(;?))")


def unescape_attr(value: str) -> str:
    """Decode entities as in attribute values: a name without ``;`` stays when ``=``, a letter or a digit follows.

    So the query string ``?id=1&section=2&copy=3`` is left alone.
    """
    def decode(m):
        if m[1] is None:
            return unescape(m[0])
        if not m[2] and value.startswith("=", m.end()):
            return m[0]
        return html5.get(m[1] + m[2], m[0])

    return _REFERENCE.sub(decode, value)


def _attributes(text: str):
    out, seen = [], set()
    for m in _ATTR.finditer(text):
        name = m.group(1).lower()
        if name in seen:
            continue
        seen.add(name)
        value = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out.append((name, unescape_attr(value) if value is not None else None))
    return out


class PageScanner:
    """One pass over a page; see the module docstring for what is kept."""

    def __init__(self, anchors: bool = True, article: bool = True,
                 heading_tags=HEADING_TAGS, heading_classes=HEADING_CLASSES,
                 container_tags=CONTAINER_TAGS, container_classes=CONTAINER_CLASSES,
                 block_tag: str = "strong"):
        self.want_anchors = anchors
        self.want_article = article
        self.heading_tags, self.heading_classes = heading_tags, heading_classes
        self.container_tags, self.container_classes = container_tags, container_classes
        self.block_tag = block_tag
        self.stack: list[tuple[str, _Record | None]] = []
        self.opened: dict[str, list[int]] = defaultdict(list)  # places in the stack, by tag
        self.collectors: list[_Record] = []
        self.anchors: list[_Record] = []
        self.blocks: list[_Record] = []
        self.titles: list[_Record] = []
        self.heading: _Record | None = None
        self.container: _Record | None = None
        self.body: _Record | None = None
        self.body_open = False
        self.container_open = False
        self.raw_depth = 0

    # -- tree building -------------------------------------------------
    def _open(self, tag, attrs):
        for rec in self.collectors:
            if rec.html is not None:
                rec.html.append(_start_tag(tag, attrs))
        record = self._record_for(tag, attrs)
        if tag in VOID_ELEMENTS:
            # an empty element can be the heading or the container, but holds nothing
            if record is not None and record is self.container:
                self.container_open = False
            return
        self._push(tag, record)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1

    def _push(self, tag, record):
        self.opened[tag].append(len(self.stack))
        self.stack.append((tag, record))
        if record is not None:
            self.collectors.append(record)

    def _record_for(self, tag, attrs):
        record = None
        if tag == "body" and self.body is None:
            record = self.body = _Record(tag, attrs, self.want_article)
            self.body_open = True
        if self.want_anchors and tag == "a":
            record = _Record(tag, attrs, False)
            self.anchors.append(record)
        if not self.want_article:
            return record
        if tag == "title":
            record = _Record(tag, attrs, False)
            self.titles.append(record)
        if self.heading is None and (tag in self.heading_tags or _has_class(attrs, self.heading_classes)):
            record = record or _Record(tag, attrs, False)
            self.heading = record
        if self.container is None and (tag in self.container_tags or _has_class(attrs, self.container_classes)):
            record = record if record is not None and record.html is not None else (record or _Record(tag, attrs, True))
            if record.html is None:
                record.html = []
            self.container = record
            self.container_open = True
        if tag == self.block_tag:
            block = record if record is not None else _Record(tag, attrs, True)
            if block.html is None:
                block.html = []
            block.in_container = self.container_open and self.container is not block
            block.in_body = self.body_open
            self.blocks.append(block)
            record = block
        return record

    def _close_top(self):
        tag, record = self.stack.pop()
        self.opened[tag].pop()
        if record is not None:
            self.collectors.remove(record)
            if record is self.container:
                self.container_open = False
            if record is self.body:
                self.body_open = False
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth -= 1
        for rec in self.collectors:
            if rec.html is not None:
                rec.html.append(f"</{tag}>")

    def _close_until(self, tag):
        if self.opened[tag]:
            place = self.opened[tag][-1]
            while len(self.stack) > place:
                self._close_top()

    def _implied_body(self):
        if self.body is None and self.want_article:
            self.body = _Record("body", [], True)
            self.body_open = True
            self._push("body", self.body)

    # -- parser callbacks ---------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_ELEMENTS and tag != "body":
            self._implied_body()
        if tag in CLOSES_P:
            self._close_until("p")
        if tag == "li" and self.opened["li"][-1:] > max(self.opened["ul"][-1:], self.opened["ol"][-1:]):
            self._close_until("li")
        if tag == "a":
            self._close_until("a")
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        # what follows </body> still belongs to the body
        if tag in VOID_ELEMENTS or tag in ("body", "html"):
            return
        self._close_until(tag)

    def handle_data(self, data):
        if not data:
            return
        if self.body is None and data.strip(JS_WHITESPACE) and not self.stack_has_head():
            self._implied_body()
        raw = self.raw_depth > 0
        for rec in self.collectors:
            rec.text.append(data)
            if rec.html is not None:
                rec.html.append(data if raw else escape_text(data))

    def stack_has_head(self):
        return any(self.opened[t] for t in ("head", "title", "script", "style"))

    def handle_comment(self, data):
        for rec in self.collectors:
            if rec.html is not None:
                rec.html.append(f"<!--{data}-->")

    def feed(self, html: str) -> None:
        """Build the tree of the whole page as its tokens arrive."""
        for kind, name, text in tokens(html):
            if kind == "start":
                if text.endswith("/") and (len(text) == 1 or text[-2] in " \t\n\r\f\"'"):
                    text = text[:-1]  # self-closing syntax; void elements close themselves
                self.handle_starttag(name, _attributes(text) if text else [])
            elif kind == "end":
                self.handle_endtag(name)
            elif kind == "comment":
                self.handle_comment(text)
            else:
                self.handle_data(text if kind == "raw" and name not in _RAW_TEXT_DECODED else unescape(text))

    # -- results -------------------------------------------------------
    def anchor_rows(self):
        """``(pos, href, text)`` of every anchor; text trimmed of JS white space."""
        rows = []
        for pos, rec in enumerate(self.anchors):
            href = None
            for name, value in rec.attrs:
                if name == "href":
                    href = value if value is not None else ""
                    break
            rows.append((pos, href, js_trim(rec.text_value())))
        return rows

    def title(self) -> str:
        heading = js_trim(self.heading.text_value()) if self.heading is not None else ""
        if heading:
            return heading
        return js_trim("".join(r.text_value() for r in self.titles))

    def chosen_container(self) -> tuple[str, _Record | None]:
        """The container when it has non-empty inner HTML, else ``body``."""
        if self.container is not None and self.container.html_value() != "":
            return self.container.tag, self.container
        return "body", self.body

    def block_rows(self):
        """``(pos, text, inner_html)`` of blocks inside the chosen container."""
        name, chosen = self.chosen_container()
        use_body = chosen is None or chosen is self.body
        rows = []
        for rec in self.blocks:
            inside = rec.in_body if use_body else rec.in_container
            if inside:
                rows.append((len(rows), js_trim(rec.text_value()), rec.html_value()))
        return rows


def scan(html: str | None, anchors: bool = True, article: bool = True) -> PageScanner:
    scanner = PageScanner(anchors=anchors, article=article)
    if html:
        scanner.feed(html)
    return scanner
