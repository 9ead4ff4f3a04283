"""Tokens of an HTML page: tags, text, comments, and the raw contents of scripts and the like.

Tags end where browsers end them: a quote opens a value only after ``=``, so a
stray quote is part of the tag and hides nothing behind it.  The contents of
``script``, ``style`` and other raw elements reach to their end tag, whatever
they hold.  Every part of a page is read once, so the time grows in proportion
to its length, on broken pages too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Elements whose contents are no markup.
RAW_ELEMENTS = frozenset({"script", "style", "xmp", "iframe", "noembed", "noframes", "textarea", "title"})
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in RAW_ELEMENTS}

# the possessive repeats (*+, ++) never try a part of the page again
TOKEN = re.compile(
    r"<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>"
    r"|<!--(.*?)(?:-->|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|(<(?=/?+[A-Za-z]))", re.S)


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, text)`` of each token in page order.

    Kinds are ``start`` (``text`` has the attributes as written), ``end``,
    ``text``, ``raw`` (the contents of the raw element ``name``) and ``comment``.
    References like ``&amp;`` are left as they are.  A tag that the end of the
    page cuts off is left out, with all that would belong to it.
    """
    position = 0
    while match := TOKEN.search(html, position):
        if match.start() > position:
            yield "text", "", html[position:match.start()]
        position = match.end()
        if match[5]:
            return
        if match[2] is None:
            if match[4] is not None:
                yield "comment", "", match[4]
            continue
        name = match[2].lower()
        if match[1]:
            yield "end", name, ""
            continue
        yield "start", name, match[3]
        if name in RAW_ELEMENTS:
            end = RAW_END[name].search(html, position)
            start, position = position, end.start() if end else len(html)
            if position > start:
                yield "raw", name, html[start:position]
    if position < len(html):
        yield "text", "", html[position:]
