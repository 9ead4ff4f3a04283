"""Labelled pages that the main-text model is trained on.

They are composed from parts: each part is markup with a label, 1 for main text
and 0 for anything around it.  An element keeps the label of the part it came
from; a body without any element around its main text is itself labelled 1.
"""

from __future__ import annotations

from itertools import product

WORDS = "the ship left port at dawn and nobody on the quay saw who was at the wheel that morning"
LONG = f"<p>{WORDS}. {WORDS.capitalize()}.</p>"
SHORT = "<p>It did.</p>"
LINK = f"<a href='/d'>{WORDS}</a>"
LINKS = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>More</a></li></ul>"

BODY = [f"<h1>A ship leaves</h1>{LONG}{SHORT}{LONG}", f"<h2>Report</h2>{LONG}<ul><li>{WORDS}</li><li>one</li></ul>{SHORT}",
        f"{LONG}<blockquote>{WORDS}</blockquote><table><tr><td>port</td><td>dawn</td></tr></table>{SHORT}",
        f"<h1>Sources</h1><p>{WORDS}</p>{LINKS}{SHORT}", f"<h1>A ship</h1><p>{WORDS}</p>{SHORT}<p>{LINK}</p>{SHORT}"]
#: Elements that hold main text.
MAIN = ["article", "main", "div class='content'", "div class='article-body'", "div class='post-content'",
        "section class='entry text'", "div id='story'", "div"]
#: Elements around it, with what they usually hold.
AROUND = [("nav", LINKS), ("header", f"<p>The Daily</p>{LINKS}"), ("footer", "<p>All rights reserved 2020</p>"),
          ("aside", f"<h3>Related</h3>{LINKS}"), ("div class='sidebar'", f"<h3>Popular</h3>{LINKS}"),
          ("div class='menu'", LINKS), ("div class='breadcrumbs'", "<a href='/'>Home</a>"),
          ("div class='ad'", f"<p>{WORDS}</p>"), ("div class='advert banner'", f"{WORDS}"), ("div class='ads sponsored promo'", f"{WORDS}"),
          ("div class='cookie notice'", f"<p>We use cookies. {WORDS}</p>"), ("div class='popup modal'", "<p>Accept</p>"),
          ("form", "<label>Mail</label><p>Sign up</p>"), ("div class='newsletter subscribe signup'", "<p>Get our letters</p>"),
          ("div class='comments'", f"<div class='comment'><p>{WORDS}</p></div>" * 3), ("section id='comments'", f"<h3>2 comments</h3>{LONG * 3}"),
          ("div class='related share social'", LINKS), ("div class='footer copyright'", "<p>Contact</p>"), ("div class='header nav'", LINKS)]


def element(opening: str, inside: str, label: int) -> str:
    return f"<{opening} data-label='{label}'>{inside}</{opening.split()[0]}>"


def labelled_pages() -> list[str]:
    """Pages with ``data-label`` on every part; elements inside a part share its label."""
    pages = []
    for number, (main, body) in enumerate(product(MAIN, BODY)):
        parts = [element(opening, inside, 0) for opening, inside in AROUND[number % 3::3]]
        inner = element(*AROUND[(number * 5) % len(AROUND)], 0)
        half = len(parts) // 2
        text = element(main, body + inner * (number % 2), 1)
        pages.append(f"<html><body>{''.join(parts[:half])}{text}{''.join(parts[half:])}</body></html>")
    for number, body in enumerate(BODY * 4):
        before, after = (element(*AROUND[(number * step) % len(AROUND)], 0) for step in (3, 7))
        pages.append(f"<html>{element('body', before + body + after, 1)}</html>")
    return pages
