"""Main text of pages: what stays, what goes, and broken markup; all pages are made up for the test."""

import time

import pytest

from wirebell.llm.extraction import default_model, main_blocks

LONG = "The ship left port at dawn and nobody on the quay saw who was at the wheel"
NAV = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>It</a></li></ul></nav>"
LINKS = "<ul><li><a href=/1>First</a></li><li><a href=/2>Second</a></li></ul>"
FOOTER = "<footer>&copy; The Daily</footer>"


@pytest.mark.parametrize("html, blocks", [
    (f"<script>if(a<b){{x()}}</script>{NAV}<article><h1>T</h1><p>{LONG}</article>{FOOTER}", ["T", LONG]),
    (f'{NAV}<article class="a""><h1>T</h1><p>{LONG}</p></article>{FOOTER}', ["T", LONG]),
    (f"{NAV}<article><h1>T</h1><p>{LONG}</p>{LINKS}<p>End.</p></article>{FOOTER}", ["T", LONG, "First", "Second", "End."]),
    (f"{NAV}<h1>T</h1><p>{LONG}</p><p>It did.</p><div class=footer>2020</div>", ["T", LONG, "It did."]),
    (f"{NAV}<div><h2>T</h2><p>{LONG}</p><p>Yes.</p></div><aside>{LINKS}</aside>", ["T", LONG, "Yes."]),
    (f"<main><div class=row><h1>T</h1><p>{LONG}</p></div><div class=sidebar>{LINKS}</div></main>", ["T", LONG]),
    (f"<article><p>{LONG}</p><section id=comments><h3>1 comment</h3><p>{LONG}</p></section></article>", [LONG]),
    (f"<article><p>{LONG}</p><pre>x = 1</pre><svg/><figure><figcaption>A&nbsp;ship</figcaption></figure></article>",
     [LONG, "x = 1", "A ship"]),
    (f"{NAV}{FOOTER}", []), ("", []), ("<p", []),
])
def test_main_blocks(html, blocks):
    assert main_blocks(f"<html><body>{html}</body></html>" if len(html) > 2 else html, default_model()) == blocks


@pytest.mark.parametrize("html", [piece * (1_000_000 // len(piece)) for piece in ("<a ", "<div>", "<ul><li><ul>", "<p><td>", "<a x='")]
                         + ["<ul><li><ul>" + "<div>" * 50_000 + "<li></li>" * 50_000], ids=lambda html: html[:12])
def test_long_broken_pages_take_time_in_proportion(html):
    start = time.process_time()
    main_blocks(html, default_model())
    assert time.process_time() - start < 30  # quadratic time would be hours
