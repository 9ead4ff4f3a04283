"""Page scanning: broken markup loses nothing, and long pages take time in proportion; pages are made up."""

import time

import pytest

from wirebell.functions.markup import scan
from wirebell.functions.tags import tokens


def links(html):
    return [(href, text) for _, href, text in scan(html, article=False).anchor_rows()]


@pytest.mark.parametrize("html, expected", [
    ('<a href="/view?id=1"">One</a> <a href="/2">Two</a>', [("/view?id=1", "One"), ("/2", "Two")]),
    ("<a href='/1' '>One</a> it's <a href=/2?q=\"x>Two</a>", [("/1", "One"), ('/2?q="x', "Two")]),
    ('<a title="a > b" href="/1">One</a>', [("/1", "One")]),
    ('<a href = "/1" data-x=>One</a>', [("/1", "One")]),
    ('<script>if (a<b) { "<a href=/no>" }</script><a href="/1">One</a>', [("/1", "One")]),
    ('<a href="/1">One</a><a href="/cut', [("/1", "One")]),
    ("<!-- <a href=/no> --><a>none</a>", [(None, "none")]),
])
def test_links(html, expected):
    assert links(html) == expected


def test_a_stray_quote_keeps_the_container():
    page = scan('<body><p>Menu</p><article class="a""><h1>T</h1><strong>Q</strong></article></body>', anchors=False)
    name, container = page.chosen_container()
    assert (name, container.text_value(), page.title()) == ("article", "TQ", "T")
    assert [text for _, text, _ in page.block_rows()] == ["Q"]


def test_tokens():
    got = list(tokens('a<br/>&amp;<SCRIPT x="1">1</2</script ><!--c--><!doctype html></p>b < c'))
    assert got == [("text", "", "a"), ("start", "br", "/"), ("text", "", "&amp;"), ("start", "script", ' x="1"'),
                   ("raw", "script", "1</2"), ("end", "script", ""), ("comment", "", "c"), ("end", "p", ""),
                   ("text", "", "b < c")]


@pytest.mark.parametrize("piece", ["<a ", "<a>", "<div>", "<!", "<a x='", "<p><li>", "</div>", '<a x="1" y=">', "<script>", "<!--"])
def test_a_page_of_one_megabyte_is_read_in_one_pass(piece):
    start = time.process_time()
    scan(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20  # quadratic time would be hours
