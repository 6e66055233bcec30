"""Tests for extracting text from malformed HTML. The malformed markup is synthetic."""

import time
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidlens.functions.markup import read_auction_pages, read_listing_pages
from tests.rows import card_html, ended_html, live_html


def read(html):
    return next(read_auction_pages([html], max_rows=8))


def parse_cards(html):
    return next(read_listing_pages([html]))


@pytest.mark.parametrize(
    "rows, cells",
    [
        ("<tr><td>a<td>b<tr><td>c", [["a", "b"], ["c"]]),
        ("<TBODY><TR><TD>a</TD></TR></TBODY>", [["a"]]),
        ("<tr><td><img src=x><b>a</b><br/>b</td></tr>", [["ab"]]),
        ("<tr><td><b>a</td><td>b</b></td></tr>", [["a", "b"]]),
        ("<tr><th>head<td>a</tr>", [["a"]]),
        ('<tr><td title="1 > 0 <td>">a</td></tr>', [["a"]]),
        ("<tr><td>1 < 2 &amp;&#33;&nbsp;</td></tr>", [["1 < 2 &!\xa0"]]),
        ("<tr><td>a<!-- <td>x -->b<script>'<td>'</script></td></tr>", [["ab"]]),
        ("<tr><td>a<table><tr><td>b</table><td>c", [["ab", "b", "c"], ["b"]]),
    ],
)
def test_cell_boundaries_match_browser_parsing(rows, cells):
    assert read(live_html(9, [rows]))["rows"] == cells


@pytest.mark.parametrize(
    "decoy",
    [
        '<!-- <span class="won_price">$1</span> -->',
        "<script>x = '<span class=\"won_price\">$1</span>'</script>",
        '<span class="won_price_label">1</span>',
        '<span class="Won_Price">1</span>',
        '<span data-class="won_price">1</span>',
        '<table id="bid-history-old"><tr><td>x</td></tr></table>',
    ],
)
def test_look_alike_markup_is_ignored(decoy):
    page = live_html(9, [2, 1])
    assert read(decoy + page) == read(page)


@pytest.mark.parametrize(
    "attributes",
    [
        "class=won_price",
        "CLASS = 'big\twon_price'",
        'id=a class="won&#95;price" class="other"',
    ],
)
def test_class_tokens_match_across_attribute_syntaxes(attributes):
    assert read(f"<b {attributes}>$<b>1</b>0</b>!")["won_price"] == "$10"


def test_lock_requires_class_and_style_on_same_element():
    assert read(live_html(9, locked=True))["is_locked"]
    assert not read('<div style="display: block;">' + live_html(9))["is_locked"]


def test_retail_value_is_parsed_only_inside_price_breakdown():
    unrelated_link = '<a class="float-right">Help</a>'
    assert read(unrelated_link + ended_html(retail="$7"))["retail_value"] == "$7"
    empty_breakdown = ended_html(retail=None) + '<div class="price-breakdown"></div>'
    assert read(empty_breakdown + unrelated_link)["retail_value"] is None


def test_pages_with_identical_tags_keep_their_own_text():
    first, second = read_auction_pages(
        [live_html(9, [1]), live_html(8, [2])], max_rows=8
    )
    assert (first["timer"], first["rows"][0][2]) == ("00:00:09", "$0.01")
    assert (second["timer"], second["rows"][0][2]) == ("00:00:08", "$0.02")


def test_long_pages_are_fully_parsed():
    assert read("<p>filler</p>" * 20_000 + ended_html("bo"))["winner"] == "bo"


def test_href_does_not_leak_between_adjacent_cards():
    assert [card["href"] for card in parse_cards(card_html(None) + card_html("b"))] == [
        None,
        "b",
    ]


def test_links_keep_query_parameters_that_resemble_entities():
    assert (
        parse_cards(card_html("a?x=1&amp;y=2&copy=3"))[0]["href"] == "a?x=1&y=2&copy=3"
    )


@given(st.lists(st.text(), min_size=1, max_size=4))
def test_escaped_text_round_trips(texts):
    row = "<tr>" + "".join(f"<td>{escape(text)}" for text in texts)
    assert read(live_html(9, [row]))["rows"] == [texts]


@given(st.integers(0, 600), st.text("<>/=\"'!-& atd", max_size=12))
def test_malformed_pages_never_raise(offset, noise):
    for html in (live_html(9, [2, 1]), ended_html(), card_html("a")):
        assert "rows" in read(html[:offset] + noise + html[offset:])
        assert len(parse_cards(html[:offset] + noise)) <= 1


@pytest.mark.parametrize(
    "html, text",
    [
        ('<dl><dd class="won_price"> <dt>Lot 7</dl>', " "),
        ('<ul><li class="won_price">$1.00<li>3 bids</ul>', "$1.00"),
        ('<ul><li class="won_price"><div><b>$1.00<li>3 bids</ul>', "$1.00"),
        ('<ul><li class="won_price">$1<ol><li>.0<li>0</ol><li>3 bids</ul>', "$1.00"),
        ('<p class="won_price">$1.00<li>3 bids', "$1.00"),
    ],
)
def test_unclosed_element_ends_at_next_sibling(html, text):
    assert read(html)["won_price"] == text


@pytest.mark.parametrize("tags", ["<div>", "<b></i>", "<span><ul><li>"])
def test_unclosed_tags_parse_in_linear_time(tags):
    def measure_parse_time(count):
        start = time.thread_time()
        assert read(tags * count + ended_html())["won_price"] == "$0.16"
        return time.thread_time() - start

    assert min(measure_parse_time(20_000) for _ in range(3)) < 40 * measure_parse_time(
        2_000
    )
