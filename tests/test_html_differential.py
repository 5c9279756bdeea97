"""The library's walker against the standard-library reference walker on every real page."""

import pyarrow.parquet as pq
import pytest

import html_reference as reference
from _support import folder
from spendcrawl.functions import html

COUNT = ("span", "results-context-header__job-count")


def _pages(name):
    table = pq.read_table(f"{folder(name)}/page_captures.parquet", columns=["url", "status", "html"])
    return [r for r in table.to_pylist() if r["status"] == 200]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_same_cards_items_and_counts(name):
    for row in _pages(name):
        page, first = row["html"], "/jobs/search?" in row["url"]
        assert html.job_cards(page, first) == reference.job_cards(page, first), row["url"]
        assert html.list_items(page) == reference.list_items(page), row["url"]
        assert html.first_text(page, *COUNT) == reference.first_text(page, *COUNT), row["url"]


def test_same_on_awkward_markup():
    pages = [
        "<ul class='jobs-search__results-list'><li>a<li>b</ul>",
        "<LI CLASS='X'>Up<Br/>per</LI><li/>x",
        "<li>a < b &amp c &lt; d</li><li>&#65;&#x42;&nbsp;</li>",
        "<li><script>if (a<b) {}</script>t<style>p{}</style></li>",
        "<li>x<!-- c --><!--unterminated",
        "<li title='a>b'>t</li><li data-x=\"</li>\">u</li>",
        "<div><li>one<p>two</div><li>three</li>",
    ]
    for page in pages:
        assert html.list_items(page) == reference.list_items(page), page
        for first in (True, False):
            assert html.job_cards(page, first) == reference.job_cards(page, first), page


def test_text_inside_template_is_not_content():
    assert html.list_items("<li><template><li>hidden</li></template>shown</li>") == ["shown", ""]


def _random_markup(rng, depth=0):
    pieces = []
    for _ in range(rng.randint(0, 5)):
        choice = rng.random()
        if choice < 0.25 or depth > 3:
            pieces.append(rng.choice(["text ", " a&amp;b ", "x &lt; y", "&#65;", " \n ", "R&D", "<", "5 > 3"]))
        elif choice < 0.35:
            pieces.append(rng.choice(["<br>", "<br/>", "<p>para", "<img src='x'>", "<hr />"]))
        elif choice < 0.42:
            pieces.append(rng.choice(["<!-- <li>hidden</li> -->", "<script>var a = '<li>x</li>';</script>",
                                      "<style>li { }</style>", "<!DOCTYPE html>"]))
        else:
            tag = rng.choice(["li", "ul", "div", "span", "h3", "h4", "a", "LI", "Ul"])
            cls = rng.choice(["", " class='base-card x'", ' class="jobs-search__results-list"',
                              " class='base-search-card__title'", " class='job-search-card__location'",
                              " data-entity-urn='urn:li:jobPosting:7'", " href='u?a=1&amp;b=2'",
                              " class='results-context-header__job-count'"])
            inner = _random_markup(rng, depth + 1)
            close = "" if rng.random() < 0.15 else f"</{tag}>"
            pieces.append(f"<{tag}{cls}>{inner}{close}")
    return "".join(pieces)


def test_random_markup_agrees():
    import random

    rng = random.Random(2024)
    for _ in range(3000):
        page = _random_markup(rng)
        assert html.list_items(page) == reference.list_items(page), page
        for first in (True, False):
            assert html.job_cards(page, first) == reference.job_cards(page, first), page
        assert html.first_text(page, *COUNT) == reference.first_text(page, *COUNT), page
