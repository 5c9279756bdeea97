"""The HTML walker on hand-written pages."""

from spendcrawl.functions import html

# A made-up first results page with one well-formed card.
SKELETON = """
<span class="results-context-header__job-count">1,000+</span>
<ul class="jobs-search__results-list">
  <li>
    <div class="base-card extra" data-entity-urn="urn:li:jobPosting:42">
      <a class="base-card__full-link" href="https://jobs.example.com/view/42?a=1&amp;b=2"></a>
      <h3 class="base-search-card__title"> R&amp;D Engineer </h3>
      <h4 class="base-search-card__subtitle"><a href="#"> Acme </a></h4>
      <span class="job-search-card__location"> Paris </span>
    </div>
  </li>
</ul>
"""


def test_skeleton_card_and_count():
    cards = html.job_cards(SKELETON, first_page=True)
    assert cards == [
        {
            "id": "42",
            "title": "R&D Engineer",
            "company": "Acme",
            "location": "Paris",
            "url": "https://jobs.example.com/view/42?a=1&b=2",
            "error": None,
            "card_pos": 0,
        }
    ]
    assert html.first_text(SKELETON, "span", "results-context-header__job-count") == "1,000+"


def test_first_page_without_list():
    assert html.job_cards("<html><body><p>Sign in</p></body></html>", first_page=True) is None


def test_result_fragment_counts_every_li():
    page = "<li><h3 class='base-search-card__title'>A</h3></li><li></li>"
    cards = html.job_cards(page, first_page=False)
    assert [c["card_pos"] for c in cards] == [0, 1]
    assert cards[1] == {
        "id": None, "title": None, "company": None, "location": None, "url": None,
        "error": None, "card_pos": 1,
    }


def test_bad_urns():
    def card(attr):
        return html.job_cards(f"<li><div class='base-card' {attr}></div></li>", False)[0]

    assert (card("")["id"], card("")["error"]) == (None, "bad urn")
    assert card("data-entity-urn='urn:jb:jobPosting'")["error"] == "bad urn"
    assert card("data-entity-urn='jobPosting-123'")["error"] == "bad urn"
    assert card("data-entity-urn='urn:jb:jobPosting:123:v2'")["id"] == "123"
    assert card("data-entity-urn='urn:jb:jobPosting:'")["id"] == ""
    assert card("data-entity-urn")["error"] == "bad urn"


def test_nested_items_scripts_and_comments():
    page = """
    <ul><li>outer <ul><li>inner</li></ul></li></ul>
    <script>var s = "<li>not an item</li>";</script>
    <!-- <li>nor this</li> -->
    <li>para <p>open <br> still open</li>
    """
    assert html.list_items(page) == ["outer inner", "inner", "para open  still open"]


def test_class_tokens_and_first_match():
    page = """<ul class="x jobs-search__results-list y"><li>a</li></ul>
              <ul class="jobs-search__results-list"><li>b</li><li>c</li></ul>"""
    assert len(html.job_cards(page, True)) == 1
    assert html.job_cards('<ul class="jobs-search__results-listing"><li>a</li></ul>', True) is None


def test_text_excludes_scripts_and_decodes_entities():
    page = "<span class='c'>1&nbsp;2<script>3</script><!--4-->&#53;</span>"
    assert html.first_text(page, "span", "c") == "1\xa025"


def test_count_span_in_comment_or_script_is_ignored():
    page = "<!-- <span class='results-context-header__job-count'>5</span> --><p>x</p>"
    assert html.first_text(page, "span", "results-context-header__job-count") is None


def test_end_tag_closes_inner_unclosed_elements():
    page = "<div><li>one<p>two</div><li>three</li>"
    assert html.list_items(page) == ["onetwo", "three"]
