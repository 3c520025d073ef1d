"""Tests for article extraction. The HTML pages defined here are synthetic."""

import functools
import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hypsomap.llm import wrappers
from hypsomap.llm.articles import extract_articles, infer_wrappers, extract_main_text
from hypsomap.llm.markup import parse_page
from hypsomap.llm.queries import page_texts
from tests.support.tables import read_rows

BODY = "The body is much longer than all that stands around it."
TWO_PART_TEXT = "The longer first half\nRest"


def _round_trip_wrapper(*sources):
    wrapper = functools.reduce(
        wrappers.generalise, (parse_page(source).term for source in sources)
    )
    return wrappers.from_json(wrappers.to_json(wrapper))


def _make_non_semantic_page(page_id, paragraphs):
    """Build a page whose tags and class names do not distinguish content from boilerplate."""
    comments = "".join(
        f"<div class=k><div class=u>user{n}</div><p>Remark {page_id} {n} here.</p></div>"
        for n in "012"
    )
    return f"""
        <div class=a1><a href=/>Home</a> <a href=/x>Section {page_id}</a></div>
        <div class=b2>{"We have been telling our readers about this site for many years. " * 5}</div>
        <div class=c3><h1>Title {page_id}</h1>
          <div class=d4>{"".join(f"<p>{text}</p>" for text in paragraphs)}<div class=e5>Tell your friends</div></div>
        </div>
        <div class=f6>{comments * (page_id % 2)}</div><div class=g7>Page {page_id} of this site</div>"""


def _make_paragraphs(page_id):
    return [
        f"Paragraph {n} of story {page_id} goes on and on. " * 4 + "End."
        for n in range(2 + page_id % 3)
    ]


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    first = "<h1>Books</h1><dl><dt>A<dd>one</dl><div>Imprint</div>"
    second = (
        "<h1>Films</h1><p>New!</p><dl><dt>B<dd>two<dt>C<dd>three</dl><div>Imprint</div>"
    )
    assert wrappers.describe(_round_trip_wrapper(first, second)) == (
        "<html><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl><div>#fixed</div></html>"
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  words", "plain words"),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="very long references"
        ),
        (
            "<p>a &lt;b&gt; &amp;amp; &#233;&nbsp; x<b>y</b>\n z<p>1 < 2<br>3",
            "a <b> &amp; é xy z\n1 < 2\n3",
        ),
        (
            '<script>"</p>"</script><!-- <p>no --><P title="a>b">yes</P><a href="cut off',
            "yes",
        ),
        (
            "<nav>Menu</nav><div class='ad'>Buy</div><article></article><footer>Imprint</footer>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1>By me</header><p>Body",
            "Head\nBody",
        ),
        (
            "<main><h1>Head</h1><article><p>Body</article><section id=comments><article><p>A remark",
            "Head\nBody",
        ),
        (
            "<article><p>One<button>Like</button><aside>See</aside><form>Name</form><p hidden>No<p>Two",
            "One\nTwo",
        ),
        (
            "<article><p>Text<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "Text\na\nb\nc\nd",
        ),
        (
            "<article><p>Text<ul><li><a href=1>Next</a><li><a href=2>Last</a></ul>",
            "Text",
        ),
        (
            "<article class='post tag-social'><p>Body</p></article><p>Some teaser</p>",
            "Body",
        ),
        (
            "<div class=b><p>The longer first half</div><div class=ad>Buy</div><div class=b><p>Rest",
            TWO_PART_TEXT,
        ),
        (
            "<div>Promo</div><h1>Head</h1><div class=x>Lead</div><div class=y><p>"
            + BODY,
            f"Head\nLead\n{BODY}",
        ),
        (
            f"<table><tr><td><a href=1>Home</a><td><h1>Head</h1>{BODY}<br>End<td>Weather",
            f"Head\n{BODY}\nEnd",
        ),
        ("<h1>A very long headline</h1><div>Rest</div>", "A very long headline\nRest"),
        (
            "<form><div class=left-sidebar><h1>Head</h1><p>A long enough body</p><aside>No",
            "Head\nA long enough body",
        ),
    ],
)
def test_extracts_main_text_without_wrapper(source, text):
    assert extract_main_text(source, None) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 5000 + "deep" + "</div>" * 5000, None) == "deep"
    assert extract_main_text("<h2>a</h2><p>b</p>" * 10000, None) == "\n".join(
        "ab" * 10000
    )


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div> </div> <p> <li> <h1> <article> <nav> <br> <a href=x> </a> x y &am <".split(
            " "
        )
    )
)


@settings(deadline=None, database=None)
@given(TAG_SOUP, TAG_SOUP, TAG_SOUP)
def test_any_page_matches_any_wrapper(first, second, third):
    source = "".join(third)
    lines = extract_main_text(
        source, _round_trip_wrapper("".join(first), "".join(second))
    ).splitlines()
    assert set(lines) <= set(parse_page(source).blocks)


def test_pruned_wrapper_keeps_template_and_matches_rare_terms():
    pages = [
        f"<article><div>Share</div><p>Story {n}<p class=only{n}x>Note {n}</article>"
        for n in range(30)
    ]
    wrapper = wrappers.prune_wrapper(
        _round_trip_wrapper(*pages, pages[0].replace("Share", "An exception")), 6
    )
    assert (
        wrappers.describe(wrapper)
        == "<html><article><div>#fixed</div><p>#text</p></article></html>"
    )
    assert extract_main_text(pages[7], wrapper) == "Story 7\nNote 7"
    assert (
        extract_main_text(pages[7].replace("Share", "Update"), wrapper)
        == "Update\nStory 7\nNote 7"
    )


def test_listing_page_does_not_affect_extraction_from_other_pages():
    stories = [f"<div class=s><p>{BODY} {i}</p></div>" for i in range(4)]
    pages = [
        f"{content}<div class=t>Teaser {n}</div>"
        for n, content in enumerate([*stories, "".join(stories)])
    ]
    assert extract_main_text(pages[0], _round_trip_wrapper(*pages)) == f"{BODY} 0"


def test_duplicated_article_is_not_treated_as_boilerplate():
    duplicates = [
        f"<nav>{i}</nav><article><p class=lead>Lead</p><p>Body</p></article>"
        for i in range(5)
    ]
    assert (
        extract_main_text(duplicates[0], _round_trip_wrapper(*duplicates))
        == "Lead\nBody"
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_wrapper_extracts_short_article_from_non_semantic_template(
    request, spark, monkeypatch, size
):
    if size == "large":
        monkeypatch.setattr("hypsomap.llm.articles._TASKS_PER_MERGE", 2)
        request.getfixturevalue("as_if_large")
    stories = {page_id: _make_paragraphs(page_id) for page_id in range(30)} | {
        30: ["Brief."]
    }
    rows = [
        (key, f"https://Site.example:8/{key}", _make_non_semantic_page(key, story))
        for key, story in stories.items()
    ]
    rows += [
        (31, None, "<p>no url"),
        (32, "https://site.example/", None),
        (None, "//x", ""),
        (None, "//x", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS text")
    expected = ["\n".join([f"Title {key}", *story]) for key, story in stories.items()]
    texts = [row.text for row in extract_articles(pages).orderBy("page_id").collect()]
    assert texts == ["", "", *expected, "no url", ""]
    assert extract_main_text(rows[30][2], None) != expected[30]
    assert infer_wrappers(pages).select("host", "n_pages").collect() == [
        ("site.example", 31)
    ]


def test_empty_input(spark):
    assert (
        extract_articles(
            spark.createDataFrame([], "page_id long, url string, html string")
        ).count()
        == 0
    )


def test_sample_texts_match_article_element_blocks(spark, sample_tables):
    def parse_article(source):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    expected = [
        (page["page_id"], page["url"], *parse_article(page["html"]))
        for page in read_rows(sample_tables, "pages")
    ]
    assert sorted(page_texts(spark, sample_tables).collect()) == sorted(expected)
