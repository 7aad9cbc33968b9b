"""Tests for main text extraction using synthetic sites and malformed HTML."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import tables
from tallyhouse.llm.html_pages import parse_page
from tallyhouse.llm.style_tree import (
    build_style_trees,
    extract_main_text,
    extract_host,
    prune_page,
)
from tallyhouse.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    by_id,
    prose,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, to_multiset

SCHEMA = "page_id long, url string, html string"


def extract_without_site(html: str) -> str:
    """Extract a page's main text without a site style tree."""
    return prune_page(parse_page(html), {})


@pytest.mark.parametrize("as_if_large", [False, True])
def test_removes_boilerplate_by_entropy_without_markup_hints(
    spark, monkeypatch, as_if_large
):
    rng, rows, articles = random.Random(12), [], []
    ads = [prose(rng, 12) for _ in range(3)]
    footer = prose(rng, 60)
    for page_id in range(60):
        blocks = [" ".join(prose(rng, 25).split()) for _ in range(rng.randint(2, 5))]
        body = f"<h2>{blocks[0]}</h2>" + "".join(f"<p>{block}" for block in blocks[1:])
        html = (
            f"<div>Welcome, visitor {page_id}</div><div><div>{rng.choice(ads)}</div>"
            f"<div id='n{page_id}'>{body}<p class='q'>Tell your friends</p></div></div><div>{footer}</div>"
        )
        rows.append((page_id, f"https://Site.example:80/{page_id}", html))
        articles.append("\n".join(blocks))
    rows.append((60, "https://other.example/", rows[0][2]))
    monkeypatch.setattr(
        tables, "BROADCAST_BYTES", -1 if as_if_large else tables.BROADCAST_BYTES
    )
    with overridden(spark, LARGE_DATA_SETTINGS if as_if_large else {}):
        *site_texts, other_site_text = (
            row["text"]
            for row in by_id(
                extract_main_text(spark.createDataFrame(rows, SCHEMA)), "page_id"
            )
        )
    assert site_texts == articles
    assert "Welcome, visitor 0" in other_site_text and articles[0] in other_site_text


def test_importance_is_one_minus_entropy_across_pages(spark):
    htmls = ["<p>same<p>aaaa", "<p>same<p>bbbb", "<p>same<h1>cccc", "<p>same<h2>dddd"]
    pages_df = spark.createDataFrame(
        [(0, "//site.example", html) for html in htmls], SCHEMA
    )
    # Half of the text is on all four pages. One style is on two of them, and the other two on one each.
    assert to_multiset(
        build_style_trees(pages_df), "pages", "content", "presentation"
    ) == {(4, 0.5, 0.75): 1}


def test_keeps_tail_of_duplicated_article_and_empties_boilerplate_only_page(spark):
    articles = (
        [[f"Story {'x' * length}"] for length in range(1, 30)]
        + [["A long story", "that", "goes on"]] * 2
        + [[]]
    )
    htmls = [
        f"<div>Welcome</div><div>{''.join(f'<div>{block}</div>' for block in body)}</div>"
        for body in articles
    ]
    pages_df = spark.createDataFrame(
        [(page_id, "//site.example", html) for page_id, html in enumerate(htmls)],
        SCHEMA,
    )
    assert [
        row["text"] for row in by_id(extract_main_text(pages_df), "page_id")
    ] == list(map("\n".join, articles))


def test_keeps_article_repeated_across_site(spark):
    html = "<div>Offer {}</div><article><h1>Title</h1><div class='text'><p>This site's only story.</div></article>"
    pages_df = spark.createDataFrame(
        [(0, "http://site.example", html.format(word)) for word in ("one", "two")],
        SCHEMA,
    )
    assert to_multiset(extract_main_text(pages_df), "text") == {
        ("Title\nThis site's only story.",): 2
    }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a &amp;amp; b&#x1F600;&nbsp;\n c<p> <p><b>d</b>e <i>f",
            "a &amp; b😀 c\nde f",
        ),
        ("1 < 2 <!-- <p>no --> and<br>3<br> <br>4<hr>5", "1 < 2 and 3\n4\n5"),
        (
            "<title>no</title><script>var a='</p><p>no';</SCRIPT ><style>p{}</style><p title='a>b'>yes",
            "yes",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<header>no</header><nav>no</nav><p>yes<aside>no</aside><form>no</form><footer>no",
            "yes",
        ),
        (
            "<p>yes</p><div id=comments><article>no, no, no</article></div><div class='cookieNotice'>no</div>",
            "yes",
        ),
        (
            "<p>a <span class=ad>no <span>no</span> no</span>b <button>no</button>c<p hidden>no",
            "a b c",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><div>Read <a href=/b>this</a> story.</div>",
            "Read this story.",
        ),
        (
            "<form><div class='has-sidebar'><h1>Title</h1><p>Text</p></div></form>",
            "Title\nText",
        ),
        (
            "<div>A long unmarked notice</div><article><header><h1>Title</h1>By A</header><p>Text</article>",
            "Title\nText",
        ),
        (
            "<div><h1>Title</h1><p>The story</div><div><p>A reader</div>",
            "Title\nThe story",
        ),
        (
            "<section><h1>Title</h1><p>The story</section><section><p>goes on</section>",
            "Title\nThe story\ngoes on",
        ),
        (
            "<article class='post comments-open'><h1>Title</h1><p>Text</article><footer>no, no, no, no",
            "Title\nText",
        ),
        (
            "<section class='content-sidebar'><article><h1>Title</h1><p>Text</article><aside>no</aside>",
            "Title\nText",
        ),
        (
            "<h1>Title</h1><p>Text<section id=comments><article><h1>No</h1><p>no, no, no, no</article>",
            "Title\nText",
        ),
        ("<aside><article><h1>No</h1><p>no, no, no</article></aside><p>Text", "Text"),
        (
            "<h1 class='entry-header'>Title</h1><h2 id='related-work'>Part</h2><p>Text",
            "Title\nPart\nText",
        ),
        (
            "<article><header><h2>Title</h2>By A</header><p>Text<h3 class='share'>no</h3></article>",
            "Title\nText",
        ),
        (
            "<article><h1 class='title'><a href=/self>Title</a></h1><p>Text</article>",
            "Title\nText",
        ),
        (
            "<article><p>Text<table><tr class='header'><th>Head<tr><td>Cell</table></article>",
            "Text\nHead\nCell",
        ),
        ("<nav>only furniture</nav>", ""),
        ("<p>cut<a href='short", "cut"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:25],
)
def test_extracts_main_text_with_browser_parsing_rules(html, text):
    assert extract_without_site(html) == text


TAGS = "p div li td span a b nav button article main header h1 br script".split()


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
                "<i class=ad>",
                *"x <'&",
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = extract_without_site("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>x", "</p>", "<a '", "<!--", "<b><nav>", "<a b=' ", "<script>"]
)
def test_extraction_takes_linear_time_on_pathological_html(unit):
    def measure_cpu_time(repeats: int) -> float:
        start_time = time.process_time()
        extract_without_site(unit * repeats)
        return time.process_time() - start_time

    assert measure_cpu_time(40_000) < 30 * measure_cpu_time(4_000) + 0.2


def test_extract_host(spark):
    urls = ["HTTP://User@A.example:8/x?y", "//b.example#top", "no host", "", None]
    hosts_df = spark.createDataFrame(zip(urls), "url string").select(
        extract_host("url")
    )
    assert [row[0] for row in hosts_df.collect()] == [
        "a.example",
        "b.example",
        None,
        None,
        None,
    ]


def test_handles_edge_case_pages_duplicates_column_collisions_and_empty_input(spark):
    htmls = [*EDGE_CASE_TEXTS, "word " * 600_000]
    rows = [
        (None, url, html)
        for html in htmls
        for url in (None, "http://site.example", "http://site.example")
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "text", "host", "nodes", "tree"
    )
    extracted_df = extract_main_text(pages_df)
    assert to_multiset(extracted_df, "html", "text") == {
        (html, " ".join((html or "").split())): 3 for html in htmls
    }
    assert_passed_through(extracted_df, "host", "nodes", "tree")
    assert extract_main_text(pages_df.limit(0)).collect() == []
