"""Tests for HTML main content extraction. All pages are synthetic."""

import re
from html import unescape

import pytest

from tallyloom.llm import queries
from tallyloom.llm.html_extraction import extract_main_text, find_content_paths
from tallyloom.llm.page_outline import PageOutline
from tests.llm.support import create_test_df, read_rows
from tests.support.compare import assert_rows

COLUMNS = "page_id BIGINT, url STRING, html STRING"

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Tab</title><style>p {}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies, and say so at very great length indeed.</div>
<ul><li><a href="/">Home</a><li><a href="/x">Other</a></ul>
<div class="page with-sidebar"><article><header><h1>The  title</h1></header>
<p title="a > b">First <b>para</b>graph &amp; <a href="/">link</a>.<script>var t = "</p>";</script>
<div class=ad>Buy now</div><!-- <p>gone</p> --><p>Second<br>one &lt;3 &#233;&nbsp; 1 < 2
<form><p>Sign up</p></form><p hidden>Secret</p><ul><li>One<li>Two</ul>
<section id="comments"><article><p>A reader's comment</p></article></section></article>
<aside>Sidebar</aside></div><footer>Footer</footer>"""


def extract_single_page(html):
    outline = PageOutline(html)
    return outline.text_under(outline.best_path() or "")


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            BOILERPLATE_HTML,
            [
                "The title",
                "First paragraph & link.",
                "Second one <3 é 1 < 2",
                "One",
                "Two",
            ],
        ),
        ("no markup\n at all", ["no markup at all"]),
        ("</div></p><P><B>open<p>still open</i><div", ["open", "still open"]),
        ("<p>before</p><script>never closed<p>inside", ["before"]),
        (
            "<article><h1>Head</h1><div>A body far longer than it</div></article>",
            ["Head", "A body far longer than it"],
        ),
        ("<div>" * 30_000 + "deep", ["deep"]),
        (
            "<form><div class='sidebar-layout'>Aside<main>Wrapped</main>After</div></form>",
            ["Wrapped"],
        ),
        ("<nav>only a menu</nav>", []),
        (
            "<p>Story<div class=cookieBanner>Yes</div><div ID=commentList>Hi</div><div id=sideBar>Tip</div>",
            ["Story"],
        ),
        (
            "<article class='post comments-open hasSidebar'>Story<p class=comments>Hi</article>",
            ["Story"],
        ),
        (
            "<div><h1>Head</h1><div class=text>A body far longer</div></div>",
            ["Head", "A body far longer"],
        ),
        (
            "<h1>Site</h1><div><h1>Head</h1><p>A body far longer</div>",
            ["Head", "A body far longer"],
        ),
    ],
    ids=range(12),
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert extract_single_page(html) == "\n\n".join(blocks)


LEAD = "A lead of some length."
BODY = " ".join(["The body holds most of the words."] * 8)


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"<main><h1>Title</h1><p>{LEAD}</p><div class=body>{BODY}</div></main>Small print",
            ["Title", LEAD, BODY],
        ),
        (
            f"<main><h1>Title</h1><p>{LEAD}</p><article>{BODY}</article></main>",
            ["Title", LEAD, BODY],
        ),
        (
            f"<div><h1>Title</h1><div class=lead>{LEAD}</div><div class=body>{BODY}</div></div>",
            ["Title", LEAD, BODY],
        ),
        (
            f"<div class=one>{BODY}</div><div class=two>The last words.</div>",
            [BODY, "The last words."],
        ),
        (
            f"<p>{LEAD}<div>{BODY}</div><p>See <a href=/x>another long story</a>",
            [LEAD, BODY],
        ),
    ],
    ids=range(5),
)
def test_keeps_text_in_siblings_of_largest_container(html, blocks):
    assert extract_single_page(html) == "\n\n".join(blocks)


def test_removes_only_boilerplate_repeated_across_distinct_pages_of_host(spark):
    def make_case(host, page_number, lead, tagline=""):
        html = f"<div class=wrap><p>{tagline}<p>{lead}<div class=body>{BODY} {page_number}</div></div>"
        return (
            f"https://{host}.example/{page_number}",
            html,
            f"{lead}\n\n{BODY} {page_number}".strip(),
        )

    cases = [
        make_case("leads", n, f"Lead number {n}.", "News you can use") for n in range(4)
    ]
    cases += [
        make_case("rare", n, "" if n else LEAD, "News you can use") for n in range(8)
    ]
    cases += [make_case("copies", 0, LEAD)] * 4
    pages_df = create_test_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], COLUMNS
    )
    assert_rows(
        extract_main_text(pages_df)["page_id", "text"],
        [(n, text) for n, (_, _, text) in enumerate(cases)],
    )
    expected_paths = {
        "leads": "div.wrap",
        "rare": "div.wrap div.body",
        "copies": "div.wrap",
    }
    assert_rows(
        find_content_paths(pages_df),
        [(f"{host}.example", [path]) for host, path in expected_paths.items()],
    )


def test_host_majority_path_overrides_outlier_page(spark):
    def make_html(post_id, story, replies):
        return f'<div class="wrap"><div class="story post-{post_id}"><p>{story}</div><div class="x"><p>{replies}</div>'

    long_text = "Many words in a row, and then a good many more."
    short_text = "Few."
    rows = [
        (n, f"https://user@News.example:8080/{n}", make_html(n, long_text, short_text))
        for n in range(9)
    ]
    rows += [
        (10, "http://news.example?id=10", make_html(10, short_text, long_text)),
        (11, "//news.example/", "<main>Other</main>"),
    ]
    rows += [(12, "https://blog.example/", make_html(12, short_text, long_text))]
    pages_df = create_test_df(spark, rows, COLUMNS)
    expected = [
        ("news.example", ["div.wrap div.post-.story"]),
        ("blog.example", ["div.wrap div.x"]),
    ]
    assert_rows(find_content_paths(pages_df), expected)
    result_df = extract_main_text(pages_df)["page_id", "text"]
    assert_rows(
        result_df,
        [
            *((n, long_text) for n in range(9)),
            (10, short_text),
            (11, "Other"),
            (12, long_text),
        ],
    )


def test_handles_edge_case_rows(spark):
    url = "https://a.example/"
    long_html = "<article>" + "<p>word " * 50_000
    rows = [
        (1, url, None),
        (2, url, ""),
        (None, None, "<p>x"),
        (3, "no url", "y"),
        (3, "no url", "y"),
        (4, url, long_html),
    ]
    expected_texts = ["", "", "x", "y", "y", "\n\n".join(["word"] * 50_000)]
    result_df = extract_main_text(create_test_df(spark, rows, COLUMNS)).drop("path")
    assert_rows(
        result_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )


def test_empty_table(spark):
    assert extract_main_text(create_test_df(spark, [], COLUMNS)).isEmpty()


def test_query_extracts_article_text_from_each_page(spark, sample_sources):
    expected = []
    for page_id, url, html in read_rows(
        sample_sources, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.html_extraction(spark, sample_sources).drop("path"), expected)
