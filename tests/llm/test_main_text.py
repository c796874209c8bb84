import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom import settings
from jobloom.llm.main_text import (
    ScoredPage,
    find_consensus_paths,
    extract_main_text,
    get_selector_path,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, LONG_TEXT, generate_text
from tests.support import assert_same_rows, configured, create_df

# Some of this markup is intentionally malformed.
ARTICLES = {
    "<article><h1>A</h1><p>b<b>c</b>\n d<p>e<br>f</article>": "A bc d e f",
    "<article>&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;x 1 < 2</article>": "<p> &amp; éA x 1 < 2",
    "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c --><p title='a>b'>text": "text",
    "<header>site</header><article><header><h1>A</h1></header>b<footer>by</footer></article>": "A b",
    "<article>a<div class='ad-slot'>buy</div>b<form>mail<input></form><p hidden>c</p><aside>d</aside></article>": "a b",
    "<article><p><a href=x>a link</a><ul>"
    + "<li><a href=y>more</a>" * 3
    + "</ul><ul><li>b<li>c</ul>": "a link b c",
    "<article><h2 id=social-life>A</h2><pre><span class=comment># b</span></pre><table><td>c<td>d": "A # b c d",
    "<article><h1>A</h1><div><p>a far longer body</p></div></article><article>teaser</article>": "A a far longer body",
    "<div><h1>A</h1><div class=text>a far longer body</div></div><div id=comments>"
    + "no " * 50: "A a far longer body",
    "<div><section>a longer part</section><div class=promo>x</div><section>b</section></div>": "a longer part b",
    "<body class=sidebar><form><nav>menu</nav><div class='post has-ads'><h1>A</h1>the text</div></form>": "A the text",
    "<nav>menu</nav><div class=cookieNotice>we use them</div><footer>end</footer>": "",
    "<div class=x><div>a far longer paragraph</div><div>b</div></div><div>c</div>": "a far longer paragraph b",
    "<div><div class=col-8><p>a far longer body</div><div class=col-4><p>b</div></div>": "a far longer body",
    "<div><div class=c1><h1>A</h1><p>the text</div><div>"
    + "<div class=c2><b>me</b><p>too</div>" * 4: "A the text",
    "plain text": "plain text",
}
# Page templates with the title "A" and a body. Boilerplate elements are filled with text as long as the body.
LAYOUTS = {
    "header in main": "<header>{other}</header><main><header><h1>A</h1></header><p>{body}</main>",
    "named header": "<div><div class=entry-header><h1>A</h1></div><div class=entry-content><p>{body}</div></div>",
    "header in a post": "<div class=post><header><h1>A</h1></header><p>{body}</div><div class=main-header>{other}",
    "flat comments": "<div><div class=a><h1>A</h1><p>{body}</div><div class=b>"
    + "<div class=c>{other}</div>" * 9,
    "listed comments": "<div><div class=a><h1>A</h1><p>{body}</div><ol>"
    + "<li><p>{other}</p>" * 6,
    "nested comments": "<article><h1>A</h1><p>{body}<section>"
    + "<article><p>{other}</article>" * 2,
    "wrapped article": "<aside><p>{other}</aside><article><h2>A</h2><article><p>{body}</article></article>",
    "unnamed columns": "<div><div class=a><p>{other}</div><div class=b><h1>A</h1><p>{body}</div><div class=c>{other}",
    "named layout": "<div class=sidebar-right><div class=content><h2>A</h2><p>{body}</div><div class=sidebar>{other}",
}
SCHEMA = "page_id long, url string, html string"


def extract_single_page_text(html: str) -> str:
    page = ScoredPage(html)
    return page.text(page.best()) if page.best() else ""


def make_page_row(
    page_id: int, num_article_words: int, num_boilerplate_words: int
) -> tuple:
    """Build a page with non-semantic class names, so only consensus across its host can identify the article."""
    html = (
        f'<div class="node-{page_id} wrap"><div class="aa"><p>{generate_text(page_id, num_article_words)}</p></div></div>'
        f'<div class="bb"><p>{generate_text(-page_id, num_boilerplate_words)}</p></div>'
    )
    return page_id, f"https://{'WWW.' * (page_id % 2)}one.example/{page_id}", html


@pytest.mark.parametrize(("html", "text"), ARTICLES.items())
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_keeps_title_and_removes_unlabelled_boilerplate(layout):
    body = generate_text(1, 40)
    assert (
        extract_single_page_text(LAYOUTS[layout].format(body=body, other=body[::-1]))
        == f"A {body}"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <tr> <td> <div> </div> <nav> <a href> < > <!-- x &#".split()
        )
    )
)
def test_selector_path_resolves_for_arbitrary_markup(fragments):
    page = ScoredPage(" ".join(fragments))
    assert page.best() is None or page.text(page.at(get_selector_path(page.best())))


@pytest.mark.parametrize(
    "part", ["<div>", "<b>", "</i>", "<a b='", "<!--", "<script ", "9"]
)
def test_parses_pathological_markup_in_linear_time(part):
    assert extract_single_page_text("<p>x &#" + part * 50_000).startswith("x")


@pytest.mark.parametrize("broadcast_bytes", ["1m", "-1"])
def test_host_consensus_corrects_single_page_extraction_errors(
    spark, as_if_huge, broadcast_bytes
):
    typical_rows = [make_page_row(page_id, 90, 10) for page_id in range(1, 9)]
    outlier_row = make_page_row(9, 10, 90)
    other_template_row = (10, "http://one.example", "<main>about us</main>")
    rows = [
        *typical_rows,
        *[outlier_row] * 40,
        other_template_row,
        (11, "http://two.example/", outlier_row[2]),
    ]
    expected = [
        (page_id, generate_text(page_id, 90), True) for page_id in range(1, 9)
    ] + [(9, generate_text(9, 10), True)] * 40
    expected += [(10, "about us", False), (11, generate_text(-9, 90), False)]
    pages_df = create_df(spark, rows, SCHEMA).coalesce(3)
    with configured(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        paths_df = find_consensus_paths(pages_df)
        assert_same_rows(paths_df, [("one.example", ["body div.node-.wrap div.aa"])])
        assert_same_rows(
            extract_main_text(pages_df, paths_df).select(
                "page_id", "text", "by_consensus"
            ),
            expected,
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no address", "<p>a"),
        (2, "no address", "<p>a"),
    ]
    rows += [(3, "//h", f"<article><p>{LONG_TEXT}</article>"), (4, "//h", None)]
    pages_df = create_df(spark, rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in [*CONFLICTING_COLUMN_NAMES, "text"]}
    )
    expected_texts = ["", "", "a", "a", LONG_TEXT, ""]
    actual_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert_same_rows(
        actual_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert extract_main_text(create_df(spark, [], SCHEMA)).collect() == []
