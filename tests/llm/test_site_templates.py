"""Tests for main text extraction. The sites and their malformed markup are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.queries import page_texts, table
from tillhouse.llm.site_templates import (
    extract_text,
    learn_templates,
    extract_main_text,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(content):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return f"<div class=k1>Open daily</div><div class=k2>{content}</div><div>Call <b>us</b></div>"


def extract_page_texts(spark, pages):
    pages = create_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    texts_df = extract_text(pages, learn_templates(pages))
    return [text for _, text in collect_sorted_rows(texts_df, "page_id", "text")]


def test_page_texts_match_articles_in_sample(spark, sample_dir):
    expected = []
    for page_id, url, markup in collect_sorted_rows(table(spark, sample_dir, "pages")):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(
            page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_boilerplate_removal_is_scoped_to_host(spark, as_if_large):
    texts = [generate_text(seed, 12) for seed in range(1500)]
    pages = [
        (f"https://u@Big.example:80/{t[:5]}", make_non_semantic_page(f"<p>{t}</p>"))
        for t in texts
    ]
    other_host_page = ("http://small.example/", make_non_semantic_page("Hello"))
    assert extract_page_texts(spark, [*pages, other_host_page]) == [
        *texts,
        "Open daily\nHello\nCall us",
    ]


def test_removes_article_boilerplate_but_keeps_common_quotation(spark):
    bodies = [
        [generate_text(seed, 12), *["To be or not to be"] * (seed < 6)]
        for seed in range(20)
    ]
    markup = "<article><p>{}</p><p>Support our work</p></article>"
    pages = [
        ("http://news.example/", markup.format("</p><p>".join(body))) for body in bodies
    ]
    assert extract_page_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_article_duplicated_across_urls_is_not_boilerplate(spark):
    markup = "<div><div class=ad>Offer {}</div><article><p>The only story</p></article></div>"
    pages = [(f"http://one.example/?ref={i}", markup.format(i)) for i in range(9)]
    assert extract_page_texts(spark, pages) == ["The only story"] * 9


def test_removes_menu_variants_without_markup_heuristics(spark):
    texts = [generate_text(seed, 12) for seed in range(200)]
    markup = "<nav><ul><li>Section {}<li>Home</ul></nav><aside>Offer {}</aside><p>{}"
    rows = [(i, "//h/", markup.format(i % 40, i, text)) for i, text in enumerate(texts)]
    pages = create_df(spark, PAGES_SCHEMA, rows)
    texts_df = extract_text(pages, learn_templates(pages), use_markup=False)
    assert collect_sorted_rows(texts_df, "page_id", "text", "n_template_blocks") == [
        (i, f"Offer {i}\n{text}", 2) for i, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    long_page = "<p>word</p>" * 50_000
    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (None, "x", None), (2, "//h/", "")]
    rows.append((3, "", long_page))
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows),
        "host",
        "template",
        "page",
        "text",
        "_salt",
    )
    texts_df = extract_text(pages, learn_templates(pages))
    assert collect_sorted_rows(texts_df, "page_id", "text") == [
        (None, ""),
        (1, "a"),
        (1, "a"),
        (2, ""),
        (3, "\n".join(["word"] * 50_000)),
    ]
    assert set(
        collect_sorted_rows(texts_df, "host", "template", "page", "_salt", "`a.b`")
    ) == {("mine",) * 5}
    assert extract_page_texts(spark, []) == []


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&#33; &lt;i&gt;\n\t c&nbsp;d &am", "a & b! <i> c d &am"),
        ("<p>un<b>bro</b>ken<br>next<hr>last", "unbroken\nnext\nlast"),
        (
            "<title>T</title><style>p{}</style><SCRIPT>x='</p>'</script >a<!-- <p>b -->c",
            "ac",
        ),
        ("<p title='a > b'>1 < 2 <3</p><p>cut <a href='", "1 < 2 <3\ncut"),
        ("<nav>a</nav><header>b</header>c<aside>d</aside><form>e</form><footer>f", "c"),
        (
            "<div id=cookieNotice>a</div><div class='has-sidebar'>b</div><p role=banner>c",
            "b",
        ),
        ("<p>a <span class=ad>b<span>c</span>d</span> e<button>f</button>", "a e"),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        ("<p hidden>a<p>b<div style='display: none'>c", "b"),
        ("<ul><li class=promo>a<li>b</ul><table><tr><td>c<td>d</table>", "b\nc\nd"),
        (
            "x<article><header><h1>a</h1>by me</header>b<article>c</article></article>y",
            "a\nb",
        ),
        ("<article><h1>a</h1>b</article><article><h2>teaser</h2></article>", "a\nb"),
        (
            "<form><nav>m</nav><div><h1>Title</h1><p>the story</p></div></form>",
            "Title\nthe story",
        ),
        (
            "<div><a>Home</a> | <a>About us</a></div><p>See <a>this</a> page",
            "See this page",
        ),
        (
            "<div>Sale</div><div><h1>Title</h1><p>the story</p></div><p>Hi",
            "Title\nthe story",
        ),
        ("<article>" + "<header><h1>a</h1>b" * 20_000, "\n".join("a" * 20_000)),
        ("before<main>inside</main>after", "inside"),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_markup(markup, text):
    assert extract_main_text(markup) == (text, 0)


FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <nav> <article> <h1> <li> <svg> <!-- -->".split()
)


@given(st.lists(st.sampled_from([*FRAGMENTS, *"<>'x \n&"]), max_size=30))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    text, _ = extract_main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n")
    )
