from __future__ import annotations

from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.html_extraction import (
    composite_density,
    extract_main_text,
    html_to_main_text,
)
from tests.llm.corpora import generate_words, text

FIRST, SECOND, OTHER = (text(generate_words(seed, 60)) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
LINKS_HTML = "<ul>" + '<li><a href="/x">Another page</a>' * 6 + "</ul>"
FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <nav> <a\thref> </b> <td> x &# <! <![ < >".split(
    " "
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div><a href=/>Imprint</a> 2031</div>",
        f"<div>{LINKS_HTML}</div><div>{OTHER[:150]}</div><div>{ARTICLE_HTML}</div><div><div><b>Reader</b><p>{OTHER[:200]}</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Contact</table>",
        f"<div><h1>Title</h1><div>{ARTICLE_HTML[14:]}<div>{LINKS_HTML}</div></div></div>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<aside>{OTHER}</aside></main><footer>{OTHER}</footer>",
        f"<div class='has-sidebar'>{ARTICLE_HTML}<p class=adSlot>{OTHER}</p></div><div id=comments>{f'<p>{OTHER}' * 9}</div>",
        f"<form><div role=navigation>{OTHER}</div><div>{ARTICLE_HTML}<form>Your name</form><p hidden>No</div></form>",
        f"<article><header><h1>Title</h1>by <p>Someone</header><section>{ARTICLE_HTML[14:]}</section></article><p>{OTHER}",
        f"<title>No</title><script>a='</p>no'</script><style>p{{}}</style><!-- no --><![odd]>{ARTICLE_HTML}",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert html_to_main_text(page) == EXPECTED_TEXT


def build_comment_thread(post_template: str, count: int = 8) -> str:
    # The commenter names are fictional.
    posts = "".join(
        post_template.format(
            name=f"reader{i}", words=text(generate_words(f"post{i}", 70))
        )
        for i in range(count)
    )
    return f"<div><h3>Responses</h3><div>{posts}</div></div>"


@pytest.mark.parametrize("words", [12, 120, 900])
@pytest.mark.parametrize(
    "story",
    [
        "<article>{title}{body}</article>",
        "<div><main><article>{title}<div>{body}</div></article></main></div>",
        "<div>{title}{body}</div>",
        "<div><div>{title}</div><section>{body}</section></div>",
        "<table><tr><td>{title}{body}</table>",
    ],
)
def test_removes_unlabeled_boilerplate_regardless_of_article_length(story, words):
    body = text(generate_words("body", words))
    story = story.format(title="<h1>Title</h1>", body=f"<p>{body}</p>")
    pages = [
        f"<div>{OTHER[:200]} <a href=/p>More</a></div>{story}",
        f"{story}<div><h3>About</h3><p>{OTHER[:280]}</p>{LINKS_HTML}</div>",
        story
        + build_comment_thread(
            "<div><a href=/u>{name}</a> <span>today</span><p>{words}</p></div>"
        ),
        story
        + build_comment_thread(
            "<article><div><b>{name}</b></div><div>{words}</div></article>"
        ),
    ]
    assert [html_to_main_text(f"<div>{LINKS_HTML}</div>{page}") for page in pages] == [
        f"Title\n\n{body}"
    ] * len(pages)


def test_removes_timestamped_comments_and_keeps_article_lists():
    comments_html = build_comment_thread(
        "<div><cite>{name}</cite><time>today</time><p>{words}</p></div>"
    )
    assert (
        html_to_main_text(f"<article>{ARTICLE_HTML}{comments_html}</article>")
        == EXPECTED_TEXT
    )
    list_items = (
        f"<li><a href=/a>One</a><p>{OTHER}</p><li><a href=/b>Two</a><p>{FIRST}</p>"
    )
    assert (
        html_to_main_text(f"<div>{ARTICLE_HTML}<ol>{list_items}</ol></div>")
        == f"{EXPECTED_TEXT}\n\nOne\n\n{OTHER}\n\nTwo\n\n{FIRST}"
    )


def test_keeps_comments_when_page_has_no_other_content():
    assert text(generate_words("post1", 70)) in html_to_main_text(
        build_comment_thread("<div><b>{name}</b><p>{words}</p></div>")
    )


@pytest.mark.parametrize("box", ["<div>{}</div>", "{}"])
def test_keeps_body_after_title_and_lead_container(box):
    body = box.format(f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>")
    page = f"<div>{LINKS_HTML}</div><div><div><h1>Title</h1><p>{OTHER[:209]}</p></div>{body}</div>"
    assert html_to_main_text(page) == EXPECTED_TEXT.replace(
        "Title", f"Title\n\n{OTHER[:209]}"
    )


def test_includes_second_region_above_density_threshold():
    page = f"<div>{LINKS_HTML}</div><div><p>{FIRST}<p>{OTHER}</div><div>{LINKS_HTML}</div><div><p>{SECOND}</div>"
    assert html_to_main_text(page) == f"{FIRST}\n\n{OTHER}\n\n{SECOND}"


def test_handles_entities_whitespace_and_unclosed_tags():
    page = (
        "<article><p><b>A &amp;lt;\n &#x42;<br><p>un<i>broken</i><br>line<br> <br>next"
    )
    page += "<ul><li>one<li><a href=x>tw</a>o"
    assert html_to_main_text(page) == "A &lt; B\n\nunbroken line\n\nnext\n\none\n\ntwo"


def test_composite_density_matches_formula():
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(
        25 * log(10) / log(log(25 + 10 + e))
    )
    assert composite_density(100, 4, 100, 4, 0.1) == 0


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    assert all(
        block == block.strip()
        for block in html_to_main_text("".join(fragments)).split("\n\n")
    )


def test_extract_main_text_handles_edge_cases(table):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>many words" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "<nav>Home</nav>"),
        (3, "plain"),
        (4, nested_html),
        (5, long_html),
    ]
    pages_df = table("page_id long, html string", *rows).selectExpr(
        "*", "'old' AS text", "1 AS density"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["page_id", "text", "density"]
    expected = ["", "", "", "", "plain", "deep", "\n\n".join(["many words"] * 20_000)]
    assert [row.text for row in result_df.collect()] == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
