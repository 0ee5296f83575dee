"""Tests that article text is extracted exactly from synthetic HTML pages."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import TextGenerator
from tests.support import assert_rows, make_df, physical_plan

TEXT_GENERATOR = TextGenerator(7)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in TEXT_GENERATOR.words(8))
    + "</ul>"
)
HEAD = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a="</p>"</script></head>'
LONG_COMMENTS = "".join(
    f"<article><p>{TEXT_GENERATOR.prose(200)}</p></article>" for _ in range(9)
)
PLAIN_COMMENTS = "".join(
    f'<div><a href="/u">{TEXT_GENERATOR.prose(2)}</a> <span>today</span><p>{TEXT_GENERATOR.prose(12)}</p></div>'
    for _ in range(3)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>
        <header>TITLE</header>BODY<footer>Filed under news</footer></article>
        <section id="comments">{LONG_COMMENTS}</section></main>
        <aside><p>{TEXT_GENERATOR.prose(300)}</p></aside><footer>&copy; Site</footer>""",
    "class names": f"""<div class="cookieNotice"><p>{TEXT_GENERATOR.prose(90)}</p></div>
        <div class="page has-sidebar"><div class="post category-social">TITLE
        <div class="entry">BODY<div class="ad-slot">Buy now</div>{MENU}</div></div>
        <div id="sidebar"><p>{TEXT_GENERATOR.prose(300)}</p></div></div>""",
    "no hints": f"""<div>{MENU}</div><div>{TEXT_GENERATOR.prose(9)}</div><div><div>TITLE BODY</div>
        <div><h3>More</h3>{MENU}</div></div><div>{PLAIN_COMMENTS}</div>
        <div>{TEXT_GENERATOR.prose(6)} <a href="/imprint">Imprint</a></div>""",
    "table": f"<table><tr><td>{MENU}<td>TITLE BODY<tr><td><a href=/>Home</a> | 2025</table>",
    "one big form": f"""<form><div class="with-menu">{MENU}</div><div class="content-sidebar-wrap">
        TITLE BODY<p hidden>Draft</p><button>Print</button></div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("lengths", [[60], [2, 900], [40, 1, 80, 3, 25]])
def test_article_text_round_trips(layout, lengths):
    generator = TextGenerator(sum(lengths))
    title = generator.prose(4)
    paragraphs = [f"{generator.prose(size)} <&>" for size in lengths]
    body = "".join(f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs)
    page = LAYOUTS[layout].replace("TITLE", f"<h1>{title}</h1>").replace("BODY", body)
    assert main_text(f"{HEAD}<body>{page}</body>") == "\n".join([title, *paragraphs])


def test_extracts_all_parts_of_split_article():
    blocks = [TEXT_GENERATOR.prose(size) for size in (3, 90, 70, 80, 2, 60)]
    page = """<div>{menu}</div><div><h1>{}</h1><div class="part"><p>{}<p>{}<p>{}</div>
        <div><a href="/x">Offer</a></div><h2>{}</h2><div class="part"><p>{}</div></div>"""
    assert main_text(page.format(*blocks, menu=MENU)) == "\n".join(blocks)


@pytest.mark.parametrize(
    "article",
    [
        "<h1>{}</h1><p>{}<section><p>{}<p>{}</section><section><p>{}</section>",
        "<h2>{}</h2><div>{}</div><div><i></i><b>{}</b></div><div>{}</div><div>{}</div>",
        "<b>{}</b><br>{}<br><br>{}<br><br><span class=related></span>{}<br>{}",
        "<div class=post-header><h1>{}</h1></div><p>{}<p><a class=share>{}</a><p>{}<p>{}",
        "<made-up><h1>{}</h1><p>{}<p>{}<p>{}<p>{}</made-up>",
    ],
)
def test_extracts_content_without_article_tag(article):
    generator = TextGenerator(5)
    blocks = [generator.prose(size) for size in (3, 12, 90, 70, 60)]
    page = f"<div>{MENU}</div><div>{article.format(*blocks)}</div><div>{PLAIN_COMMENTS}</div>"
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> caf&eacute;\n\t&#x26;&nbsp; <b>t</b>ea &amp;lt; </p>", "café & tea &lt;"),
        (
            "<article><p><b>open<br><p>next <a href=x>link</a>.</article>",
            "open\nnext link.",
        ),
        (
            "<article><ul><li>one<li>two</ul><pre>a\n b</pre>end</article>",
            "one\ntwo\na b\nend",
        ),
        (
            "<p>kept</i></div><!-- <p>no --><![made up]><p>too<img src='cut o",
            "kept\ntoo",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (f"<nav>{MENU}</nav><form><p>Sign up</p></form><script>never closed", ""),
    ],
)
def test_handles_blocks_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 10_000 + "deep") == "deep"
    assert main_text("<p>row" * 20_000) == "\n".join(20_000 * ["row"])


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> </a> <td> <li> <nav> <![ <!-- < & x é".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extraction_preserves_columns_without_shuffle(spark):
    schema = "page_id LONG, html STRING, text INT"
    rows = [
        (1, "<p>😀 é</p>", 5),
        (1, "<p>😀 é</p>", 5),
        (2, "", None),
        (None, None, None),
    ]
    extracted_df = extract_main_text(make_df(spark, schema, rows))
    expected = [(1, "😀 é", 3), (1, "😀 é", 3), (2, "", 0), (None, "", 0)]
    assert_rows(extracted_df.drop("html"), expected)
    assert "Exchange" not in physical_plan(extracted_df)
    assert extract_main_text(make_df(spark, schema, [])).collect() == []
