"""Tests for main text extraction on hand-written pages unseen in training. All pages are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from fairdays.llm.dom import DomForest
from fairdays.llm.html_extraction import extract_main_text, fit_content_model
from fairdays.llm.page_examples import generate_pages
from tests.builders import table
from tests.llm.corpora import with_conflicting_columns

ARTICLE_PARAGRAPH = " ".join(
    ["The ferry leaves the old harbour when the tide turns."] * 6
)
USER_COMMENT = " ".join(
    ["I took that ferry once and never will again, believe me."] * 12
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul>"
)
ARTICLE_HTML = f"<h1>Tides</h1><p>{ARTICLE_PARAGRAPH}</p><p>Yes.</p><p>See <a href=/t>the timetable</a>.</p>"
MAIN_TEXT = f"Tides {ARTICLE_PARAGRAPH} Yes. See the timetable."

LAYOUTS = {
    "semantic": f"""<header><h1>Harbour Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id=comments><article><p>{USER_COMMENT}</article></section></main>
        <aside><p>{USER_COMMENT}</aside><footer>All rights reserved.</footer>""",
    "named": f"""<div class="cookieBanner">We use cookies.</div><div id=menu>{NAV_LINKS_HTML}</div>
        <div class="wrap with-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy a boat now
        </div></div><div class=sidebar><p>{USER_COMMENT}</div></div><div class=comment-list><p>{USER_COMMENT}""",
    "intruders": f"""<article>{ARTICLE_HTML}<aside>Read also</aside><form><p>Join our list</p><input>
        </form><div class=comments><h2>Two comments</h2><p>{USER_COMMENT}</div><p hidden>Draft</article>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/i>Imprint</a></table>",
    "bare": f"<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>© 2020 Harbour Post</div></div>",
    "in a form": f"<body><form><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form></body>",
    "alone": ARTICLE_HTML,
    "filed by subject": f"""<nav>{NAV_LINKS_HTML}</nav><main><h1>Tides</h1><article
        class="post category-legal tag-social">{ARTICLE_HTML.partition("</h1>")[2]}</article></main>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(table(spark, "html string", []))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b><br>c\n\t d<p>e</p>f", ["ab c d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&odd; 1 < 2",
            ["<p> &amp; é😀 &odd; 1 < 2"],
        ),
        (
            '<title>t</title><script>s = "</p>"</script ><!-- <p>c --><STYLE>p{}</style>x',
            ["x"],
        ),
        (
            "<p title='a > b' data-x=\"<p>\">x</p><svg/>y<script>never closed",
            ["x", "y"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div></span>e<!-- never closed",
            list("abcde"),
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER} A"]),
        (
            "a <svg><svg/><svg></svg>x</svg> b<template><template></template>x</template>",
            ["a b"],
        ),
        (
            "<script data-base=/js/>x = '<script>'</script>a <script src='a.js'/>b",
            ["a b"],
        ),
        (
            "<object>x</object><noembed>x</noembed><datalist><option>x</datalist>a",
            ["a"],
        ),
        ("<!-->a <!--->b <!-- x --!>c", ["a b c"]),
    ],
    ids=range(10),
)
def test_parsed_text_blocks_match_browser_rendering(page, blocks):
    assert DomForest.parse([page]).texts == blocks


def test_omitted_end_tags_do_not_nest():
    forest = DomForest.parse(["<table><tr><td><p><b>a<p>b<td>c<tr><td>d</table>"])
    assert list(forest.depths[forest.chars > 0]) == [5, 5, 4, 4]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(model, layout):
    assert model.extract(pa.array([LAYOUTS[layout]])).to_pylist() == [MAIN_TEXT]


@pytest.mark.parametrize(
    ("markup", "shown"),
    [
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        ("<h2><span id=Social_life>Social life</span></h2>", ["Social life"]),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", ["x = 1 # one"]),
        (f"<div class=no-ads><p>{ARTICLE_PARAGRAPH}</div>", [ARTICLE_PARAGRAPH]),
        ("<div aria-label=Advertisement>Buy a boat now</div>", []),
    ],
    ids=range(5),
)
def test_only_attributes_describing_element_role_flag_boilerplate(model, markup, shown):
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}{markup}<p>{ARTICLE_PARAGRAPH}</article>"
    assert model.extract(pa.array([page])).to_pylist() == [
        " ".join([MAIN_TEXT, *shown, ARTICLE_PARAGRAPH])
    ]


def test_exact_match_rate_on_held_out_layouts(model):
    pages, expected = zip(*generate_pages(400, seed=9), strict=True)
    actual = model.extract(pa.array(pages)).to_pylist()
    assert sum(map(str.__eq__, actual, expected)) > 0.88 * len(pages)


def test_extracts_edge_case_pages_without_truncation(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (ARTICLE_PARAGRAPH, ARTICLE_PARAGRAPH),
        (ARTICLE_HTML, MAIN_TEXT),
        (ARTICLE_HTML, MAIN_TEXT),
        (f"<article>{'<div>' * 3000}{ARTICLE_HTML}", MAIN_TEXT),
        (
            f"<article>{f'<p>{ARTICLE_PARAGRAPH}' * 3000}",
            " ".join([ARTICLE_PARAGRAPH] * 3000),
        ),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "html string, text string", [(h, "old") for h, _ in cases])
    )
    assert [
        (row.html, row.text) for row in extract_main_text(pages_df, model).collect()
    ] == cases
    assert extract_main_text(pages_df.limit(0), model).isEmpty()


def test_learns_site_specific_markup_from_labelled_pages(spark):
    def make_page(repeats):
        return f"<article>{ARTICLE_HTML}<div class=blurb><p>{'Sail with us. ' * repeats}</div></article>"

    rows = [(make_page(repeats), MAIN_TEXT) for repeats in range(30)]
    labelled_df = table(spark, "html string, main_text string", rows)
    site_model = fit_content_model(labelled_df.limit(0), labelled_df, generated=100)
    assert site_model.extract(pa.array([make_page(35)])).to_pylist() == [MAIN_TEXT]
