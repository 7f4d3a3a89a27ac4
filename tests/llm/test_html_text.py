import html
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmill.llm.html_text import extract_text, render
from tests.llm.tables import PAGES_SCHEMA, create_df

TAGS = "a b blockquote br button caption dd div h1 h2 li ol option p pre span svg table tbody td th tr ul".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *[""] * 15,
]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<h1>Title</h1><p>One\n  <b>bold</b>er <i> word</i><p>Two<br>lines",
            "Title\n\nOne bolder word\n\nTwo\nlines",
        ),
        ("<div>a<div>b</div>c</div>d</p>e", "a\nb\nc\nd\n\ne"),
        (
            "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g",
            "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng",
        ),
        ("<ol><li><ul><li>a</ul><li hidden>x<li><li value=7>b</ol>", "1. - a\n7. b"),
        (
            "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>",
            "term\n  meaning\nnext\n\n  said",
        ),
        ("<pre>\n  x  = 1\n\n  y</pre>a&nbsp;&nbsp;b", "  x  = 1\n\n  y\n\na  b"),
        (
            "<table><th>Name<th>N<tr><td>Al<td>1200<tr><td>東京都<td>3</table>",
            "Name    N\nAl      1200\n東京都  3",
        ),
        (
            "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<br>e<td>f<tr><td colspan=2>g<td>h",
            "a  b  c\n   d  f\n   e\ng     h",
        ),
        (
            "<table><caption>Cap</caption>stray<tr><td>a<td><table><td>b<td>c<tr><td>d</table>",
            "stray\n\nCap\na  b  c\n   d",
        ),
        ("<table><p>a<table>b<td>c", "a\n\nb\n\nc"),
        (
            "<head><title>t</title><style>p{}</style><script>'</p><b>'</SCRIPT ><p>seen<!-- <p>no -->",
            "seen",
        ),
        (
            "<p hidden>no<p>a<span style='color:red; DISPLAY: none'>no</span><template><p>no</template>",
            "a",
        ),
        (
            "<div style='visibility:hidden'>no<b style='visibility:visible'>a</b></div>",
            "a",
        ),
        (
            "<details><summary>a</summary>no</details><details open>b</details><dialog>no</dialog>",
            "a\nb",
        ),
        ("<a hidden><div>no</a></div>a <svg><title/><text>b</text></svg>", "a b"),
        (
            "<a title='>' href=x>1 < 2 &amp; &copy; &#x41;&#0000000066;</a><p class='cut",
            "1 < 2 & © AB",
        ),
        (
            "<!DOCTYPE html><?xml?></div></b><td>a<textarea><b>&lt;</textarea>",
            "a\n<b><",
        ),
    ],
)
def test_renders_expected_layout(page, text):
    assert render(page) == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_does_not_drop_or_duplicate_words(fragments):
    page = "".join(fragment or f" w{i} " for i, fragment in enumerate(fragments))
    rendered_words = [word for word in render(page).split() if word.startswith("w")]
    assert sorted(rendered_words) == sorted(
        f"w{i}" for i, fragment in enumerate(fragments) if not fragment
    )


def test_preserves_words_after_short_tag_sequences_in_table():
    tag_names = "b button caption li p table td tr".split()
    for tags in product(
        [f"<{prefix}{name}>" for name in tag_names for prefix in ("", "/")], repeat=3
    ):
        assert render(f"<table>{''.join(tags)} one <td> two").replace(
            "-", " "
        ).split() == ["one", "two"], tags


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab<>&;#\"'é", min_size=1), max_size=5))
def test_escaped_paragraphs_round_trip(paragraphs):
    assert render(
        "".join(f"<p>{html.escape(text)}" for text in paragraphs)
    ) == "\n\n".join(paragraphs)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "</p>", "&#" + "9" * 5_000],
    ids=len,
)
def test_output_size_is_bounded_for_deeply_nested_pages(opening):
    text = render(opening * (50_000 // len(opening)) + " end")
    assert text.endswith("end") and len(text) < 100


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
        (None, None, "<p>word" * 30_000),
    ]
    actual = extract_text(
        create_df(spark, PAGES_SCHEMA, rows).selectExpr("*", "1 AS text")
    ).collect()
    assert actual == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "\n\n".join(["word"] * 30_000)),
    ]
