"""Tests for HTML text extraction. All pages are synthetic, and several are intentionally malformed."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.llm import __main__ as command_line
from edgetally.llm import queries
from edgetally.llm.html_text import extract_text, render
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    get_executed_plan,
    table,
    with_colliding_columns,
)

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})

BLOCK_CASES = {
    "<h1>Title</h1><p>One  <b>bold</b>\n word<p>Two": "Title\n\nOne bold word\n\nTwo",
    "<div>a</div><div><div> b </div></div>c<span>d</span> e": "a\nb\ncd e",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<p>a<div>b</div>c</p>d": "a\n\nb\nc\n\nd",
    "<p><b>never closed<br><p>next": "never closed\n\nnext",
    "<pre>\n  kept   as\n\n\tit is\n</pre>after": "  kept   as\n\n\tit is\n\nafter",
    "<blockquote><p>quoted</blockquote><dl><dt>term<dd>meaning<dt>next</dl>": "  quoted\n\nterm\n  meaning\nnext",
    "&lt;b&gt; &amp; &copy; &#x263A; a&nbsp;&nbsp;b 1 < 2": "<b> & © ☺ a\xa0\xa0b 1 < 2",
    '<span style="display: block">a</span>b<div style="display:inline">c</div>': "a\nbc",
    "<h1>a<h2>b</h3>c": "a\n\nb\n\nc",
}
HIDDEN_CONTENT_CASES = {
    '<head><title>t</title><style>p{}</style><script>x="</p><p>no"</script><p>yes<!-- no -->': "yes",
    '<p hidden>no<p>yes<div style="color:red; DISPLAY : none !important">no<p>no</div>': "yes",
    '<div style="visibility:hidden">no<b style="visibility:visible">yes</b>no</div>': "yes",
    "<template><p>no<table><td>no</template><noscript><p>no</noscript><dialog>no</dialog>yes": "yes",
    "<details><summary>a</summary>no</details><details open><summary>b</summary>c</details>": "a\nb\nc",
    '<ul><li hidden>no<li aria-hidden="true">yes</ul><svg><title>no</title><defs/></svg><![if x]>!': "* yes\n\n!",
    "<b hidden><div>no</b></div>yes": "yes",
}
STYLESHEET_CASES = {
    '<p class="x ad">no<p id=top>no<p class=Ad>yes<style>/* p{ */ .ad, #top { DISPLAY: none }</style>': "yes",
    "<style>#a{display:block} P.x{display:none} .x{display:block}</style><p class=x id=a>yes<p class=x>no": "yes",
    "<style>i{display:none} b{display:none!important}</style><i style=display:inline>yes<b style=display:inline>no": (
        "yes"
    ),
    "<style>@import 'x'; i{display:none} i{display:block} b{content:'}';white-space:pre}</style><i>a</i><b>b  c": (
        "a\nb  c"
    ),
    "<style>@media print{p{display:none}} @media screen{b{visibility:hidden}}</style><p>yes<b>no": "yes",
    "<style media=print>p{display:none}</style><noscript><style>p{display:none}</style></noscript><p>yes": "yes",
    "<style>.a,.b{display:none} .open>.a:hover{display:block} nav p{display:none}</style><p class=a>yes<p class=b>no": (
        "yes"
    ),
    "<style>p:not(.a, .b, .c), .d{display:none}</style><p class=b>yes<p class=d>no": "yes",
    "<style>body{display:none} .a.b{display:none</style><p class=a>yes<p class='b a'>no": "yes",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>g": "* a\n* b\n  9. c\n  10. d\n      e\n* f\n\ng",
    "<ol reversed><li>a<li>b</ol><ol><li value=5>c<li hidden>no<li>d</ol>": "2. a\n1. b\n\n5. c\n6. d",
    "<ul><li></li><li><ul><li>a</ul></ul>b": "* * a\n\nb",
}
TABLE_CASES = {
    "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Long name<td align=right>7</table>": (
        "Stock\nItem       Count\nLong name      7"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td colspan=2>d<tr><td><td><td>e</table>": "a  bb  c\n   d\n       e",
    "<table><tr><td>a<br>b<td><table><td>c<td>d</table><td hidden>no</table>": "a  c  d\nb",
    "<table>stray<tfoot><td>z<thead><td>漢字<td>1<tbody><td>abc<td>2</table>": "stray\n\n漢字  1\nabc   2\nz",
    "<td>no</td> <tr>table": "no table",
}


@pytest.mark.parametrize(
    ("html", "text"),
    (
        BLOCK_CASES | HIDDEN_CONTENT_CASES | STYLESHEET_CASES | LIST_CASES | TABLE_CASES
    ).items(),
)
def test_renders_expected_text(html, text):
    assert render(html)[1] == text


TAGS = "p div b a span ul ol li dl dd table caption tbody tr td h1 pre br button select option".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(tags):
    _, text = render("".join(f"{tag}[{i}]" for i, tag in enumerate(tags)))
    assert all(text.count(f"[{i}]") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p><span>"]
)
def test_handles_deep_nesting(opening):
    _, text = render(f"{opening}x " * 3000)
    assert text.count("x") == 3000 and len(text) < 3000 * 50


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div hidden>{}no</div>yes", "yes"),
        ("<template>{}no</template>yes", "yes"),
        ("<p hidden>{}no<p>yes", "yes"),
        ("<ul><li hidden>{}no<li>yes", "* yes"),
        ("<table><td hidden>{}no<td>yes</table>", "yes"),
        ("<b hidden><i><div>{}no</b></i></div>yes", "yes"),
        ("yes<div hidden><table><td>{}</div>no", "yes"),
    ],
)
def test_element_closing_is_independent_of_unclosed_tag_count(page, text):
    assert [render(page.format("<span>" * count))[1] for count in (1, 600, 20_000)] == [
        text
    ] * 3


def test_ignores_many_out_of_scope_end_tags_in_deeply_nested_page():
    assert (
        render("<div><table><td>" + "<span>" * 50_000 + "</div>" * 50_000 + "a<td>b")[1]
        == "a  b"
    )


def test_decodes_numeric_character_references_of_any_length():
    assert (
        render(f"&#{'0' * 5000}65;&#{'9' * 5000};")[1] == "A\N{REPLACEMENT CHARACTER}"
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?-[]&#;='\" x9",
                "<td colspan=",
                "<ol start=",
                "<table",
                "<svg",
                "![CDATA[",
            ]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(render("".join(fragments))[1], str)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{};:,.#>[]()'\"! b",
                "/*",
                "*/",
                "@media ",
                "display:none",
                "display:block",
            ]
        )
    )
)
def test_malformed_stylesheet_does_not_affect_unrelated_elements(fragments):
    assert render(f"<style>{''.join(fragments)}</style><p>yes")[1] == "yes"


def test_applies_large_stylesheet_to_large_page():
    stylesheet = "".join(
        f".c{i}{{display:none}} p{{display:block}}" for i in range(0, 20_000, 2)
    )
    _, text = render(
        f"<style>{stylesheet}</style>"
        + "".join(f"<p class=c{i}>{i}" for i in range(20_000))
    )
    assert text.split() == [str(i) for i in range(1, 20_000, 2)]


def test_one_wide_cell_does_not_pad_every_row():
    _, text = render(f"<table><td>{'w' * 50_000}<td>end" + "<tr><td>a<td>b" * 2000)
    assert text.count("w") == 50_000 and len(text) < 250_000


def test_extract_text_handles_edge_case_rows():
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\n title</title>"),
        (3, "<p>x" * 50_000),
        (4, "a"),
        (4, "a"),
    ]
    extracted = extract_text(
        with_colliding_columns(table(PAGES_SCHEMA, rows), "text", "page")
    )
    result = extracted.collect()
    assert_colliding_columns_preserved(result, "page")
    assert [row.text for row in result] == [
        None,
        "",
        "",
        "\n\n".join("x" * 50_000),
        "a",
        "a",
    ]
    assert [row.title for row in result] == [None, None, "A title", None, None, None]
    assert "Exchange" not in get_executed_plan(extracted)
    assert extract_text(table(PAGES_SCHEMA, [])).collect() == []


def test_extracts_text_from_sample_pages(spark):
    folder = get_sample_folder("sf0.01")
    rows = queries.page_texts(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert all(row.text.startswith("* ") and "©" in row.text for row in rows)
    assert not any(
        snippet in row.text for row in rows for snippet in ("track(", "margin:0", "<p>")
    )


def test_cli_writes_output(spark, location, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["page_texts", "--input", get_sample_folder("sf0.001"), "--output", location]
    )
    assert spark.read.parquet(location).columns == ["page_id", "url", "title", "text"]
