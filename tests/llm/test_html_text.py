"""Test visible text extraction against hand-written layouts and check that malformed HTML loses no words."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_sorted_rows
from wardscore.llm.html_text import extract_text, render
from wardscore.llm.queries import page_texts, read_table
from wardscore.operators.frames import from_rows

LAYOUT_CASES = {
    "<h1>A  b</h1>c<p>d <b>e</b>f<p>g<div>h</div>i": "A b\n\nc\n\nd ef\n\ng\n\nh\ni",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "&lt;&amp;&eacute;&#x41;&nbsp;&nbsp;x &unknown; 1 < 2": "<&éA  x &unknown; 1 < 2",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e<li value=2>f</ol><li><p>g</ul>h": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  2. f\n\n- g\n\nh"
    ),
    "<ol><li hidden>a<li>b<li></ol>c": "1. b\n\nc",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<pre>\n a  b\n\n\tc</pre>d": " a  b\n\n\tc\n\nd",
    "<table><caption>T<tr><th>name<th>n<tr><td>日本<td>10<tr><td>x<td>2</table>": "T\nname  n\n日本  10\nx     2",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td><td>d<br>e<td>f": (
        "a  b  c\n   wide one\n   d  f\n   e"
    ),
    "<table>stray<tr><td>a<table><td>b<td>c</table><td>d</table>": "stray\n\na     d\nb  c",
    "<head><title>t</title><style>p{}</style><script>x='</p><p>'</script>a<!-- b --><template><p>c</template>": "a",
    "<p hidden>a<p style='DISPLAY: none'>b<p>c<span hidden>d<p>e": "c\n\ne",
    "<i style='visibility:hidden'>a<b style='visibility:visible'>b</b></i>c": "bc",
    "<p>a<noscript><div>b</div></noscript>c": "ac",
    "<b hidden><div>a</b></div>b": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<style>.x, i {display:none} #y {display:inline} @media print {b {display:none}} p u {display:none}</style>"
    "<a class='z x'>a</a><i>b</i><i id=y>c</i><b>d</b><u>e</u>": "cde",
    "<style>b {display:none !important} i {display:none} b, i {display:inline}</style><b>a</b><i>b</i>": "b",
    "<table><td>" * 16 + "a<td>b": "a  b",
    "<table><td>" * 17 + "a<td>b": "a\nb",
    "<svg><title>a</title><defs/><text>b</text></svg><![if x]>c<![endif]>": "bc",
}

TAGS = "p div b span a li ul ol table tr td th tbody caption colgroup h1 h2 pre dd dl br body select option".split()
HTML_FRAGMENTS = [" {} "] * 20 + [
    f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")
]


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_render_produces_expected_layout(html, text):
    assert render(html)[1] == text


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_unbalanced_tags_do_not_drop_or_duplicate_words(parts):
    html = "".join(part.format(f"w{index}") for index, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render(html)[1])) == sorted(
        re.findall(r"w\d+", html)
    )


@settings(deadline=None, max_examples=500)
@given(st.text("<>/!-[]?&#;x0 ='\"\n\0", max_size=30))
def test_malformed_markup_does_not_raise(html):
    render(html)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<b>", "<table><tr><td>", "<td colspan=99999999999>"],
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    _, text = render("<table><td>" + f"{opening}x " * 3000 + "&#" + "9" * 5000)
    assert text.count("x") == 3000
    assert len(text) < 50 * 3000


@pytest.mark.parametrize(
    "parts",
    [
        ["<style>.w {display:block}</style><span class=w>x</span>"],
        ["<table><tr><td>x"],
        ["<td rowspan=99999>x", "<tr><td>x"],
    ],
)
def test_render_time_is_subquadratic(parts):
    def time_render(repeats):
        start_time = time.thread_time()
        assert render("<table>" + "".join(part * repeats for part in parts))[1].count(
            "x"
        ) == repeats * len(parts)
        return time.thread_time() - start_time

    assert min(time_render(10_000), time_render(10_000)) < 40 * time_render(1000)


def test_extract_text_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> a\nb </title>c"),
        (3, "<title> a\nb </title>c"),
        (None, "<p>x" * 50_000),
    ]
    pages = from_rows(
        spark,
        [(*row, 0, 0) for row in rows],
        "page_id long, html string, text int, title int",
    )
    expected = [
        (1, None, ""),
        (2, None, ""),
        *[(3, "a b", "c")] * 2,
        (None, None, "\n\n".join("x" * 50_000)),
    ]
    assert collect_sorted_rows(extract_text(pages)) == expected
    assert extract_text(pages.limit(0)).collect() == []


def test_all_sample_pages_produce_text_without_markup(spark, sample_dir):
    texts = [row.text for row in page_texts(spark, sample_dir).collect()]
    assert len(texts) == read_table(spark, sample_dir, "pages").count()
    assert all(text and not re.search(r"</\w+>|margin:|&amp;", text) for text in texts)
