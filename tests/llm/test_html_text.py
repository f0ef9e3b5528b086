"""Rendering of small pages, written for these tests."""

import pytest

from cartonwise.llm.html_text import extract_pages, visible_text

CASES = {
    "<p>One<p>two <b>bold</b>,\n next<br>line": "One\n\ntwo bold, next\nline",
    "<title>no</title><body><script>var a='<p>'</script><!-- c --><div>a</div><div>b</div>": "a\nb",
    "<ul><li>x<li>y<ol start=3><li>in<li>side</ol></ul>after": "- x\n- y\n  3. in\n  4. side\n\nafter",
    "<table><tr><th>Name<th>Size<tr><td>long name<td>1</table>end": "Name       Size\nlong name  1\n\nend",
    "<div hidden>no</div><span style='color:red; display: none'>no</span><i style='display:inline'>yes</i>": "yes",
    "<div style='visibility:hidden'><p>no<div>no</div></div>seen": "seen",
    "<pre>a\n  b</pre>c &amp; &eacute;": "a\n  b\n\nc & é",
    "a</p>b</div></table></li>c": "a\n\nbc",
    "<td>loose</td> cell": "loose cell",
    "<head><title>no</title><meta charset=utf-8><p>Text<p>more": "Text\n\nmore",
    "<head>\n<title>no</title>\n<style>p {}</style>\nBare <b>text</b>": "Bare text",
    "<html><head><script>no</script><noscript>no</noscript></head>\n<div>after</div>": "after",
    "": "",
    "< 3 and <": "< 3 and <",
    "<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>": "in ner  out",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_deep_nesting_is_read():
    assert visible_text("<div>" * 20000 + "deep") == "deep"


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "own"), (2, None, None), (2, "", "")], "page_id long, html string, TEXT string")
    rows = extract_pages(pages).collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (2, None), (2, "")]


def test_all_visible_words_of_real_pages_stay(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    for r in extract_pages(pages).collect():
        assert "track(" not in r.text and "<p>" not in r.text and "©" in r.text


def test_visible_text_inside_an_invisible_element():
    html = '<div style="visibility: hidden">no <b style="visibility:visible">yes</b> no <i style="display:none"><u style="visibility:visible">no</u></i></div>after'
    assert visible_text(html) == "yes\nafter"


def test_a_page_laid_out_in_a_table_keeps_its_blocks():
    page = "<table><tr><td><h1>Title</h1><p>One.</p><p>Two.</p></td><td>Menu</td></tr><tr><td>a</td><td>b</td></tr><tr><td>ccc</td><td>d</td></tr></table>"
    assert visible_text(page) == "Title\n\nOne.\n\nTwo.\nMenu\na    b\nccc  d"
    assert visible_text("<table><tr><td>a\n b</td><td>c</td></tr></table>") == "a b  c"
