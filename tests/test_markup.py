"""Tests that HTML parsing, CSS selection and field extraction match browser behaviour."""

import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from etalage.functions.urls import resolve_url
from etalage.markup.css import Selector
from etalage.markup.fields import Attribute, Count, Each, First, Record, extract
from etalage.markup.tree import Page
from etalage.operators.page_columns import (
    extract_attribute_columns,
    extract_text_columns,
)
from tests.helpers import create_df, collect_rows


def select_texts(html, css):
    page = Page(html)
    return [page.text_of(page.elements[index]) for index in Selector(css).matches(page)]


# The malformed HTML below is synthetic test data.
@pytest.mark.parametrize(
    ("html", "css", "expected"),
    [
        ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "li", ["abc", "b", "c", "d"]),
        ("<ul><li><div>a<li>b</ul>", "ul > li", ["a", "b"]),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dt", ["a", "c"]),
        ("<select><option>a<option>b</select>", "option", ["a", "b"]),
        ("<table><tr><th>a<td>b<tr><td>c</table>d", "table > tbody > tr", ["ab", "c"]),
        (
            "<table><td>a<table><td>b</table>c<td>d</table>",
            "tr > td",
            ["abc", "b", "d"],
        ),
        ("<div><table><td>a</div>b</table>c</div>d", "div", ["abc"]),
        ("<td>a</td>", "td", []),
        ("<h1>a</h2>b", "h1", ["a"]),
        ("<h1>a<h2>b", "h1", ["a"]),
        ("<h1>t</h1></p><p>a", "h1 + p", [""]),
        ("<p><b>a<p>b</b>c", "b", ["a", "b"]),
        ("<p><s hidden>a<p>b</s>c", "p", ["", "c"]),
        ("<table><td><b>a<td>b</table>c", "b", ["a"]),
        ("<a>a<a>b", "a", ["a", "b"]),
        ("<span><div>a</span>b</div>c", "div", ["ab"]),
        ("<div/>a", "div", ["a"]),
        ("<svg><path/><text>a</text></svg>", "svg > text", ["a"]),
        ("<p>a<br>b</br>c<img>d", "p", ["a b cd"]),
        ("<body><p>a</body></html>b", "p", ["ab"]),
        ("<title>t</title><p>a", "html > body > p", ["a"]),
        ("<title>a<b>&amp;</title>", "head > title", ["a<b>&"]),
        ("<DIV CLASS=x>a</div>b", "div.x", ["a"]),
        ("<p class='X'>a", ".x", []),
        ("<p class='x-y'>a<p class=' y\tx '>b", ".x", ["b"]),
        ("<p class=x class=y>a", ".y", []),
        ("<p title='1 > 0' class=x>a", ".x", ["a"]),
        ("<p title=it's class=x>a<p class='x'>b", ".x", ["a", "b"]),
        ("<!-- <p>a --><p>b<!--> c<!-- d", "p", ["b c"]),
        ("<script>'<p>a</p>'</SCRIPT ><p>b<style>p{}", "p", ["b"]),
        ("<div><template><p>a</template><p>b", "div p", ["b"]),
        ("<p>1 < 2 &lt; &#x33; &copy &nosuch;", "p", ["1 < 2 < 3 © &nosuch;"]),
        ("<p>&am<!-- -->p;", "p", ["&amp;"]),
        ("<p>a<p class='cut", "p", ["a"]),
        (
            "<div hidden><p>a</div><p style='color:red; DISPLAY : none'>b<p style='x-display:none'>c",
            "p",
            ["", "", "c"],
        ),
        ("<ul><b></b><li>a<li>b<li>c</ul>", "li:nth-child(3)", ["b"]),
        ("<ul><b></b><li>a<li>b<li>c</ul>", "li:nth-of-type(3)", ["c"]),
        ("<h2 id=d></h2><hr><p>a<p>b", "#d + p", []),
        ("<p>z<h2 id=d></h2><hr><p>a<div><p>b", "h2#d~p", ["a"]),
        ("<div><i>a</i><p><i>b</i></div>", "div > *", ["a", "b"]),
        (
            "<iframe><div class=ad>fallback</div></iframe><div class=ad>real</div>",
            "div.ad",
            ["real"],
        ),
        (
            "<xmp><p>&lt;</xmp><noembed><p>a</noembed><noframes><p>b</noframes>",
            "body > *",
            ["<p>&lt;", "<p>a", "<p>b"],
        ),
        ("a<body class=x><p>b<body class=y id=z>", "body.x#z > p", ["b"]),
        ("<a class=x><h3>T</a>u</h3>", "h3 a.x", ["T"]),
        ("<b hidden><p class=price_color>old</b>12</p>", "p.price_color", ["12"]),
        ("<b>1<div>2<p>3</b>4</b></p>5</div>6", "b", ["1", "2", "3"]),
        ("<b>1<table><td>2</b>3</table>4", "b", ["1234"]),
        ("<h1>t</h1><table><p>lead</p><tr><td>a</table>", "h1 + p", ["lead"]),
        (
            "<table><p>a<tr><td>b</td><div>c</DIV><img><td>d</table>",
            "body > *",
            ["a", "c", "", "bd"],
        ),
        ("<div><table hidden>a<tr><td>b</td>c</tr></table></div>", "div", ["ac"]),
        ("", "p", []),
    ],
)
def test_selected_text(html, css, expected):
    assert select_texts(html, css) == expected


@pytest.mark.parametrize(
    ("html", "css", "expected"),
    [
        ("Warning<!DOCTYPE html><html lang=fr>", "html", {"lang": "fr"}),
        (
            "<html lang=de><p><html lang=fr dir=ltr>",
            "html",
            {"lang": "de", "dir": "ltr"},
        ),
        ("<a href=b title=T><h3>T</a></h3>", "h3 a", {"href": "b", "title": "T"}),
    ],
)
def test_attributes_of_late_and_misnested_tags(html, css, expected):
    page = Page(html)
    assert [
        page.elements[index].tag.attributes for index in Selector(css).matches(page)
    ] == [expected]


def test_deeply_nested_and_long_pages_are_fully_parsed():
    assert select_texts("<div>" * 50_000 + "<p>deep", "body p") == ["deep"]
    assert select_texts("<p><b>x" * 50_000 + "<footer>end", "p ~ footer") == ["end"]
    assert len(select_texts("<h1></h1>" + "<p>x" * 50_000, "h1 ~ p")) == 50_000


def test_fuzzed_html_parses_to_a_valid_tree():
    tag_names = "html head body p li ul a b table tr td tbody script title br svg select option h1 template".split()
    tokens = [
        *[f"<{slash}{name}>" for name in tag_names for slash in ("", "/")],
        *"x<>/=&'\" ",
        "<!--",
        "-->",
        "<i hidden>",
    ]
    rng = random.Random(10)
    for _ in range(20_000):
        page = Page("".join(rng.choices(tokens, k=rng.randint(1, 25))))
        for element in page.elements:
            assert (
                element.parent.index < element.index < element.end <= element.parent.end
            )
            assert (
                element.parent.text_start
                <= element.text_start
                <= element.text_end
                <= element.parent.text_end
            )


def test_out_of_range_entities_and_invalid_bytes_are_replaced(spark):
    # The corrupted page is synthetic test data.
    content = b"<p>\xff &#" + b"9" * 5000 + b"; &#" + b"0" * 5000 + b"65;"
    pages = create_df(spark, "html binary", [(content,)]).select(
        col("html").cast("string")
    )
    assert collect_rows(extract(pages, [], text=First("p"))) == [
        ("\N{REPLACEMENT CHARACTER} " * 2 + "A",)
    ]


@pytest.mark.parametrize(
    "css", ["", "> p", "p >", "a[href]", "p:hover", "a, b", "p..x", "li:nth-child(2).x"]
)
def test_unsupported_selectors_are_rejected(css):
    with pytest.raises(ValueError, match="unsupported"):
        Selector(css)


def test_pickled_fields_work_without_the_package_installed():
    script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)()))"
    task = cloudpickle.dumps(lambda: First("p").selector.matches(Page("<p><p>")))
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=task,
        capture_output=True,
        timeout=60,
    )
    assert result.stdout.strip() == b"2"


def test_nested_fields(spark):
    html = "<ul class=list><li><a href=' x '>A <i hidden>B</i></a><a>2</a><li></ul>"
    pages = create_df(spark, "id long, html string", [(1, html), (2, ""), (3, None)])
    item = Record(
        name=First(".list a"),
        link=First("a", Attribute("HREF")),
        all=Attribute("textContent"),
    )
    assert sorted(
        collect_rows(extract(pages, ["id"], links=Count("a"), items=Each("li", item)))
    ) == [
        (
            1,
            2,
            [
                {"name": "A", "link": "x", "all": "A B2"},
                {"name": None, "link": None, "all": ""},
            ],
        ),
        (2, 0, []),
        (3, None, None),
    ]


def test_entity_encoded_class_is_matched(spark):
    pages = create_df(
        spark, "html string", [("<p class='a&#95;b'>",), ("<p class=other>",)]
    )
    assert collect_rows(extract(pages, [], n=Count("p.a_b"))) == [(1,), (0,)]


def test_missing_values_use_the_default(spark):
    html = "<a title=' '></a><a title=later href=x></a><p><a href='?a=1&copy=2&amp;b'>\xa0a\x1c b "
    pages = create_df(
        spark,
        "url string, html string",
        [("http://h/d/p", html), ("http://h/none", None)],
    )
    result = extract_text_columns(
        pages, {"empty": "a", "text": "p", "absent": "h1"}, "n/a"
    )
    assert sorted(collect_rows(result.drop("url"))) == [
        ("", "a b", "n/a"),
        ("n/a", "n/a", "n/a"),
    ]
    result = extract_attribute_columns(
        pages,
        {"blank": ("a", "title"), "absent": ("a", "href"), "link": ("p a", "href")},
        "-",
    )
    assert sorted(collect_rows(result.drop("url"))) == [
        ("-", "-", "-"),
        ("-", "-", "http://h/d/p?a=1&copy=2&b"),
    ]


# Reference resolution examples from RFC 3986, section 5.4.
RFC_EXAMPLES = """
g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g
?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g#s http://a/b/c/g#s
g?y#s http://a/b/c/g?y#s | ;x http://a/b/c/;x | g;x?y#s http://a/b/c/g;x?y#s | . http://a/b/c/
./ http://a/b/c/ | .. http://a/b/ | ../ http://a/b/ | ../g http://a/b/g | ../.. http://a/ | ../../ http://a/
../../g http://a/g | ../../../g http://a/g | ../../../../g http://a/g | /./g http://a/g | /../g http://a/g
g. http://a/b/c/g. | .g http://a/b/c/.g | g.. http://a/b/c/g.. | ..g http://a/b/c/..g | ./../g http://a/b/g
./g/. http://a/b/c/g/ | g/./h http://a/b/c/g/h | g/../h http://a/b/c/h | g;x=1/./y http://a/b/c/g;x=1/y
g;x=1/../y http://a/b/c/y | g?y/./x http://a/b/c/g?y/./x | g?y/../x http://a/b/c/g?y/../x
g#s/./x http://a/b/c/g#s/./x | g#s/../x http://a/b/c/g#s/../x | http:g http:g
"""


def test_links_are_resolved(spark):
    examples = [
        pair.split()
        for line in RFC_EXAMPLES.strip().splitlines()
        for pair in line.split("|")
    ]
    cases = [
        *[("http://a/b/c/d;p?q", *example) for example in examples],
        ("HTTP://Host", "é x", "HTTP://Host/é x"),
        ("http://host?q=/a/b#f", "x", "http://host/x"),
        ("http://host/a//b/c", "../x//y", "http://host/a//x//y"),
        ("http://host/a#old", "#new", "http://host/a#new"),
        ("http://host/", "https://other/a/../b", "https://other/b"),
        ("http://host/", "", ""),
        ("http://host/", None, None),
        (None, "../x", "../x"),
        ("host/a", "../x", "../x"),
    ]
    df = create_df(spark, "base string, link string, wanted string", cases)
    resolved = df.withColumn("found", resolve_url(col("base"), col("link")))
    assert collect_rows(resolved.filter("NOT found <=> wanted")) == []
