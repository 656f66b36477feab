"""Check that custom sitemaps run without code changes."""

import json

import pytest

from etalage import schemas
from etalage.markup.sitemap import Sitemap
from etalage.plans.sitemaps import run_sitemap, expand_start_urls
from tests.helpers import assert_same_rows, create_df, collect_rows

PAGES = {
    "http://s.example/1": "<h1>One</h1><ul><li><a href=a>A</a><b>x</b><b>y</b><li>no link</ul><p>9 left<p>none left",
    "http://s.example/3": "<h1>Three</h1><ul><li><a href=/a></a><li><a href=gone></a></ul>",
    "http://s.example/a": "<h2>Page A</h2><a href='deep/b'>on</a>",
    "http://s.example/deep/b": "<img src=b1><img><img src=b3>",
}


def make_selector(id_, selector_type, css, parent="_root", **options):
    return {
        "id": id_,
        "type": f"Selector{selector_type}",
        "selector": css,
        "parentSelectors": parent.split(","),
        **options,
    }


def sitemap(*selectors):
    return Sitemap.from_json(
        json.dumps(
            {
                "startUrl": ["http://s.example/[1-2]", "http://s.example/3"],
                "selectors": selectors,
            }
        )
    )


def create_fetches_df(spark, pages):
    return create_df(
        spark,
        schemas.FETCHES,
        [{"url": url, "html": html} for url, html in pages.items()],
    )


def run(spark, *selectors):
    pages_df = create_fetches_df(spark, PAGES)
    return run_sitemap(
        sitemap(*selectors), expand_start_urls(spark, sitemap(*selectors)), pages_df
    ).drop("url")


def test_follows_links_across_multiple_pages(spark):
    records_df = run(
        spark,
        make_selector("page.title", "Text", "h1"),
        make_selector("item", "Element", "li", multiple=True),
        make_selector("link", "Link", "a", "item"),
        make_selector("name", "Text", "h2", "link"),
        make_selector("further", "Link", "a", "link"),
        make_selector(
            "images",
            "ElementAttribute",
            "img",
            "further",
            extractAttribute="src",
            multiple=True,
        ),
    )
    linked_values = (
        "http://s.example/a",
        "Page A",
        "http://s.example/deep/b",
        "b1\n\nb3",
    )
    assert records_df.columns == [
        "pos",
        "page.title",
        "link",
        "name",
        "further",
        "images",
    ]
    assert_same_rows(
        records_df,
        [
            (1, "One", *linked_values),
            (2, "One", None, None, None, None),
            (1, "Three", *linked_values),
            (2, "Three", "http://s.example/gone", None, None, None),
        ],
    )


def test_sibling_multi_selectors_yield_separate_records_and_nested_ones_keep_parent(
    spark,
):
    records_df = run(
        spark,
        make_selector("item", "Element", "li", multiple=True),
        make_selector("link", "Link", "a", "item", multiple=True),
        make_selector("list", "Element", "ul", multiple=True),
        make_selector("bold", "Text", "b", "list"),
    )
    page_1_rows = [
        (1, 1, "http://s.example/a", None),
        (2, None, None, None),
        (1, None, None, "x"),
    ]
    page_3_rows = [
        (1, 1, "http://s.example/a", None),
        (2, 1, "http://s.example/gone", None),
        (1, None, None, None),
    ]
    assert_same_rows(
        collect_rows(records_df, "pos", "pos_2", "link", "bold"),
        page_1_rows + page_3_rows,
    )


def test_link_join_does_not_copy_whole_page_per_record(spark):
    # If each record carried all the other records on its page, the link join would process 100 GB.
    pages = {
        "http://s.example/1": "<li><a href=a></a>" * 50_000,
        "http://s.example/a": "<h2>Page A</h2>",
    }
    spec = sitemap(
        make_selector("item", "Element", "li", multiple=True),
        make_selector("link", "Link", "a", "item"),
        make_selector("name", "Text", "h2", "link"),
    )
    records_df = run_sitemap(
        spec, expand_start_urls(spark, spec), create_fetches_df(spark, pages)
    )
    assert collect_rows(records_df.groupBy("name").count()) == [("Page A", 50_000)]


def test_yields_one_record_per_page_without_multi_selectors(spark):
    assert_same_rows(
        run(spark, make_selector("left", "Text", "p", regex=r"\d+")), [("9",), (None,)]
    )


@pytest.mark.parametrize(
    ("steps", "complaint"),
    [
        ([make_selector("a", "Table", "p")], "unknown type"),
        ([make_selector("a", "Text", "p", "nobody")], "unknown parents"),
        (
            [make_selector("a", "Text", "p"), make_selector("a", "Text", "p")],
            "id of its own",
        ),
        ([make_selector("a", "Text", "p:hover")], "unsupported CSS"),
        ([make_selector("a", "ElementAttribute", "p")], "extractAttribute"),
        (
            [make_selector("a", "Text", "p"), make_selector("b", "Text", "p", "a")],
            "can't be a parent",
        ),
        ([make_selector("a", "Link", "a", "_root,a")], "own ancestor"),
        (
            [
                make_selector("a", "Link", "a", "b"),
                make_selector("b", "Link", "a", "a"),
            ],
            "don't descend",
        ),
        (
            [
                make_selector("a", "Element", "p"),
                make_selector("b", "Text", "p", "_root,a"),
            ],
            "two parents",
        ),
        ([make_selector("a", "Element", "p")], "no value"),
    ],
)
def test_rejects_invalid_sitemaps(steps, complaint):
    with pytest.raises(ValueError, match=complaint):
        sitemap(*steps)
