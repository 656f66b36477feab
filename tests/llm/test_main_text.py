"""Tests for main text extraction from synthetic HTML pages."""

import numpy as np
import pytest

from etalage.llm.main_text import (
    extract_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import get_executed_plan, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
NOISE = generate_text(3, 80)
MENU_HTML = "".join(
    f"<li><a href='/{number}'>Section {number}</a>" for number in range(8)
)

CASES = {
    "declared surroundings go, however long": (
        f"""<title>{NOISE}</title><header>{NOISE}</header><nav>{MENU_HTML}</nav><div class='cookie-banner'>{NOISE}</div>
        <article><h1>Title</h1><p>{ONE}<div class=ad>{NOISE}</div><p>Yes.<p>{TWO}<p>End.</article>
        <aside>{NOISE}</aside><section id=comments><article><p>{NOISE}</article></section><footer>{NOISE}</footer>""",
        f"Title\n{ONE}\nYes.\n{TWO}\nEnd.",
    ),
    "ratios alone find an article among plain divisions": (
        f"""<div><ul>{MENU_HTML}</ul></div><div><b>Sign</b> <i>in</i></div><div><h2>Title</h2><p>{ONE}</p><p>Yes.</p>
        <p>{TWO}</p><p>End.</p></div><div><ul>{MENU_HTML}</ul></div><div><span>© 2025</span> <b>Made up</b></div>""",
        f"Title\n{ONE}\nYes.\n{TWO}\nEnd.",
    ),
    "unlabelled notices and comments lie outside the heaviest region": (
        f"""<div class=x1>{TWO} <button>OK</button></div><div class=x2><div class=x3><h1>Title</h1><p>{ONE}<p>End.</div>
        <div class=x4>{f"<div class=x5><b>Someone</b><p>{NOISE}</div>" * 5}</div></div><div class=x6><p>{TWO}</div>""",
        f"Title\n{ONE}\nEnd.",
    ),
    "sections of one kind are one article, from its title on": (
        f"""<div>{MENU_HTML}</div><div><h1>Title</h1><p>Lead.</p><section><h2>A</h2><p>{ONE}</section>
        <section><p>{TWO}<p>End.</section><div><p>{TWO}</div></div>""",
        f"Title\nLead.\nA\n{ONE}\n{TWO}\nEnd.",
    ),
    "an article in an article is a comment": (
        f"<article><p>{ONE}<article><p>{NOISE}</article></article>",
        ONE,
    ),
    "an untitled article beside the titled one is a comment": (
        f"<article><h1>Title</h1><p>{ONE}</article><article><p>{NOISE}</article>",
        f"Title\n{ONE}",
    ),
    "comments marked as articles don't beat the text under the title": (
        f"<main><h1>Title</h1><p>{ONE}</main><div>{f'<article><p>{NOISE}</article>' * 3}</div>",
        f"Title\n{ONE}",
    ),
    "a site's name above an article is no reason to doubt it": (
        f"<div><h1>Site</h1><p>Made up</div><div>{NOISE}</div><article><h2>Title</h2><p>{TWO}</article>",
        f"Title\n{TWO}",
    ),
    "a form around the whole page is layout": (
        f"<form><nav>{MENU_HTML}</nav><div><h1>Title</h1><p>{ONE}<div class=ad>{NOISE}</div><p>End.</div></form>",
        f"Title\n{ONE}\nEnd.",
    ),
    "a wrapper named after its sidebar is layout": (
        f"<div id=content-sidebar><article><h1>Title</h1><p>{ONE}</article><div id=sidebar>{NOISE}</div></div>© 2025",
        f"Title\n{ONE}",
    ),
    "a notice with a title of its own is no wrapper": (
        f"<div class=cookie-modal><h1>Privacy</h1><p>{NOISE}</div><article><p>Hi</article>",
        "Hi",
    ),
    "a page with only a form has no text": (
        "<form><h1>Sign in</h1><p>Name <input></form>",
        "",
    ),
    "heading anchors and coloured code are no furniture": (
        f"""<article><div class=entry-header><h1>Title</h1><p>Today</div><h2 id=market-share>Market share</h2><p>{ONE}
        <pre>x <span class=comment># why</span></pre></article>""",
        f"Title\nMarket share\n{ONE}\nx # why",
    ),
    "a short division between long ones stays": (
        f"<div>{MENU_HTML}</div><div>{ONE}</div><div>Yes.</div><div>{TWO}</div><div>{MENU_HTML}</div><div>© 2025</div>",
        f"{ONE}\nYes.\n{TWO}",
    ),
    "an article of one word beats a long advert": (
        f"<div class=ad>{NOISE}</div><article><p>Hi</article>",
        "Hi",
    ),
    "scripts, styles, comments, forms and hidden parts go": (
        f"""<article><style>p {{}}</style><script>var end = "</p>{NOISE}"</script><!-- <p>{NOISE} --><p>{ONE}
        <p hidden>{NOISE}<p style='display: none'>{NOISE}</p><form>Name <input><button>Send</button></form><p>{TWO}""",
        f"{ONE}\n{TWO}",
    ),
    "references are decoded once and inline tags leave no gap": (
        "<article><p> A&amp;B &amp;amp; &#233;t&eacute;\n\t <b>bo</b>ld <a href=x>link</a><br>on <p><b>open<br><p>next",
        "A&B &amp; été bold link on\nopen\nnext",
    ),
    "an article's own header gives its title": (
        f"<body class=has-sidebar><article><header><h1>Title</h1><p>Today</header><p>{ONE}<footer>Share</footer>",
        f"Title\n{ONE}",
    ),
    "lists and tables are blocks": (
        f"<article><p>{ONE}<ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>",
        f"{ONE}\none\ntwo\na\nb",
    ),
    "repeated paragraphs stay": (
        f"<article><p>{ONE}<p>{ONE}</article>",
        f"{ONE}\n{ONE}",
    ),
    "broken markup is read as far as it goes": (
        f"</div><![bogus[ x ]]><article></span><p>{ONE}</p><p cla",
        ONE,
    ),
    "an absurd character number is replaced": (
        f"<p>a&#{'9' * 5000};",
        "a\N{REPLACEMENT CHARACTER}",
    ),
    "a page of menus has no text": (f"<nav>{MENU_HTML}</nav><ul>{MENU_HTML}</ul>", ""),
    "bare text is an article": ("just  words", "just words"),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = create_df(
        spark,
        "name string, html string",
        [(name, html) for name, (html, _) in CASES.items()],
    )
    return dict(collect_rows(extract_main_text(pages_df), "name", "text"))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{ONE}" * 5000
    nested_html = "<div><b>" * 20_000 + ONE
    rows = [(1, None), (1, None), (None, ""), (2, long_html), (3, nested_html)]
    result_df = extract_main_text(
        with_conflicting_columns(
            create_df(spark, PAGES_SCHEMA, rows)
        ).withColumnRenamed("row", "text")
    )
    expected = [(1, ""), (1, ""), (None, ""), (2, "\n".join([ONE] * 5000)), (3, ONE)]
    assert_same_rows(result_df.select("page_id", "text"), expected)
    assert "Exchange" not in get_executed_plan(result_df)
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_smoothing_and_clustering():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 0, 10.0, 0, 0, 0, 0]), 1)
    assert smoothed.sum() == pytest.approx(10) and smoothed[3] / smoothed[
        4
    ] == pytest.approx(np.exp(-0.5))
    assert two_means_threshold(np.array([1.0, 11, 3, 9])) == 6
