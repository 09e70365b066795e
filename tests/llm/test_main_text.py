"""Tests for main text extraction. All pages are synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationlake.llm.html_blocks import extract_text_blocks
from stationlake.llm.main_text import extract_main_text, train_block_labeller
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records

MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'

# Handwritten layouts, independent of those generated during training.
LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1><nav>{menu}</nav></header><main><article>
        <h1>{title}</h1>{body}</article><section id="comments"><h2>Comments</h2><article>
        <p>{other}</p></article></section></main><aside><p>{other}</p></aside>
        <footer>© Us</footer>""",
    "named": """<div id="cookie-notice">This site uses cookies.</div>
        <div class="topMenu">{menu}</div>
        <div class="wrap has-sidebar"><div class="post-content"><h1>{title}</h1>{body}</div>
        <div class="comment-list"><div class="comment"><p>{other}</p></div></div>
        <div class="sidebar"><h3>More</h3>{menu}</div></div>
        <div id="footer"><p>{other}</p></div>""",
    "interrupted": """<nav>{menu}</nav><article><h1>{title}</h1><div class="ad-slot">{other}</div>
        {body}<aside>{other}</aside><form><p>Get our letter.</p><button>Go</button></form>
        <div class="comments"><p>{other}</p></div></article>""",
    "opaque": """<div class="x1">{menu}</div><div class="x2"><h1>{title}</h1>{body}</div>
        <div class="x3"><h3>Elsewhere</h3>{menu}</div>
        <div class="x4">© 2020 <a href="/">Us</a></div>""",
}


def build_page(layout, seed, num_paragraphs=4):
    title = generate_text(seed, 5)
    paragraphs = [
        generate_text(seed * 100_000 + i, 25 + i % 30) + "."
        for i in range(num_paragraphs)
    ]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    html = LAYOUTS[layout].format(
        menu=MENU, title=title, body=body, other=generate_text(-seed, 30) + "."
    )
    return html, " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def labeller(spark):
    rows = [(build_page("semantic", seed)[0],) for seed in range(20)] + [(None,), ("",)]
    return train_block_labeller(spark.createDataFrame(rows, "html string"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;lt; b&#33;\n\t c&nbsp;d</p>", ["a &lt; b! c d"]),
        ("<p>un<b>broken</b> word<br>next<p>open", ["unbroken word next", "open"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->kept',
            ["kept"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<svg><g>d</g></svg>e', ["ce"]),
        ("<ul><li>a<li>b</ul>1 < 2</i></div>", ["a", "b", "1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_visible_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <a> </a> <td> <svg> <![ <!-- &# < > x".split())
    )
)
def test_tolerates_malformed_markup(fragments):
    assert all(block.text for block in extract_text_blocks("".join(fragments)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_pages(labeller, layout):
    pages, expected = zip(
        *(build_page(layout, 100 + seed, 2 + seed % 7) for seed in range(40))
    )
    actual = labeller.extract(pa.array(pages)).to_pylist()
    assert np.mean([a == b for a, b in zip(actual, expected)]) >= 0.95


def test_handles_edge_case_rows_and_long_page(spark, labeller):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        build_page("semantic", 1, 6000),
    ]
    cases += itertools.repeat(build_page("named", 2), 2)
    pages = add_conflicting_columns(
        spark.createDataFrame(
            [(html, "old") for html, _ in cases], "html string, text string"
        )
    )
    rows = collect_records(extract_main_text(pages, labeller))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert preserves_conflicting_columns(rows)


def test_training_and_extraction_accept_empty_input(spark):
    empty_df = spark.createDataFrame([], "html string")
    assert extract_main_text(
        empty_df, train_block_labeller(empty_df, composed_examples=9, steps=2)
    ).isEmpty()
