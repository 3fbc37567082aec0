"""Tests for main-text extraction on synthetic pages with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.cli import main
from evenkeel.jobs import get_module_jobs
from evenkeel.llm import queries
from evenkeel.llm.html_text import extract_page_text, extract_main_text
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, table_rows, with_conflicting_columns

FIRST, SECOND, THIRD = (prose(seed, 70) for seed in range(3))
LINKS = "<ul>" + "<li><a href='/'>Some other page, worth a visit.</a>" * 12 + "</ul>"
COMMENTS = "".join(f"<div><p>{prose(seed, 14)}</p></div>" for seed in range(10, 15))
TAGS = [
    *"article div form h1 h2 header li main nav p section td ul".split(),
    "a href=x",
]
STORY = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>"
STORY_BLOCKS = ["Title", FIRST, SECOND]


def long_posts(template):
    """Render six comments or teasers, each longer than the main article."""
    return "".join(
        template.format(name=f"user{n}", text=prose(n, 150)) for n in range(20, 26)
    )


# Boilerplate around the article; none of it should be extracted.
PAGE_TEMPLATES = {
    "signed comments": "<div class=x1>{}</div><div class=x2><h3>Six thoughts</h3>"
    + long_posts("<div class=x3><div class=x4>{name} wrote:</div><p>{text}</div>"),
    "inline signatures": "<div>{}</div><div>"
    + long_posts("<div><b>{name}</b><p>{text}</div>"),
    "unsigned comments": "<div>{}</div><div>" + long_posts("<div><p>{text}</div>"),
    "comments in the story's division": "<div>{}<ol>"
    + long_posts("<li><div><div><a href=u>{name}</a></div><p>{text}</div>"),
    "comments as articles": "<main><div>{}</div><div>"
    + long_posts("<article>{text}</article>"),
    "nested articles": "<article>{}<section>"
    + long_posts("<article><p>{text}</article>"),
    "teasers": "<article>{}</article>"
    + long_posts("<article><h3><a href=x>More</a></h3><p>{text}</article>"),
    "a teaser with a headline": f"<div>{{}}</div><article><h1><a href=x>More</a></h1><p>{THIRD}",
    "a compound class name": "{}<ol class=commentlist>" + long_posts("<li><p>{text}"),
    "no classes at all": f"<div>{LINKS}</div><div>{{}}</div><div><h3>About</h3><p>{THIRD}</div>"
    "<div><p>All rights reserved.</div>",
    "a layout named after its sidebar": "<div class=content-sidebar-wrap><div>{}</div>"
    f"<div class=sidebar><p>{THIRD}</div></div>",
    "an article named after its comments": "<article class='post comments-open'>{}</article>",
    "a page-wide form": f"<form><div id=nav>{LINKS}</div><div>{{}}</div></form>",
    "an unclosed menu": f"<nav>{LINKS}<article>{{}}</article>",
    "bare table cells": f"<table><tr><td>{LINKS}<td>{{}}<td>Try our shop.</table>",
    "a logo heading": "<div><h1><a href=/>Site</a></h1></div><div>{}</div>",
    "a site heading": "<title>Title - Site</title><div><h1>Site</h1></div><div>{}</div>",
    "a long site header": f"<div><div class=header><h1>Site</h1><p>{THIRD}</div><div>{{}}</div>",
}

PAGES = {
    "a title in a header of its own": (
        f"<div class=post><div class=entry-header><h1>Title</h1><p>By me</div><div><p>{FIRST}"
        f"<h2 class=section-header>Part</h2><p>{SECOND}</div></div>",
        ["Title", FIRST, "Part", SECOND],
    ),
    "divisions as paragraphs": (
        f"<div><h1>Title</h1><div class=lead>In short</div><div>{FIRST}</div><h2>Part</h2>"
        f"<ul><li>one<li>two</ul>{LINKS}<div>{SECOND}</div><div>Bye</div></div><div>(c) me</div>",
        ["Title", "In short", FIRST, "Part", "one", "two", SECOND, "Bye"],
    ),
    "a text split by adverts": (
        f"<div><h1>Title</h1><div class=part><p>{FIRST}<p>{SECOND}</div><div class=ad>Buy</div>"
        "<div class=part><p>The end</div></div>",
        [*STORY_BLOCKS, "The end"],
    ),
    "a title in the first section": (
        f"<main><section>{STORY}</section><section><h2>Part</h2><p>The end</section></main>",
        [*STORY_BLOCKS, "Part", "The end"],
    ),
    "each paragraph in wrappers": (
        "<div><h1>Title</h1>"
        + "".join(
            f"<div class=b><div><p>{text}</div></div>"
            for text in (FIRST, "Short", SECOND)
        ),
        ["Title", FIRST, "Short", SECOND],
    ),
    "hidden spans and inline adverts": (
        "<p>a<span hidden>no<span>no</span>no</span> <img hidden>b <a class=ad href=x>no</a>"
        "<span class=comment>c</span><i style='display: none'>no<p>d",
        ["a b c", "d"],
    ),
    "a page of nothing but posts": (
        f"<article><p>{FIRST}</article><article><p>{SECOND}</article>",
        [FIRST, SECOND],
    ),
    "anonymous divisions": (
        f"<div class=a>{LINKS}</div><div class=b><h1>Title</h1><div class=c><p>{FIRST}<p>Short"
        f"<h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p><div class=d>Buy now, today!</div>"
        f"{LINKS.replace('<ul>', '<ul class=e>')}</div><div class=f>{COMMENTS}</div></div>"
        "<div class=g>All rights reserved.</div>",
        ["Title", FIRST, "Short", "Part", "one", "two", SECOND],
    ),
    "a tiny article among long furniture": (
        f"<header><h1>Site</h1></header><article><header><h1>Hi</h1><p>By me</header><p>Yes</p>"
        f"<div class='inlineAd'><p>{FIRST}</div><form><p>{FIRST}</form></article><div>{THIRD}</div>"
        f"<section id=comments><article><p>{SECOND}</article></section><footer>{THIRD}</footer>",
        ["Hi", "Yes"],
    ),
    "a layout table": (
        f"<table><tr><td class=l>{LINKS}<td class=m><p>{FIRST}<p>{SECOND}"
        "<td class=r><p>Try our shop.</table><p>Printed today",
        [FIRST, SECOND],
    ),
    "lines in one division": (
        f"<div id=top>Welcome, guest</div><div id=text>{FIRST}<br><br>{SECOND}</div>",
        [FIRST, SECOND],
    ),
    "sections, tables and code": (
        f"<article><section><p>{FIRST}</section><section class=z><table><tr><td>1<td>2</table>"
        "<div class=code><pre>a  =\n1</pre></div><blockquote>Quote</section></article>",
        [FIRST, "1", "2", "a = 1", "Quote"],
    ),
    "wrappers that are not furniture": (
        f"<form><div class='has-sidebar'><main><p>{FIRST}</main><aside>{SECOND}</div></form>",
        [FIRST],
    ),
    "references, inline tags and invisible text": (
        "<title>no</title><script>'</p><p>no'</script><!-- <p>no --><p hidden>no</p>"
        "<p> a&amp;lt; &#x1F9FE;\n\t<b>b<i>c</b>&nbsp;<a href=x>d</a><style>no</style> &bogus; 1<2",
        ["a&lt; 🧾 bc d &bogus; 1<2"],
    ),
    "nothing but furniture": (
        f"<nav>{FIRST}</nav>{LINKS}<footer>{SECOND}</footer>",
        [],
    ),
    "deep nesting": ("<div>" * 20_000 + FIRST + "</span>" * 20_000, [FIRST]),
    "an unclosed button": (f"<div><button>Go</div><p title='a>b'>{FIRST}", [FIRST]),
    "endless unclosed markup": (f"<p>{FIRST}" + "<a b='<!--" * 100_000, [FIRST]),
    "an endless reference": (f"<p>a&#{'1' * 5000};b", ["a\ufffdb"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text_blocks(name):
    page, expected_blocks = PAGES[name]
    assert extract_page_text(page).splitlines() == expected_blocks


@pytest.mark.parametrize("name", PAGE_TEMPLATES)
def test_removes_boilerplate_around_article(name):
    assert (
        extract_page_text(PAGE_TEMPLATES[name].format(STORY)).splitlines()
        == STORY_BLOCKS
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & # ; ' = p li td a svg main h1 x .".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(tokens):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(tokens)).splitlines()
    )


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS), st.booleans())
    )
)
def test_arbitrary_nesting_preserves_block_order_without_duplicates(tags):
    fragments = (
        f"{prefix}{tag}>{f' {n} ' * has_text}"
        for n, (prefix, tag, has_text) in enumerate(tags)
    )
    positions = list(map(int, extract_page_text("".join(fragments)).split()))
    assert positions == sorted(set(positions))


def test_cli_saves_articles_extracted_from_sample_pages(spark, sample_dir, tmp_path):
    def build_expected_row(page):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = re.split("</?(?:p|h1|br)>", article)
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    main(
        ["page_texts", sample_dir, "--save", str(tmp_path / "out")],
        get_module_jobs(queries),
    )
    saved = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(saved, map(build_expected_row, table_rows(sample_dir, "pages")))


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, None, "old"),
        (1, "", None),
        *[(2, "<p>🧾 long" * 50_000, "old")] * 2,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "id long, html string, text string")
    )
    lengths = extract_main_text(pages).select("id", "n_chars")
    assert_same_rows(lengths, [(None, 0), (1, 0), *[(2, 7 * 50_000 - 1)] * 2])
    assert extract_main_text(pages.limit(0)).collect() == []
