"""Tests that article extraction is complete and consistent across host sizes. All sites and users are synthetic."""

import re

import pytest

from embedmill.llm.html_blocks import parse_page
from embedmill.llm.html_extraction import extract_main_text
from embedmill.llm.main_text import extract_article_text
from embedmill.llm.wrappers import Wrapper
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose
from tests.llm.test_html_extraction import (
    LAYOUTS,
    article,
    extract_host_pages,
    page,
    pages,
)

# Template placeholders: {5} expands to five article words and {-5} to five non-article words. Both vary
# per page. [Brackets] mark literal article text shared by all pages.
MENU = '<nav><a href="/">Home</a></nav>'
FOOTER = "<footer>{-9}</footer>"
BODY = "<p>{40}</p><p>{40}</p>"
PAGE_TEMPLATES = {
    "heading anchors": f'<article><h1>{{5}}</h1><h2 id="related-work">{{2}}</h2>{BODY}<h2 id=cookies>{{2}}</h2>{BODY}',
    "section anchor": f'<article><h1>{{5}}</h1>{BODY}<section id="social-impact"><h2>[Impact]</h2><p>{{20}}</section>',
    "section topic": f"<article><h1>{{5}}</h1>{BODY}<section id=cookies><h2>[Cookies]</h2><p>{{20}}</section>",
    "hinted box": f'<article><h1>{{5}}</h1>{BODY}<div class="market-share"><p>{{12}}</p></div>{BODY}</article>',
    "hinted links": f'<article><h1>{{5}}</h1>{BODY}<div class="related-reading"><a>{{-6}}</a><p><a>{{-6}}</a></div>',
    "plain class": f'<article><h1>{{5}}</h1><div class="ad-leaderboard">{{-12}}</div>{BODY}</article>',
    "lead box": f"<div class=a><h1>{{5}}</h1><p>{{40}}</p></div><div class=b>{BODY}</div><div class=c>{{-8}}</div>",
    "bare lead box": "<div><h1>{5}</h1><p>{60}</p></div><div><p>{40}</p></div>",
    "two leads": f"<div><h1>{{5}}</h1>{BODY}</div><div class=ad>{{-9}}</div><div>{BODY}</div><div>{{-8}}</div>",
    "short lead": f"<div><h1>{{5}}</h1><p>{{4}}</p></div><div>{BODY * 3}</div><div class=c>{{-8}}</div>",
    "sections": f"<div><h1>{{5}}</h1>{BODY}</div>"
    + "<section><h2>{3}</h2><p>{30}</p></section>" * 2,
    "lead in main": f"<main><h1>{{5}}</h1><p>{{25}}</p><article>{BODY}</article></main>",
    "references": f"<article><h1>{{5}}</h1>{BODY}<ul>{'<li><a href=/r>{6}</a>' * 3}</ul></article>",
    "short references": f"<div><h1>{{5}}</h1>{BODY}<h2>[References]</h2><ol>{'<li><a>{1}</a>' * 3}</ol></div>",
    "teasers": f"<article><h1>{{5}}</h1>{BODY}<h3>Related posts</h3><ul>{'<li><a>{-6}</a>' * 3}</ul></article>",
    "abstract": f"<article><h1>{{5}}</h1><h2>[Abstract]</h2>{BODY}</article>",
    "label box": f"<article><h1>{{5}}</h1><div class=k>[Abstract]</div>{BODY}</article>",
    "recipe": "<div><h1>{3}</h1><h2>[Ingredients]</h2><ul><li>{2}<li>[Salt]</ul><h2>[Method]</h2><ol><li>{20}"
    "<li>[Serve it hot.]</ol></div>",
    "table": f"<div><h2>{{4}}</h2>{BODY}<table><tr><th>[Name]<th>[Size]<tr><td>{{1}}<td>{{2}}</table></div>",
    "heading outside": f"<div class=a>{{-6}}</div><h2>{{5}}</h2><h3>[Abstract]</h3><div class=b>{BODY}</div>",
    "site name": f"<div><h1>Our site</h1></div><article><h2>{{5}}</h2>{BODY}</article>",
    "short paragraphs": "<div><h1>{5}</h1><p>{60}</p></div><div><p>{9}</p><p>{9}</p></div><div>{-8}</div>",
    "paragraph boxes": f"<div><h1>{{5}}</h1><p>{{30}}</p></div><div>{'<div class=k><p>{30}</p></div>' * 3}</div>",
    "conclusion": f"<div><h1>{{5}}</h1><p>{{4}}</p></div><div class=b>{BODY * 2}</div><div class=c><p>{{30}}</div>",
    "closing table": f"<div><div><h1>{{5}}</h1><p>{{9}}</div><div>{BODY}</div><div><table><td>{{1}}</table>",
    "named cells": f"<article><h1>{{5}}</h1>{BODY}<table><tr class=header><th>[Share]<tr><td class=share>{{1}}</table>",
    "shared quote": "<article><h1>{5}</h1><p>{40}<blockquote><p>[To be, or not to be.]</blockquote><p>{40}</article>",
    "questions": f"<article><h1>{{5}}</h1>{BODY * 2}<div>{'<div><b>[Why?]</b><p>{20}</p></div>' * 2}</div></article>",
    "several posts": f"<main>{'<article><h2>{4}</h2><p>{40}</p></article>' * 3}</main>",
    "listed thread": f"<div><h1>{{5}}</h1>{BODY}</div><div><h2>Talk</h2><ol>{'<li><b>{-2}</b><p>{-50}' * 5}</ol></div>",
    "unsigned thread": f"<div><h1>{{5}}</h1>{BODY}</div><section><h2>Talk</h2>{'<div><p>{-40}</div>' * 2}</section>",
    "side text": f"<div><div><h1>{{5}}</h1>{BODY}</div><div><p>{{-40}}</p></div></div>",
    "long thread": f"<div><h1>{{5}}</h1>{BODY}</div><div class=z>{'<div><h4>{-2}</h4><p>{-50}</p></div>' * 5}</div>",
}


def drawn(sketch, n):
    """Render page `n` from a template and return its HTML and expected article text."""
    article_blocks = []

    def expand_placeholder(match):
        text = match[2] or generate_prose(f"{n}.{match.start()}", abs(int(match[1])))
        article_blocks.extend([text] * (not match[0].startswith("{-")))
        return text

    return re.sub(r"\{(-?\d+)\}|\[(.*?)\]", expand_placeholder, sketch), "\n".join(
        article_blocks
    )


def assert_articles(templates):
    html_pages, articles = zip(
        *(drawn(template, n) for n, template in enumerate(templates))
    )
    assert extract_host_pages(html_pages) == list(articles)


@pytest.mark.parametrize("name", PAGE_TEMPLATES)
def test_extracts_full_article_for_any_host_size(name):
    for n_pages in (1, 2, 3, 7, 8, 100):
        assert_articles([MENU + PAGE_TEMPLATES[name] + FOOTER] * n_pages)


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - {"inserts"}))
def test_infers_template_from_two_or_more_distinct_articles(layout):
    for n_pages in (2, 3, 7, 8, 100):
        expected = ["\n".join(article(n)) for n in range(n_pages)]
        assert extract_host_pages([page(layout, n) for n in range(n_pages)]) == expected


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>The <span class=share-price>42 dollar</span> price <i class=alert>rose</i>.",
            "The 42 dollar price rose.",
        ),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        (
            "<pre><div class=comment># one</div><div>x = <span class=comment>1</span></div></pre>",
            "# one\nx = 1",
        ),
    ],
)
def test_boilerplate_class_names_do_not_remove_inline_text_or_code(markup, text):
    assert extract_host_pages([markup]) == [text]


@pytest.mark.parametrize("depth", [90, 101, 20_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    assert_articles(
        [f"{'<div>' * depth}{MENU}<div><h1>{{5}}</h1>{BODY}</div>{FOOTER}"] * 2
    )


@pytest.mark.parametrize("title", ["[One title]", "{5}"])
@pytest.mark.parametrize("n_shared", [1, 3, 12])
def test_preserves_paragraphs_shared_across_revisions(title, n_shared):
    shared = "".join(f"<p>[{generate_prose(n, 40)}]</p>" for n in range(n_shared))
    template = f"{MENU}<div><h1>{title}</h1><div class=k>[{generate_prose('lead', 12)}]</div>{shared}{BODY}</div>{FOOTER}"
    for n_pages in (2, 8, 30):
        assert_articles([template] * n_pages)


def test_includes_header_in_article_when_title_varies_by_page():
    assert_articles(
        [
            f"<header>{MENU}<h1>{{5}}</h1><p>{{12}}</p></header><main>{BODY}</main>{FOOTER}"
        ]
        * 2
    )


def test_preserves_block_found_only_in_duplicate_pages():
    duplicate = drawn(
        f"<article><h1>{{5}}</h1>{BODY}<div class=k>{{12}}</div></article>", "special"
    )
    html_pages, articles = zip(
        *[duplicate] * 5,
        *(drawn(f"<article><h1>{{5}}</h1>{BODY}</article>", n) for n in range(5)),
    )
    assert extract_host_pages(html_pages) == list(articles)


TEXT_BOX = "<div class=t>{60}</div>"
QUOTE = "<div class=q>{6}</div>"
COMMENT = "<div><b>{-2}</b><p>{-20}</p></div>"
POST = f"<div class=a><h1>{{5}}</h1>{BODY}"


@pytest.mark.parametrize(
    ("doubtful", "telling"),
    [
        (
            TEXT_BOX + QUOTE + "<div class=z>{-6}</div>",
            TEXT_BOX + QUOTE + TEXT_BOX + "<div class=z>{-6}</div>",
        ),
        (
            f"{POST}<div class=z>{COMMENT}</div></div>",
            f"{POST}<div class=z>{COMMENT * 3}</div></div>",
        ),
        (
            f"{POST}</div><div class=z><p>{{-30}}</p><p>{{-30}}</p></div>",
            f"{POST}</div>",
        ),
    ],
    ids=["a part of a repeated group", "one turn of a thread", "an optional box"],
)
def test_ambiguous_page_with_opaque_class_names_requires_host_wrapper(
    doubtful, telling
):
    assert_articles([doubtful, telling, telling])
    html_pages, (expected, *_) = zip(
        *map(drawn, [doubtful, telling, telling], range(3))
    )
    first_page, *other_pages = map(parse_page, html_pages)
    host_terms = Wrapper.of(first_page, *other_pages).terms()
    page_terms = Wrapper.of(first_page).terms()
    stats_only_terms = {
        path: term._replace(slot=host_terms[path].slot)
        for path, term in page_terms.items()
    }
    assert extract_article_text(first_page, stats_only_terms) != expected


def test_removes_boilerplate_from_rare_template_for_any_host_size(spark):
    rare = "<div id=own{0}><div class=z><h1>{{5}}</h1>{1}<p class=y>Subscribe to our weekly letter.</p></div></div>"
    common = "<article><h1>{{5}}</h1><p id=own{0}>{{9}}</p><p class=own{0}>{{9}}</p></article>"
    rows, expected = [], []
    for n_common in (0, 900, 1100, 4000):
        for template in [rare] * 3 + [common] * n_common:
            suffix = str(len(rows)).translate(str.maketrans("0123456789", "abcdefghij"))
            markup, text = drawn(template.format(suffix, BODY), len(rows))
            expected.append((len(rows), text))
            rows.append((len(rows), f"https://site{n_common}.example/", markup))
    assert_same_rows(
        extract_main_text(pages(spark, rows).repartition(7)).select("page_id", "text"),
        expected,
    )
