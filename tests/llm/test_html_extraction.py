import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm import queries
from embedmill.llm.html_blocks import TEXT, parse_page
from embedmill.llm.html_extraction import extract_main_text, infer_wrappers, read_terms
from embedmill.llm.main_text import extract_article_text
from embedmill.llm.wrappers import Outline, Part, Wrapper, part_labels
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_prose

# All sites, articles and reader comments are synthetic test data.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav>
        <main><div class="cookie-notice">{noise}</div>
        <article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside><form>{noise}<button>Go</button></form>
        <section><article><p>{comment}</p></article></section></article></main><footer>{noise}</footer>""",
    "named": """<body class="has-sidebar"><div id="topMenu">{menu}</div><div class="wrap has-sidebar">
        <div class="post post-{n}"><h1>{title}</h1><div class="ad">{noise}</div>{body}</div>
        <div id="comments"><div><p>{comment}</p></div></div><div class="sidebar"><p>{noise}</p></div></div>""",
    "anonymous": """<div><ul>{menu}</ul></div><div><p>{noise}</p></div>
        <div><h1>{title}</h1>{body}<p>Subscribe to our weekly letter.</p><ol>{menu}</ol></div>
        <div><h3>Readers say</h3><div><p>{comment}</p></div><div><p>{noise}</p></div></div><div>© Site</div>""",
    "untitled": """<div class=a>{menu}</div><div class=b><p>{title}</p>{body}</div><div class=c>{noise}</div>
        <div class=d><div><h4>Reader {n}</h4><p>{comment}</p></div><div><h4>Guest</h4><p>{comment}</p></div></div>""",
    "table": """<table><tr><td><ul>{menu}</ul><td><h2>{title}</h2>{body}<td>{noise}</table>""",
    "numbered": """<div class=c1>{menu}</div><div class=c2><p>{title}</p>{body}</div><div class=c3><p>{noise}</div>""",
    "form": """<form><div class=menu>{menu}</div><div><h2>{title}</h2>{body}</div><div id=footer2>{noise}</form>""",
    "blog": """<div class="page with-sidebar"><div class="post post{n}000 category-social tag-cookies">
        <div class="entry-header"><h1>{title}</h1></div><div class="entry-content">{body}</div>
        <div class=ad300>{noise}</div></div></div>""",
    "main": """<header>{noise}</header><main><header><h1>{title}</h1></header>{body}</main>""",
    "outer-title": """<main><h1>{title}</h1><article>{body}</article><p>{noise}</p></main>""",
    "inserts": """<article><h1>{title}</h1><div class=k>{stock}</div>
        <div class=q><small>Advertisement</small><p>{noise}</p></div>{body}
        <section><h2>{n} Comments</h2><p>{noise}</p></section>
        <div class=y><div><b>Reader {n}</b><p>{comment}</p></div><div><b>Guest</b><p>{noise}</p></div></div>""",
}
FRAGMENTS = [
    *"<p> </p> <a> </a> <li> <td> <div> </div> <h1> <h2> </i> < x &".split(),
    "<i class=ad>",
]


def article(n):
    return [
        generate_prose(f"title{n}", 5),
        *(generate_prose(f"{n}.{k}", 40) for k in range(1 + n % 4)),
    ]


def page(layout, n):
    title, *paragraphs = article(n)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in generate_prose(f"menu{n}", 3 + n % 3).split()
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    parts = {
        "noise": generate_prose(f"noise{n}", 8),
        "comment": generate_prose(f"comment{n}", 60),
        "stock": generate_prose(n % 3, 9),
    }
    return LAYOUTS[layout].format(n=n, title=title, menu=menu, body=body, **parts)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS host", "2 AS text")


def extract_host_pages(html_pages):
    parsed_pages = [parse_page(markup) for markup in html_pages]
    terms = Wrapper.of(*parsed_pages).terms()
    return [extract_article_text(parsed_page, terms) for parsed_page in parsed_pages]


def extract_single_page(markup):
    return extract_host_pages([markup])[0]


def token_stream(parsed_page, parent=0):
    return "".join(
        (
            TEXT
            if node.tag == TEXT
            else f"<{label}>{token_stream(parsed_page, index)}</{label}>"
        )
        for index, (node, label) in enumerate(
            zip(parsed_page, part_labels(parsed_page))
        )
        if node.parent == parent
    )


def test_mismatches_become_slots_optional_parts_and_repeated_groups():
    first = "<h1>Books of</h1><p>Ann</p><dl><dt>One<dd>1999</dl>"
    second = "<h1>Books of</h1><h2>New</h2><p>Bob</p><dl><dt>Two<dd>2001<dt>Three<dd>2005</dl>"
    expected = "<h1>Books of</h1>(<h2>New</h2>)?<p>#text</p><dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    first = parse_page(first)
    second = parse_page(second)
    assert Wrapper.of(first, second).expression(first, second) == expected
    merged = Wrapper.of(first)
    merged.merge(Wrapper.of(second))
    assert merged.expression(first, second) == expected


TAGS = st.sampled_from(["ul", "ol", "pre", "dl"])
TREES = st.recursive(
    st.just("#text"),
    lambda children: st.lists(
        st.builds("<{0}>{1}</{0}>".format, TAGS, children), min_size=1, max_size=4
    ).map("".join),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.lists(TREES, min_size=1, max_size=3), min_size=1, max_size=3))
def test_merged_wrapper_matches_all_source_pages(partitions):
    merged = Wrapper()
    for html_pages in partitions:
        merged.merge(Wrapper.of(*map(parse_page, html_pages)))
    for markup in sum(partitions, []):
        assert re.fullmatch(merged.expression(), token_stream(parse_page(markup)))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; 1 < 2</p>",
            "a &amp; b é😀 <p> 1 < 2",
        ),
        (
            "<P>one\n\t t<b>w</b>o<p><b>three<br>four<p>five</b> six",
            "one two\nthree\nfour\nfive six",
        ),
        (
            '<script>a="</p>"</script><!-- <p>x</p> --><p title="a>b">kept<style>p{}',
            "kept",
        ),
        (
            '<p>one <span class="ad">buy</span>two</p><p hidden>no</p><svg/><p>three',
            "one two\nthree",
        ),
        (
            "<form><div><h1>Title</h1><p>Body</p></div></form><nav>Menu</nav>",
            "Title\nBody",
        ),
        (
            '<article><p>See <a href="x">this</a> page</p><ul><li>a<li>b</ul></article><p>Else',
            "See this page\na\nb",
        ),
        ("<div>" * 5000 + "deep<p>er", "deep\ner"),
        ("<article>" + "<b>x" * 500 + "<nav>menu</nav>", "x" * 500),
        ("</p></div>no markup &#" + "9" * 5000, "no markup \N{REPLACEMENT CHARACTER}"),
        ("<nav>Only a menu</nav>", ""),
    ],
    ids=range(10),
)
def test_single_pages_with_unusual_markup(markup, text):
    assert extract_single_page(markup) == text


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_extracts_without_errors_or_blank_lines(fragments):
    assert "\n\n" not in extract_single_page("".join(fragments))


def test_extracts_articles_across_site_templates(spark, either_join):
    page_layouts = [layout for layout in LAYOUTS for _ in range(12)]
    rows = [
        (n, f"https://{layout}.example.com/{n}", page(layout, n))
        for n, layout in enumerate(page_layouts)
    ]
    result_df = extract_main_text(pages(spark, rows).repartition(5)).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, [(n, "\n".join(article(n))) for n in range(len(rows))])


@pytest.mark.parametrize(
    "heading",
    ['<h2 id="{0}">{0}</h2>', "<h2><x-{0}>{0}</x-{0}></h2>"],
    ids=["anchors", "tags"],
)
def test_infers_host_template_despite_page_specific_ids_and_tags(
    spark, either_join, heading
):
    rows, expected = [], []
    for n in range(100):
        names = [
            "q" + "".join(filter(str.isalpha, generate_prose(f"name{n}.{k}", 3)))
            for k in range(15)
        ]
        inserted = f"</h1><div class=k>{generate_prose(n % 3, 9)}</div>{''.join(map(heading.format, names))}"
        rows.append(
            (
                n,
                f"https://docs.example.com/{n}",
                page("anonymous", n).replace("</h1>", inserted),
            )
        )
        title, *paragraphs = article(n)
        expected.append((n, "\n".join([title, *names, *paragraphs])))
    assert_same_rows(
        extract_main_text(pages(spark, rows).repartition(5)).select("page_id", "text"),
        expected,
    )


def test_oversized_page_does_not_affect_other_pages_on_same_host(spark):
    names = sorted({word.strip(".") for word in generate_prose(2, 4000).split()})
    html_pages = [
        *(page("anonymous", n) for n in range(12)),
        "".join(f"<p id=x{name}>{name}</p>" for name in names),
    ]
    texts = ["\n".join(blocks) for blocks in [*map(article, range(12)), names]]
    pages_df = pages(
        spark,
        [
            (n, "https://docs.example.com", markup)
            for n, markup in enumerate(html_pages)
        ],
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"), list(enumerate(texts))
    )


def test_locates_short_article_using_host_template():
    short_page = page("anonymous", 0).replace(article(0)[1], "Soon.")
    assert (
        extract_host_pages([short_page, *(page("anonymous", n) for n in range(1, 12))])[
            0
        ]
        == f"{article(0)[0]}\nSoon."
    )


def test_preserves_nested_article_content_blocks():
    def generate_blocks(n):
        return [
            generate_prose(f"{n}.{k}", size)
            for k, size in enumerate([5, 200, 9, 2, 30, 2, 30])
        ]

    layout = """<article><h1>{}</h1><p>{}</p><div class=quote>{}</div>
        <div><div class=part><h2>{}</h2><p>{}</p></div><div class=part><h2>{}</h2><p>{}</p></div></div></article>"""
    assert extract_host_pages(
        [layout.format(*generate_blocks(n)) for n in [*range(12), *[0] * 100]]
    )[0] == "\n".join(generate_blocks(0))


def test_slot_novelty_is_independent_of_partitioning():
    parsed_pages = [parse_page(f"<h1>{n}</h1><p>{n % 200}</p>") for n in range(2000)]
    single_pass = Wrapper.of(*parsed_pages)
    merged = Wrapper.of(*parsed_pages[700:])
    merged.merge(Wrapper.of(*parsed_pages[:700]))
    assert merged == single_pass
    assert [
        stats.summary().novelty for stats in single_pass.slots.values()
    ] == pytest.approx([1, 0.1], rel=0.4)


def test_handles_duplicates_edge_cases_and_host_without_template(spark):
    text = "\n".join(article(1))
    paragraph = generate_prose(1, 50)
    names = sorted({word.strip(".") for word in generate_prose(2, 4000).split()})
    cases = [
        (n, "http://copies.example", page("semantic", 1), text)
        for n in [None, 1, 1, *range(2, 12)]
    ]
    cases += [
        (20, url, page("named", 1), text)
        for url in (None, "", "no url", "//user@Odd.example:80")
    ]
    cases += [(21, "http://copies.example", markup, "") for markup in (None, "", " ")]
    cases += [
        (
            22,
            "http://long.example",
            f"<p>{paragraph}</p>" * 20_000,
            "\n".join([paragraph] * 20_000),
        )
    ]
    cases += [
        (23, "http://wild.example", f"<p class=x{name}>{name}</p>", name)
        for name in names
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    assert_same_rows(
        extract_main_text(pages_df),
        [(n, url, text, len(text)) for n, url, _, text in cases],
    )
    serialized_terms = dict(collect_rows(infer_wrappers(pages_df)))[
        Outline(parse_page(cases[-1][2])).layout("wild.example")
    ]
    assert sorted(term.part for term in read_terms(serialized_terms).values()) == [
        Part(TEXT),
        Part("p"),
    ]
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extract_articles_matches_reference_on_corpus(spark, corpus_dir):
    expected = []
    for page_id, url, markup in collect_rows(
        pq.read_table(f"{corpus_dir}/pages.parquet")
    ):
        body = (markup or "").partition("<article>")[2].partition("</article>")[0]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<[^>]*>", body)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_articles(spark, corpus_dir), expected)
