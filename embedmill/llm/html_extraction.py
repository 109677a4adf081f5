"""Extract the main text of web pages using a wrapper (site template) inferred from all pages of the same host.

No task holds a host's entire wrapper in memory, so wrappers need no size limit. Elements and slots are merged
independently, and each page is joined only with the terms that its own layout uses.
"""

import json
import marshal
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embedmill.cluster import checkpoint
from embedmill.llm.html_blocks import Node, parse_page
from embedmill.llm.main_text import extract_article_text
from embedmill.llm.shuffles import lookup
from embedmill.llm.slots import Slot, SlotSums
from embedmill.llm.texts import text_or_empty
from embedmill.llm.wrappers import Outline, Part, Term, Wrapper, align, hash_path
from embedmill.tasks import Batches, map_batches, slice_batches

_LAYOUTS_PER_FLUSH = 512
_MERGE_FAN_IN = 256
_BATCH_ROWS = 128

Rows = Iterator[tuple]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. There is no limit on page length, nesting depth or pages per host. Null or empty
    HTML yields empty text. A page whose URL has no host is processed on its own. Duplicate rows and null
    `page_id` values are allowed; every input row produces one output row.
    """
    html_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        url_host("url").alias("host"),
        text_or_empty("html"),
    )
    parsed = _map_rows(
        html_df, _parse_pages, "page_id long, url string, layout long, page binary"
    )
    joined = lookup(parsed, infer_wrappers(pages), "layout", salt="page_id", how="left")
    return _map_rows(
        joined.drop("layout"),
        _extract_articles,
        "page_id long, url string, text string, n_chars long",
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each host's wrapper and return the `terms` used by each `layout`, serialized for `read_terms`.

    Pages are not shuffled. Each task pre-aggregates its pages by layout, and the layouts are then aligned
    element by element in a two-stage merge whose order is independent of the input partitioning. An element
    whose name occurs on only one page of its host, such as an anchor, is aligned by its tag alone.
    """
    html_df = pages.select(url_host("url").alias("host"), text_or_empty("html")).where(
        F.col("host") != ""
    )
    schema = "host string, layout long, pages long, names array<string>, wrapper string"
    layouts = checkpoint(_map_rows(html_df, _aggregate_layouts, schema))
    names = layouts.select(
        "host", "layout", "pages", F.explode("names").alias("name")
    ).groupBy("host", "name")
    names = names.agg(
        F.sum("pages").alias("pages"), F.min("layout").alias("layout")
    ).where(F.col("pages") == 1)
    singleton_names = names.groupBy("layout").agg(
        F.to_json(F.collect_list("name")).alias("own_names")
    )
    layouts = lookup(
        layouts.select("layout", "host", "wrapper"),
        singleton_names,
        "layout",
        salt="wrapper",
        how="left",
    )
    schema = "layout long, own_path long, host string, path long, piece string"
    fragments = checkpoint(_map_rows(layouts, _split_fragments, schema))

    merged = fragments.dropna(subset="piece").groupBy("host", "path", "piece").count()
    for salt in (F.pmod(F.xxhash64("piece"), F.lit(_MERGE_FAN_IN)), F.lit(0)):
        partitioned = merged.withColumn("share", salt).repartition(
            "host", "path", "share"
        )
        partitioned = partitioned.sortWithinPartitions(
            "host", "path", "share", -F.length("piece"), "piece"
        )
        merged = _map_rows(
            partitioned,
            _merge_fragments,
            "host string, path long, piece string, count long",
        )
    join_key = F.xxhash64("host", "path").alias("key")
    term_fields = _map_rows(
        merged, _emit_terms, "host string, path long, fact string"
    ).select(join_key, "fact")
    joined = lookup(
        fragments.select("layout", "own_path", join_key).distinct(),
        term_fields,
        "key",
        salt="layout",
    )
    return joined.groupBy("layout").agg(
        F.to_json(F.collect_list(F.struct("own_path", "key", "fact"))).alias("terms")
    )


def read_terms(stored: str) -> dict[int, Term]:
    """Deserialize a layout's terms, keyed by original path. Paths differing only in page-specific names share a term."""
    entries = json.loads(stored)
    fields_by_key = defaultdict(dict)
    for entry in entries:
        fields_by_key[entry["key"]] |= json.loads(entry["fact"])
    terms = {
        key: Term(
            Part(*fields["part"]),
            fields["place"],
            Slot(*fields["slot"]) if "slot" in fields else None,
        )
        for key, fields in fields_by_key.items()
    }
    return {entry["own_path"]: terms[entry["key"]] for entry in entries}


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def _map_rows(rows: DataFrame, func: Callable[[Rows], Rows], ddl: str) -> DataFrame:
    """Apply `func` to an iterator of row tuples, materializing only a small batch as Python objects at a time."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(batches: Batches) -> Batches:
        chunks = slice_batches(batches, _BATCH_ROWS)
        results = func(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return map_batches(rows, transform_batches, schema)


def _aggregate_layouts(rows: Rows) -> Rows:
    wrappers = defaultdict(Wrapper)
    page_counts = Counter()

    def flush() -> Rows:
        while wrappers:
            key, wrapper = wrappers.popitem()
            wrapper_json = json.dumps(
                [list(wrapper.expressions.items()), list(wrapper.slots.items())]
            )
            yield *key, page_counts.pop(key), sorted(wrapper.names()), wrapper_json

    for host, html in rows:
        outline = Outline(page := parse_page(html))
        wrappers[key := (host, outline.layout(host))].add_page(page, outline)
        page_counts[key] += 1
        if len(wrappers) >= _LAYOUTS_PER_FLUSH:
            yield from flush()
    yield from flush()


def _split_fragments(rows: Rows) -> Rows:
    """Split wrappers into fragments, each holding one element's expression or one slot's sums."""
    for layout, host, wrapper_json, singleton_names in rows:
        elements, slots = json.loads(wrapper_json)
        wrapper = Wrapper(
            {path: _deserialize_parts(raw) for path, raw in elements},
            {path: SlotSums(*raw) for path, raw in slots},
        )
        path_map = {path: path for path in (*wrapper.expressions, *wrapper.slots)}
        if singleton_names:
            wrapper, path_map = wrapper.without_names(set(json.loads(singleton_names)))
        fragments = {
            path: json.dumps({"parts": parts})
            for path, parts in wrapper.expressions.items()
        }
        fragments |= {
            path: json.dumps({"sums": sums}) for path, sums in wrapper.slots.items()
        }
        yield from (
            (layout, old_path, host, path, fragments.pop(path, None))
            for old_path, path in path_map.items()
        )


def _merge_fragments(rows: Rows) -> Rows:
    for (host, path, _), group in groupby(rows, itemgetter(0, 1, 4)):
        fragments = (
            (json.loads(fragment), count) for _, _, fragment, count, _ in group
        )
        fragments = chain([first := next(fragments)], fragments)
        if "parts" in first[0]:
            merged = {
                "parts": align(
                    _deserialize_parts(fragment["parts"]) for fragment, _ in fragments
                )
            }
        else:
            merged = {
                "sums": reduce(
                    SlotSums.plus,
                    (
                        SlotSums(*fragment["sums"]).times(count)
                        for fragment, count in fragments
                    ),
                )
            }
        yield host, path, json.dumps(merged), 1


def _emit_terms(rows: Rows) -> Rows:
    """Yield term fields from merged fragments: each part of an element with its position, or a slot's summary."""
    for host, path, fragment_json, _ in rows:
        fragment = json.loads(fragment_json)
        if "sums" in fragment:
            yield host, path, json.dumps(
                {"slot": SlotSums(*fragment["sums"]).summary()}
            )
        for position, part in enumerate(_deserialize_parts(fragment.get("parts", []))):
            yield host, hash_path(path, part.label), json.dumps(
                {"part": part, "place": position}
            )


def _deserialize_parts(stored: list[list]) -> tuple[Part, ...]:
    return tuple(map(Part._make, stored))


def _parse_pages(rows: Rows) -> Rows:
    """Parse each page and serialize its blocks for downstream stages, as they are much smaller than the raw HTML."""
    for page_id, url, host, html in rows:
        page = parse_page(html)
        yield page_id, url, Outline(page).layout(host), marshal.dumps(
            list(map(tuple, page))
        )


def _extract_articles(rows: Rows) -> Rows:
    read_terms_cached = lru_cache(_BATCH_ROWS)(read_terms)
    for page_id, url, blocks, terms_json in rows:
        page = list(map(Node._make, marshal.loads(blocks)))
        text = extract_article_text(
            page,
            read_terms_cached(terms_json) if terms_json else Wrapper.of(page).terms(),
        )
        yield page_id, url, text, len(text)
