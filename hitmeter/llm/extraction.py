"""Main-text extraction from web pages using per-host wrapper induction.

A host's pages are aligned into one wrapper, whose slots track text length, link density, and
whether the text varies between pages. Each page is then aligned with that wrapper, and its text
is extracted from the slots that usually hold the host's articles. This works even when an article
is shorter than its comments. If a host's layouts do not fit in one wrapper, it gets several, and
each page contributes to, and is extracted with, the wrapper that covers its layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm import wrappers
from hitmeter.llm.markup import (
    ARTICLE,
    CLUTTER,
    CONTAINER_TAGS,
    HEADING_TAGS,
    MAIN,
    parse_page,
)
from hitmeter.llm.texts import text_or_empty
from hitmeter.llm.url_filter import url_host
from hitmeter.llm.wrappers import Slot, Term, Wrapper
from hitmeter.scratch import materialize
from hitmeter.shipping import ship_package

# Start a new wrapper for the host if adding a layout would make the current one exceed both this
# limit and twice the size of its largest layout.
MAX_TERMS = 600
WRAPPERS_PER_BATCH = 500
MERGE_FAN_IN = 256
LAYOUTS_PER_GROUP = 1_024

MENU_LINK_SHARE = 0.8
DOMINANT_SHARE = 2 / 3

LAYOUTS_SCHEMA = "host STRING, layout STRING, pages BIGINT, wrapper STRING"
WRAPPERS_SCHEMA = "host STRING, layouts ARRAY<STRING>, pages BIGINT, wrapper STRING"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer wrappers for each `host` from the `url` and `html` columns.

    Each output row has a serialized `wrapper` (see `wrappers.loads`) plus the `layouts` and number
    of `pages` it was inferred from. Each task pre-aggregates its pages by layout, so only wrappers
    are shuffled. These are merged in two stages to keep skewed hosts parallel. A host's layouts
    are then combined into shared wrappers where they fit, so rare layouts benefit from the others.
    """
    ship_package(pages.sparkSession)

    def infer_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = ((host, parse_page(page)[0]) for host, page in _rows(batches))
        page_wrappers = (
            (host, wrappers.layout_signature(t), 1, build_page_wrapper(t))
            for host, t in parsed
        )
        return _serialize_batches(_merge_by_layout(page_wrappers), "layout")

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_batches(
            _merge_by_layout(_deserialize_batches(batches)), "layout"
        )

    def combine_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_batches(
            _merge_compatible_layouts(_deserialize_batches(batches)), "layouts"
        )

    layouts_df = pages.select(url_host(text_or_empty("url")), text_or_empty("html"))
    layouts_df = layouts_df.toDF("host", "html").mapInArrow(
        infer_partials, LAYOUTS_SCHEMA
    )
    for salt_cols in ([F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_FAN_IN))], []):
        partitioned_df = layouts_df.repartition("host", "layout", *salt_cols)
        sorted_df = partitioned_df.sortWithinPartitions("host", "layout", "wrapper")
        layouts_df = sorted_df.mapInArrow(merge_partials, LAYOUTS_SCHEMA)
    layouts_df = materialize(layouts_df)
    group_counts = layouts_df.groupBy("host").agg(
        F.ceil(F.count("*") / LAYOUTS_PER_GROUP).alias("groups")
    )
    return materialize(
        layouts_df.join(group_counts, "host")
        .select(
            F.pmod(F.xxhash64("layout"), "groups").alias("group"), *layouts_df.columns
        )
        .repartition("host", "group")
        .sortWithinPartitions("host", "group", "layout")
        .mapInArrow(combine_layouts, WRAPPERS_SCHEMA)
    )


def extract_articles(pages: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Add or replace a `text` column with the article for each row of `url` and `html`.

    `wrappers_df` is the output of `infer_wrappers` for these pages or an earlier crawl. Text
    blocks are joined with newlines after decoding HTML entities and collapsing whitespace. Null
    HTML produces an empty string. Pages without a host are treated as one site, hosts without a
    wrapper are processed page by page, and unseen layouts fall back to the host's most common
    wrapper. Duplicate rows are preserved.
    """
    ship_package(pages.sparkSession)

    def extract_batch(html: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(maxsize=WRAPPERS_PER_BATCH)(wrappers.loads)
        pairs = zip(html, serialized_wrappers)
        return pa.array(
            (
                extract_main_text(page.as_py(), load_wrapper(w.as_py()))
                for page, w in pairs
            ),
            pa.string(),
        )

    def compute_layouts(html: pa.Array) -> pa.Array:
        return pa.array(
            (wrappers.layout_signature(parse_page(page.as_py())[0]) for page in html),
            pa.string(),
        )

    html = text_or_empty("page.html")
    wrapper_cols = ["usual", F.lit(wrappers.dumps(()))]
    hosts = wrappers_df.groupBy("host").agg(
        F.max(F.struct("pages", "wrapper")).wrapper.alias("usual"),
        (F.count("*") > 1).alias("several"),
    )
    keyed_pages = pages.select(
        F.struct("*").alias("page"), url_host(text_or_empty("url")).alias("host")
    )
    keyed_pages = keyed_pages.join(hosts, "host", "left")
    # Computing the layout requires a second parse, so only do it for hosts with multiple wrappers.
    if not (multi_wrapper_hosts := hosts.filter("several").select("host")).isEmpty():
        layout_wrappers = wrappers_df.join(multi_wrapper_hosts, "host", "semi")
        layout_wrappers = layout_wrappers.select(
            "host", F.explode("layouts").alias("layout"), "wrapper"
        )
        layout = F.arrow_udf(compute_layouts, "STRING")(
            F.when(F.col("several"), html).otherwise("")
        )
        keyed_pages = keyed_pages.withColumn("layout", layout).join(
            layout_wrappers, ["host", "layout"], "left"
        )
        wrapper_cols.insert(0, "wrapper")
    text = F.arrow_udf(extract_batch, "STRING")(html, F.coalesce(*wrapper_cols))
    return (
        keyed_pages.select("page", text.alias("text"))
        .select(F.col("page").withField("text", F.col("text")).alias("page"))
        .select("page.*")
    )


def extract_main_text(page: str, wrapper: Wrapper) -> str:
    """Extract the article text from one page using its host's wrapper."""
    terms, blocks = parse_page(page, numbered=True)
    region = _find_article_region(wrappers.align(wrapper, build_page_wrapper(terms)))
    slots = [
        slot
        for slot in _iter_filled_slots(region)
        if slot.link_chars < MENU_LINK_SHARE * slot.chars
    ]
    all_indices = [i for slot in slots for i in slot.values]
    varying_indices = [
        i for slot in slots if not _is_template(slot) for i in slot.values
    ]
    # If most of the text never varies, the host serves duplicates of one article, so keep it all.
    sizes = [
        sum(len(blocks[i]) for i in indices)
        for indices in (varying_indices, all_indices)
    ]
    return "\n".join(
        blocks[i]
        for i in sorted(varying_indices if 2 * sizes[0] > sizes[1] else all_indices)
    )


def build_page_wrapper(terms: Wrapper) -> Wrapper:
    """Prepare a page for alignment: tag slots with the article checksum and fold long lists."""
    article_checksums = (_article_checksum(terms),)

    def attach_checksum(term: Term) -> Term:
        if term.slot:
            return Term(term.label, (), term.slot._replace(articles=article_checksums))
        return Term(term.label, tuple(map(attach_checksum, term.children)))

    return wrappers.fold_long_lists(tuple(map(attach_checksum, terms)))


def _article_checksum(terms: Wrapper) -> int:
    """Compute a checksum that identifies duplicate articles regardless of surrounding content.

    For a marked-up article with a heading, the checksum covers the headings and the longest block.
    Otherwise it covers all prose in the marked region, or in the whole page if none is marked.
    """
    marked_terms = ()
    for role in (MAIN, ARTICLE):
        term_sizes = [
            (t, sum(slot.chars for _, slot in _iter_prose_slots([t])))
            for t in _find_terms_by_role(terms, role)
        ]
        max_size = max((size for _, size in term_sizes), default=0)
        marked_terms = tuple(
            term for term, size in term_sizes if size and 3 * size >= max_size
        )
        terms = marked_terms or terms
    prose = list(_iter_prose_slots(terms))
    slots = [slot for _, slot in prose]
    if marked_terms and (
        headings := [slot for tag, slot in prose if tag in HEADING_TAGS]
    ):
        slots = [*headings, max(slots, key=lambda slot: slot.chars)]
    return crc32(b"".join(slot.checksum.to_bytes(4) for slot in slots))


def _iter_prose_slots(
    terms: Iterable[Term], tag: str = ""
) -> Iterator[tuple[str, Slot]]:
    """Yield (enclosing tag, slot) pairs, skipping link-heavy slots such as menu entries."""
    for term in terms:
        if not term.slot:
            yield from _iter_prose_slots(term.children, term.label.partition(" ")[0])
        elif term.slot.link_chars < MENU_LINK_SHARE * term.slot.chars:
            yield tag, term.slot


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        (*fields, wrappers.loads(serialized)) for *fields, serialized in _rows(batches)
    )


def _serialize_batches(
    rows: Iterable[tuple], layout_col: str
) -> Iterator[pa.RecordBatch]:
    serialized_rows = ((*fields, wrappers.dumps(wrapper)) for *fields, wrapper in rows)
    while batch := list(islice(serialized_rows, WRAPPERS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch))), ["host", layout_col, "pages", "wrapper"]
        )


def _merge_by_layout(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Merge `LAYOUTS_SCHEMA` rows with the same host and layout by aligning their wrappers."""
    merged: dict[tuple[str, str], tuple] = {}
    for host, layout, page_count, wrapper in rows:
        if (host, layout) in merged:
            *_, prev_count, prev_wrapper = merged.pop((host, layout))
            page_count = prev_count + page_count
            wrapper = wrappers.align(prev_wrapper, wrapper)
        elif len(merged) == WRAPPERS_PER_BATCH:
            yield merged.pop(next(iter(merged)))
        if wrappers.count_terms(wrapper) > MAX_TERMS:
            wrapper = wrappers.relax_list_order(wrapper)
        merged[host, layout] = host, layout, page_count, wrapper
    yield from merged.values()


def _merge_compatible_layouts(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Greedily merge each group's layouts, starting a new wrapper at the size limit."""
    for (_, host), group in groupby(rows, lambda row: row[:2]):
        layouts = []
        total_pages = 0
        merged = ()
        max_size = 0
        for *_, layout, page_count, wrapper in group:
            size = wrappers.count_terms(wrapper)
            candidate = wrappers.align(merged, wrapper) if layouts else wrapper
            if wrappers.count_terms(candidate) > max(MAX_TERMS, 2 * max_size, 2 * size):
                yield host, layouts, total_pages, merged
                layouts = []
                total_pages = 0
                candidate = wrapper
                max_size = 0
            layouts.append(layout)
            total_pages = total_pages + page_count
            merged = candidate
            max_size = max(max_size, size)
        yield host, layouts, total_pages, merged


def _is_template(slot: Slot) -> bool:
    return len(slot.articles) >= wrappers.MIN_TEMPLATE_ARTICLES


def _iter_filled_slots(terms: Iterable[Term]) -> Iterator[Slot]:
    """Yield the slots that contain text from the current page, skipping boilerplate."""
    for term in terms:
        if term.slot and term.slot.values:
            yield term.slot
        elif not term.label.endswith(CLUTTER):
            yield from _iter_filled_slots(term.children)


def _content_weight(term: Term) -> float:
    """Sum the host's mean non-link text length over filled slots, down-weighting template text."""
    return sum(
        (slot.chars - slot.link_chars)
        / slot.pages
        * (0.01 if _is_template(slot) else 1)
        for slot in _iter_filled_slots([term])
    )


def _find_terms_by_role(terms: Iterable[Term], role: str) -> Iterator[Term]:
    for term in terms:
        if term.label.endswith(role):
            yield term
        elif not term.label.endswith(CLUTTER):
            yield from _find_terms_by_role(term.children, role)


def _find_article_region(terms: Wrapper) -> Wrapper:
    """Find the highest-weight article elements, falling back to the container with most prose."""
    for role in (MAIN, ARTICLE):
        weighted_terms = [
            (term, _content_weight(term)) for term in _find_terms_by_role(terms, role)
        ]
        if max_weight := max((weight for _, weight in weighted_terms), default=0):
            terms = tuple(
                term for term, weight in weighted_terms if 3 * weight >= max_weight
            )
            if role == ARTICLE:
                return terms
    while terms and not any(term.label.split()[0] == "h1" for term in terms):
        weights = [_content_weight(term) for term in terms]
        best_term = terms[weights.index(max(weights))]
        is_container = (
            best_term.label.split()[0] in CONTAINER_TAGS | {"form"}
            and not best_term.repeated
        )
        if not is_container or max(weights) <= DOMINANT_SHARE * sum(weights):
            break
        terms = best_term.children
    return terms
