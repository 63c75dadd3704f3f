"""Tests for wrapper inference and article extraction on synthetic sites."""

import html
import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitmeter.llm import extraction, jobs, wrappers
from hitmeter.llm.extraction import (
    extract_articles,
    infer_wrappers,
    extract_main_text,
    build_page_wrapper,
)
from hitmeter.llm.markup import parse_page
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def learn_page_wrapper(*pages):
    return reduce(
        wrappers.align, (build_page_wrapper(parse_page(page)[0]) for page in pages)
    )


def make_non_semantic_page(number, paragraphs):
    """Build an HTML page with no semantic markup to identify its sections."""
    links = "".join(
        f'<li><a href="/{n}">{generate_text(number + n, 2)}</a>'
        for n in range(3 + number % 3)
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    promo = f'<div class="c4">{generate_text(-number, 9)}</div>' * (number % 2)
    return (
        f'<div class="c1"><ul>{links}</ul></div>{promo}<div id="w"><div class="x">'
        f"<h2>Title {number}</h2><div class=tip>Tell your friends!</div>{body}</div>"
        f'<div class="y"><p>{generate_text(number + 500, 30)}</p></div></div><div>All rights reserved</div>'
    )


def test_mismatches_become_slots_optional_and_repeated_groups():
    wrapper = learn_page_wrapper(
        "<h1>Books</h1><p>Ann</p><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><p>Bob</p><pre>new</pre><dl><dt>B<dd>2<dt>C<dd>3</dl>",
    )
    assert wrappers.describe(wrapper) == (
        "<h1>#fixed</h1><p>#text</p>(<pre>#fixed</pre>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    )
    assert wrappers.loads(wrappers.dumps(wrapper)) == wrapper


def test_short_article_is_extracted_only_with_site_wrapper():
    wrapper = learn_page_wrapper(
        *(
            make_non_semantic_page(n, [generate_text(n, 80)] * (1 + n % 3))
            for n in range(12)
        )
    )
    short_page = make_non_semantic_page(13, ["Just a line."])
    assert extract_main_text(short_page, wrapper) == "Title 13\nJust a line."
    assert "Just a line." not in extract_main_text(short_page, ())


def test_removes_boilerplate_and_preserves_article_content():
    page = """<header><h1>Site</h1></header><form><div class="has-sidebar"><main><article>
        <header><h1>A &amp; B</h1></header><script>w("</p>")</script><!-- <p>no</p> -->
        <P title="a > b">One <b>bold</b>ly
           &#x73;aid, 1 < 2<span class=ad>Buy <span>it</span> now</span> <a href=x>here</a>.
        <aside>Quote</aside><h2 class=header>Next</h2><ul><li>1<li>2</ul><div hidden>Unseen</div>
        <table><tr><td>a<td>b</table><button>Share</button><form><p>Sign up</form>
        <section id="comments"><article><p>A reader's made-up reply</article></section>
        </article></main></div></form><div class="cookie-bar">We use cookies</div>"""
    assert (
        extract_main_text(page, ())
        == "A & B\nOne boldly said, 1 < 2 here.\nNext\n1\n2\na\nb"
    )


def test_duplicate_articles_are_not_treated_as_template_text():
    page = "<nav>Menu</nav><article><h1>Title</h1><p>The text.</p></article>"
    assert (
        extract_main_text(page, learn_page_wrapper(*[page] * 20)) == "Title\nThe text."
    )


@pytest.mark.parametrize("copies", [5, 40])
def test_article_duplicated_across_urls_keeps_its_unique_block(spark, copies):
    def make_page(number, article_id):
        quote = "<blockquote>Quoted.</blockquote>" * (article_id == 0)
        return (
            f"<article><h1>Title {article_id}</h1><p>{generate_text(article_id, 40)}</p>{quote}"
            f"<div class=tip>Tell your friends!</div></article><div>{generate_text(-number, 9)}</div>"
        )

    page_article_ids = list(enumerate([0] * copies + [1, 2, 3, 4]))
    rows = [
        (n, f"http://site.example/{n}", make_page(n, article_id))
        for n, article_id in page_article_ids
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    expected = [
        (
            n,
            f"Title {article_id}\n{generate_text(article_id, 40)}"
            + "\nQuoted." * (article_id == 0),
        )
        for n, article_id in page_article_ids
    ]
    articles_df = extract_articles(pages_df, infer_wrappers(pages_df))
    assert to_multiset(articles_df, "page_id", "text") == Counter(expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<div>x" * 3_000, 3_000),
        ("<p>x<h2>y</h2>" * 10_000, 20_000),
        ("x&#" + "9" * 9_000, 1),
    ],
    ids=["deep", "long", "endless reference"],
)
def test_pathological_pages_are_not_truncated(page, blocks):
    assert (
        len(
            extract_main_text(
                f"<article>{page}", learn_page_wrapper("<article><p>a<p>b")
            ).split("\n")
        )
        == blocks
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<p> </p> <div> </div> <ul> <li> <h2> <br> <b> a b".split())
        ),
        min_size=2,
    )
)
def test_alignment_keeps_each_block_exactly_once(tag_soups):
    *training_pages, page = map("".join, tag_soups)
    terms, blocks = parse_page(page, numbered=True)
    slots = extraction._iter_filled_slots(
        wrappers.align(learn_page_wrapper(*training_pages), terms)
    )
    assert sorted(number for slot in slots for number in slot.values) == list(
        range(len(blocks))
    )


def test_job_extracts_article_from_every_page(spark, medium_dir):
    def get_expected_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_table_rows(medium_dir, "pages")
    expected = [
        (p["page_id"], p["url"], text := get_expected_text(p["html"]), len(text))
        for p in pages
    ]
    assert to_multiset(jobs.page_articles(spark, medium_dir)) == Counter(expected)


def test_infers_wrapper_across_partitions_with_edge_case_rows(
    spark, too_large_to_broadcast
):
    articles = {n: [generate_text(n, 80)] * (1 + n % 3) for n in range(30)} | {
        30: ["Just a line."]
    }
    rows = [
        (n, f"http://Site.example/{n}", make_non_semantic_page(n, text))
        for n, text in articles.items()
    ]
    edge_case_rows = [
        *[(None, None, "plain")] * 2,
        (40, "nonsense", None),
        (41, rows[0][1], ""),
    ]
    pages_df = spark.createDataFrame(rows + edge_case_rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS wrapper"
    )
    expected = [
        (n, "\n".join([f"Title {n}", *text]), 2) for n, text in articles.items()
    ]
    expected += [(page_id, page or "", 2) for page_id, _, page in edge_case_rows]
    articles_df = extract_articles(pages_df, infer_wrappers(pages_df))
    assert to_multiset(articles_df, "page_id", "text", "wrapper") == Counter(expected)
    assert (
        extract_articles(pages_df.limit(0), infer_wrappers(pages_df.limit(0))).collect()
        == []
    )


def class_name(number):
    """Return a unique CSS class name for `number`, using letters because digits are ignored."""
    return "k" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def assert_learns_from_every_page(spark, layouts, num_partitions=3):
    """Assert that inference and extraction cover every page, and return the wrapper rows.

    Each layout is applied to twelve long articles and one short article, all on the same host.
    """
    articles = {n: [generate_text(n, 80)] * (1 + n % 3) for n in range(12)} | {
        12: ["Just a line."]
    }
    rows = [
        (
            n,
            f"http://site.example/{n}",
            apply_layout(n, make_non_semantic_page(n, text)),
        )
        for apply_layout in layouts
        for n, text in articles.items()
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).repartition(num_partitions)
    wrappers_df = infer_wrappers(pages_df)
    expected = [(n, "\n".join([f"Title {n}", *articles[n]])) for n, *_ in rows]
    assert to_multiset(
        extract_articles(pages_df, wrappers_df), "page_id", "text"
    ) == Counter(expected)
    wrapper_rows = wrappers_df.collect()
    assert sum(row.pages for row in wrapper_rows) == len(rows)
    assert sum(
        count_wrapper_blocks(wrappers.loads(row.wrapper)) for row in wrapper_rows
    ) == sum(len(parse_page(page)[1]) for *_, page in rows)
    return wrapper_rows


def count_wrapper_blocks(wrapper):
    return sum(
        term.slot.blocks if term.slot else count_wrapper_blocks(term.children)
        for term in wrapper
    )


@pytest.mark.parametrize(
    "name", [lambda n: "", class_name], ids=["alike", "all different"]
)
def test_infers_wrapper_for_site_with_long_non_semantic_menu(spark, name):
    menu = "".join(
        f'<li class="{name(n)}"><a href="/{n}">{generate_text(n, 2)}</a>'
        for n in range(300)
    )
    assert (
        wrappers.count_terms(parse_page(f"<ul>{menu}</ul>")[0]) > extraction.MAX_TERMS
    )
    assert (
        len(assert_learns_from_every_page(spark, [lambda _, p: f"<ul>{menu}</ul>{p}"]))
        == 1
    )


def test_host_with_many_layouts_gets_multiple_wrappers_regardless_of_partitioning(
    spark,
):
    layouts = [
        lambda _, page, k=k: f"<div class={class_name(k)}>{page}</div>"
        for k in range(60)
    ]
    first, second = (
        assert_learns_from_every_page(spark, layouts, num_partitions)
        for num_partitions in (1, 5)
    )
    assert len(first) > 1
    assert sorted(row[:3] for row in first) == sorted(row[:3] for row in second)


def test_wrapper_size_stays_bounded_when_element_order_varies(spark):
    def apply_layout(number, page):
        class_ids = random.Random(number).choices(range(12), k=400)
        links = "".join(
            f"<li class={class_name(n)}><a href=x>Link</a>" for n in class_ids
        )
        return f"<ul>{links}</ul>{page}"

    (wrapper_row,) = assert_learns_from_every_page(spark, [apply_layout])
    assert wrappers.count_terms(wrappers.loads(wrapper_row.wrapper)) < 100


def test_relaxed_wrapper_preserves_block_order():
    def make_page(seed):
        tags = random.Random(seed).choices(
            ["p", "h2", "pre", "blockquote", "div"], k=500
        )
        return "<article>" + "".join(
            f"<{tag}>{seed} {n}</{tag}>" for n, tag in enumerate(tags)
        )

    wrapper = wrappers.loads(
        wrappers.dumps(
            wrappers.relax_list_order(learn_page_wrapper(make_page(1), make_page(2)))
        )
    )
    assert extract_main_text(make_page(3), wrapper).split("\n") == [
        f"3 {n}" for n in range(500)
    ]
