"""Main text by page differencing, on pages made up for the test and on the sample."""

import html
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.html_lines import extract_text_lines
from gaugeline.llm.page_diff import longest_common_subsequence, extract_main_text
from gaugeline.llm.queries import page_texts
from gaugeline.sources.tables import create_local_dataframe
from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "no markup, 1 < 2 &amp; 3 &gt; 2": "no markup, 1 < 2 & 3 > 2",
    "<p>one\n  two&nbsp;<b>th</b>ree<br>four<p title='a > b'>&lt;five&gt;": "one two three\nfour\n<five>",
    "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>x</p> --><P>text</P><!-- open": "text",
    "<header><h1>Site</h1></header><nav>menu</nav><p>text</p><aside>side</aside><footer>legal</footer>": "text",
    "<p class='cookie-notice'>notice<p>text <span hidden>a <span>b</span> c</span>on<form><p>join</form>": "text on",
    "<div class='has-sidebar'><ul><li class=ad>buy<li>item</ul><div><a href=/>Home</a> | <a>Top</a></div>": "item",
    "<form><main><p>text</p><div id=comments><p>first!</p></div></main><p>outside</p></form>": "text",
    "<article><header><h1>Title</h1><p>byline</header><p>text<article><p>reply</article></article>": "Title\ntext",
    f"<p>{generate_text(0)}</p><article><h2>minor</h2></article>": f"{generate_text(0)}\nminor",
    "<div>Hello</div><div><h1>Title</h1><p>the whole story<div>goes on</div></div><div><p>first!</div>": (
        "Title\nthe whole story\ngoes on"
    ),
    "<div><h1>Title</h1><p>by me</div><div><p>the whole long story</div>": "Title\nby me\nthe whole long story",
    "<p>&#" + "1" * 5000 + "; <a href='never closed": "\ufffd",
    "<div>" * 20_000 + "<p>deep</p>" * 20_000: "\n".join(["deep"] * 20_000),
}


def make_pages(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "page_id bigint, url string, html string"
    )


def make_non_semantic_page(site, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    blocks = [
        f"Welcome to {site}",
        "We use biscuits",
        *paragraphs,
        "Tell a friend",
        f"All rights with {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_longest_common_subsequence_has_maximum_length(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    left_mask, right_mask = longest_common_subsequence(np.array(left), np.array(right))
    assert np.array(left)[left_mask].tolist() == np.array(right)[right_mask].tolist()
    assert left_mask.sum() == lcs_length(0, 0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p div a svg article script !-- -- = ' / x &# ; class".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalised_non_empty_lines(fragments):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in extract_text_lines("".join(fragments))
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert (
        collect_by_id(page_texts(spark, sample_dir), "url", "text", "n_chars")
        == expected
    )


def test_unpaired_page_falls_back_to_markup_heuristics(spark):
    result = extract_main_text(
        make_pages(
            spark,
            ((page_id, None, page) for page_id, page in enumerate(SINGLE_PAGE_CASES)),
        )
    )
    assert collect_by_id(result, "text", "paired_with") == dict(
        enumerate((text, None) for text in SINGLE_PAGE_CASES.values())
    )


def test_diffing_removes_boilerplate_when_host_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sections = {page_id: f"section-{page_id // 2:02}" for page_id in range(42)}
    rows = [
        (
            n,
            f"https://big.example.org/{section}/{n}",
            make_non_semantic_page(section, generate_text(n), f"by {n}"),
        )
        for n, section in sections.items()
    ]
    result = collect_by_id(
        extract_main_text(make_pages(session, rows)),
        "text",
        "paired_with",
        "n_shared_lines",
    )
    assert result == {
        page_id: (f"{generate_text(page_id)}\nby {page_id}", page_id ^ 1, 4)
        for page_id in sections
    }


def test_preserves_text_of_duplicate_pages_and_explicit_paragraphs(spark):
    def make_article(body):
        return f"<article><p>{body}</p><p>A quotation</p><div>Print this page</div></article>"

    htmls = [
        make_non_semantic_page("a", generate_text(0)),
        make_non_semantic_page("a", generate_text(1)),
        make_non_semantic_page("a", generate_text(1)),
        make_article(generate_text(3)),
        make_article("4"),
    ]
    urls = [
        f"http://{address}"
        for address in (
            "a.test/a",
            "a.test/b",
            "a.test/b?print",
            "b.test/1",
            "b.test/2",
        )
    ]
    texts = collect_by_id(
        extract_main_text(make_pages(spark, zip(range(5), urls, htmls))), "text"
    )
    assert texts[1] == generate_text(1) and generate_text(1) in texts[2]
    assert texts[4] == "4\nA quotation"


def test_run_of_duplicate_or_short_pages_is_aligned_with_page_outside_run(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    articles = (
        [("a", generate_text(0))]
        + [("a", generate_text(1))] * 15
        + [("b", f"note {n}") for n in range(15)]
        + [("b", generate_text(2))]
    )
    rows = [
        (
            n,
            f"http://{host}.test/{n:02}",
            make_non_semantic_page(generate_text(host), body),
        )
        for n, (host, body) in enumerate(articles)
    ]
    result = collect_by_id(
        extract_main_text(
            make_pages(session, [*rows, (99, "http://a.test/05x", None)])
        ),
        "text",
    )
    assert result == {
        99: "",
        **{page_id: body for page_id, (_, body) in enumerate(articles)},
    }


def test_handles_dirty_and_empty_input(spark, empty_dir):
    rows = [(1, "http://a.test/", "<p>a")] * 2 + [
        (2, "http://a.test/", None),
        (None, "http://a.test/", "<p>b"),
    ]
    assert collect_by_id(
        extract_main_text(with_conflicting_columns(make_pages(spark, rows))), "text"
    ) == {1: "a", 2: ""}
    assert page_texts(spark, empty_dir).count() == 0
