"""Tests that extraction preserves articles and removes boilerplate, even without semantic markup."""

from __future__ import annotations

import html
import random
import re
import time

import numpy as np
import pytest

from rowrelay.functions.types import BIGINT, STRING, schema_of
from rowrelay.llm import queries
from rowrelay.llm.extraction import ExtractionConfig, extract_main_text
from rowrelay.llm.html_blocks import parse_blocks
from rowrelay.llm.suffix_array import compute_stream_support, build_suffix_array
from tests.llm.corpus import generate_text, read_input_rows, with_conflicting_columns
from tests.support.datasets import (
    assert_same_rows,
    create_dataframe,
    group_rows_by,
    select_fields,
    collect_rows,
)
from tests.test_scaling import sum_task_metric

PAGES_SCHEMA = schema_of(page_id=BIGINT, url=STRING, html=STRING)


def extract_texts(spark, html_pages, config=ExtractionConfig()):
    rows = [
        {
            "page_id": page_id,
            "url": f"https://Site.example:80/{page_id}",
            "html": markup,
        }
        for page_id, markup in enumerate(html_pages)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_dataframe(spark, rows, PAGES_SCHEMA)), config
    )
    return [
        row["text"]
        for row in sorted(collect_rows(result_df), key=lambda row: row["page_id"])
    ]


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_non_semantic_page(page_number, blocks):
    """Build a page of plain divs with one of three ads and a footer containing the page number."""
    return (
        f"<div><ul><li>Start<li>News<li>Shop</ul></div><div>{generate_text(900 + page_number % 3, 12)}</div>"
        f"<div>{to_html_paragraphs([*blocks, generate_text(800, 15)])}</div>"
        f"<div>{generate_text(801, 20)} Page {page_number}</div>"
    )


def test_query_extracts_every_article_from_sample_data(spark, data_root):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article_html)
        ]
        text = "\n\n".join(filter(None, blocks))
        return select_fields(page, "page_id", "url", text=text, n_chars=len(text))

    data_dir = str(data_root / "sf0.01")
    actual = collect_rows(queries.main_texts(spark, data_dir))
    input_pages = read_input_rows(data_dir, "pages")
    columns = ("page_id", "url", "text", "n_chars")
    assert_same_rows(
        [select_fields(row, *columns) for row in actual],
        map(build_expected_row, input_pages),
    )

    def get_host_and_footer(page):
        return page["url"].split("/")[2], re.search("<footer>[^<]*", page["html"])[0]

    removed_counts = {row["page_id"]: row["n_repeats_removed"] for row in actual}
    shared_footer_groups = [
        pages
        for pages in group_rows_by(input_pages, get_host_and_footer).values()
        if len(pages) > 1
    ]
    assert shared_footer_groups and all(
        removed_counts[page["page_id"]]
        for pages in shared_footer_groups
        for page in pages
    )


@pytest.mark.parametrize("group_pages", [256, 32])
def test_detects_boilerplate_by_repetition_and_preserves_quotes_and_duplicates(
    spark, group_pages
):
    articles = [generate_text(seed, 70).split("\n") for seed in range(120)]
    for article in articles[:20]:
        article.insert(1, generate_text(700, 25))
    articles[1] = articles[0]
    pages = [make_non_semantic_page(i, article) for i, article in enumerate(articles)]
    texts = extract_texts(
        spark, pages + pages[5:6] * 60, ExtractionConfig(group_pages=group_pages)
    )
    assert texts == ["\n\n".join(article) for article in articles + articles[5:6] * 60]


def test_removes_rare_repeats_across_groups_and_empties_boilerplate_only_pages(spark):
    articles = [generate_text(seed, 30) for seed in range(60)]
    pages = [
        f"<div><p>{article}</div><div>{generate_text(100 + i // 2, 10)}</div>"
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, ExtractionConfig(group_pages=4)) == articles
    pages = [
        make_non_semantic_page(0, blocks)
        for blocks in [[], *([text] for text in articles[:6])]
    ]
    assert extract_texts(spark, pages) == ["", *articles[:6]]


@pytest.mark.parametrize("group_pages", [256, 4])
def test_removes_rare_notice_with_page_specific_prefix_and_suffix(spark, group_pages):
    articles = [generate_text(seed, 30) for seed in range(60)]
    pages = [
        f"<div><p>{article}</div><div>Day {i}: {generate_text(100 + i // 2, 14)} No. {i}"
        for i, article in enumerate(articles)
    ]
    assert (
        extract_texts(spark, pages, ExtractionConfig(group_pages=group_pages))
        == articles
    )


def test_removes_line_shared_by_all_articles_but_preserves_near_duplicates(spark):
    def make_page(*blocks):
        return f"<article>{to_html_paragraphs(blocks)}</article>"

    unique_texts = [generate_text(seed, 30) for seed in range(6)]
    shared_text = generate_text(50, 12)
    assert (
        extract_texts(spark, [make_page(text, shared_text) for text in unique_texts])
        == unique_texts
    )
    near_duplicates = extract_texts(
        spark, [make_page(unique_texts[0], f"Day {day}") for day in range(6)]
    )
    assert near_duplicates == [f"{unique_texts[0]}\n\nDay {day}" for day in range(6)]


@pytest.mark.parametrize("group_pages", [256, 8])
def test_duplicate_pages_do_not_affect_boilerplate_detection(spark, group_pages):
    articles = [generate_text(seed, 30) for seed in [*range(20), *[0] * 200]]
    pages = [
        f"<article>{to_html_paragraphs([text, generate_text(50, 12)])}</article>"
        for text in articles
    ]
    assert (
        extract_texts(spark, pages, ExtractionConfig(group_pages=group_pages))
        == articles
    )


@pytest.mark.parametrize("group_pages", [256, 10])
@pytest.mark.parametrize("percent", [72, 74, 75, 78])
def test_boilerplate_threshold_applies_across_entire_host(spark, percent, group_pages):
    articles = [[generate_text(seed, 30)] for seed in range(100)]
    for blocks in articles[:percent]:
        blocks.append(generate_text(500, 12))
    pages = [f"<article>{to_html_paragraphs(blocks)}</article>" for blocks in articles]
    expected = [
        "\n\n".join(blocks) if percent < 75 else blocks[0] for blocks in articles
    ]
    texts = extract_texts(
        spark, [*pages, None, "<p>"], ExtractionConfig(group_pages=group_pages)
    )
    assert texts == [*expected, "", ""]


def test_output_is_independent_of_host_partitioning(spark):
    rng = random.Random(0)

    def make_random_block():
        shared_words = generate_text(int(rng.expovariate(0.1)), 16).split()[
            rng.randrange(3) :
        ]
        unique_text = generate_text(rng.randrange(10**6), rng.choice([0, 0, 2, 20]))
        tag = rng.choice(["p", "p", "div", "div", "article", "footer"])
        return f"<{tag}>{' '.join(shared_words[: rng.choice([2, 8, 16])])} {unique_text}</{tag}>"

    html_pages = [
        "".join(make_random_block() for _ in range(rng.randrange(7)))
        for _ in range(150)
    ]
    rows = [
        {
            "page_id": page_id,
            "url": f"http://{page_id % 3}.example/",
            "html": rng.choice(html_pages),
        }
        for page_id in range(360)
    ]
    pages_df = create_dataframe(spark, rows, PAGES_SCHEMA)
    expected = collect_rows(extract_main_text(pages_df))
    for overrides in {"group_pages": 1}, {"group_pages": 50}, {"group_bytes": 99}:
        assert_same_rows(
            collect_rows(extract_main_text(pages_df, ExtractionConfig(**overrides))),
            expected,
        )


def test_splitting_host_has_low_shuffle_overhead_and_still_detects_teasers(
    spark, store
):
    articles = [generate_text(seed, 1_000).split("\n") for seed in range(200)]
    rows = [
        {
            "page_id": page_id,
            "url": "http://site.example/",
            "html": f"<article>{to_html_paragraphs([*blocks, generate_text(500, 12)])}</article>"
            f"<aside>{' '.join(max(articles[page_id - 1], key=len).split()[:8])}</aside>",
        }
        for page_id, blocks in enumerate(articles)
    ]
    pages_df = store.save(
        "pages", create_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1)
    )
    expected = {
        page_id: ("\n\n".join(blocks), 2) for page_id, blocks in enumerate(articles)
    }

    def measure_shuffle_bytes(group_pages):
        def extract_and_verify():
            actual = extract_main_text(
                pages_df, ExtractionConfig(group_pages=group_pages)
            ).collect()
            assert {
                row.page_id: (row.text, row.n_repeats_removed) for row in actual
            } == expected

        return sum_task_metric(spark, extract_and_verify, "shuffleWriteBytes")

    assert measure_shuffle_bytes(group_pages=50) < 1.5 * measure_shuffle_bytes(
        group_pages=200
    )


def test_falls_back_to_markup_for_edge_case_and_standalone_pages(spark):
    long_text = " ".join(generate_text(1, 50_000).split())
    text_by_html = {
        None: "",
        "": "",
        " <br> <p></p>": "",
        "just  text &amp; no tags": "just text & no tags",
        "<title>T</title><script>'</p>x'</script><style>p{}</style><!-- c --><p>cut <b": "cut",
        "<p>a<b>b</b>\n c<br>d&nbsp;&#233;&lt;i&gt;<p>😀</div></p>": "ab c d é<i>\n\n😀",
        "<header>Site</header><nav>Menu</nav><div class='cookie-notice'>Agree</div><main><article>"
        "<header><h1>Title</h1></header><p><a>Linked</a><p hidden>No<div class=ad>Buy</div>"
        "<form>Mail</form><section id=comments><article>First!</article></section></article>"
        "<aside>More</aside></main><footer>End</footer>": "Title\n\nLinked",
        "<body class=sidebar><div class='has-sidebar'><p><a>Home</a><p>Story": "Story",
        "<form><div id=content-sidebar-wrap><main>Wrapped</main>Side": "Wrapped",
        "<div>" * 5_000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    urls = [None, "", "no host", "http://a.example/"]
    rows = [
        {"page_id": i or None, "url": urls[i % 4], "html": markup}
        for i, markup in enumerate(text_by_html)
    ] * 2
    result_df = extract_main_text(
        with_conflicting_columns(create_dataframe(spark, rows, PAGES_SCHEMA))
    )
    expected = [
        select_fields(
            row,
            "page_id",
            "url",
            text=text_by_html[row["html"]],
            n_chars=len(text_by_html[row["html"]]),
        )
        for row in rows
    ]
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)


def test_malformed_html_parses_without_errors_or_quadratic_runtime():
    # Synthetic, deliberately malformed HTML.
    fragments = [
        "<a ",
        '<a b="',
        "<![",
        "<!--",
        "</",
        "<?",
        "<",
        ">",
        "&#",
        "1",
        "0",
        "=",
        " ",
        "<p>",
    ]
    rng = random.Random(0)
    start_time = time.process_time()
    for _ in range(5_000):
        parse_blocks(
            "".join(rng.choices([*fragments, "<script>", "<svg/>", "x"], k=10))
        )
    for fragment in fragments:
        assert parse_blocks(f"<p>kept</p>&#{fragment * 100_000}")[0].text == "kept"
    assert time.process_time() - start_time < 20


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []


def test_suffix_array_and_stream_support_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        streams = [
            rng.integers(0, rng.integers(1, 4), rng.integers(15)) for _ in range(4)
        ]
        tokens = np.concatenate(streams)
        expected_suffix_array = sorted(
            range(len(tokens)), key=lambda start: tokens[start:].tolist()
        )
        assert build_suffix_array(tokens).tolist() == expected_suffix_array
        texts = ["".join(map(str, stream)) for stream in streams]
        for text, support in zip(
            texts, compute_stream_support(streams, 3), strict=True
        ):
            expected = np.ones(len(text), int)
            for start in range(len(text) - 2):
                doc_frequency = sum(text[start : start + 3] in other for other in texts)
                expected[start : start + 3] = np.maximum(
                    expected[start : start + 3], doc_frequency
                )
            assert support.tolist() == expected.tolist()
