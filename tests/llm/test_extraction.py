import html
import re

import numpy as np
import pytest

from plantseries.llm import queries
from plantseries.llm.corpus import TABLE_SCHEMAS
from plantseries.llm.extraction import BoilerplateRules, extract_main_text
from plantseries.llm.markup import ARTICLE, extract_text_blocks
from plantseries.llm.suffix_array import (
    max_over_covering_ngrams,
    count_pages_per_ngram,
    build_suffix_array,
)
from tests.builders import make_df
from tests.llm.builders import collect_by_id, prose, stored, with_conflicting_columns

# All pages, URLs and reader comments in these tests are synthetic.


def run_extraction(spark, rows, **rules):
    pages = with_conflicting_columns(make_df(spark, TABLE_SCHEMAS["pages"], list(rows)))
    return extract_main_text(pages, BoilerplateRules(**rules))


def make_article_blocks(seed):
    return [prose(seed, 5), prose(1000 + seed, 60), "Ka.", prose(2000 + seed, 30)]


def make_plain_page(blocks):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return "".join(
        f"<div>{block}</div>"
        for block in ["Home", prose(-1, 12, "bb"), *blocks, prose(-2, 150, "bb")]
    )


def test_suffix_array_sorts_suffixes_up_to_depth():
    tokens = np.random.default_rng(6).integers(0, 3, 300)
    for depth in (1, 2, 5, 300):
        expected = sorted(
            range(300), key=lambda start: list(tokens[start : start + depth])
        )
        assert list(build_suffix_array(tokens, depth)[0]) == expected


def test_ngram_page_counts_match_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(50):
        pages = [
            tuple(rng.integers(0, 3, rng.integers(0, 20)))
            for _ in range(rng.integers(1, 6))
        ]
        ngrams_by_page = [
            [page[start : start + 4] for start in range(len(page) - 3)]
            for page in pages
        ]
        expected = [
            max(
                (
                    sum(ngram in other for other in ngrams_by_page)
                    for ngram in ngrams[max(i - 3, 0) : i + 1]
                ),
                default=1,
            )
            for page, ngrams in zip(pages, ngrams_by_page)
            for i in range(len(page))
        ]
        tokens = np.array([token for page in pages for token in page], np.uint64)
        assert (
            list(
                max_over_covering_ngrams(
                    count_pages_per_ngram(
                        tokens, np.array([len(page) for page in pages]), 4
                    ),
                    4,
                )
            )
            == expected
        )


def test_query_returns_article_text_for_each_page(spark, data_dir):
    result = collect_by_id(queries.main_texts(spark, data_dir), "page_id")
    for page in stored(data_dir, "pages"):
        article = "".join(
            re.findall(r"(?s)<article>(.*)</article>", page["html"] or "")
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>", article)
        ]
        expected = "\n".join(filter(None, blocks))
        assert result[page["page_id"]][1:4] == (page["url"], expected, len(expected))


@pytest.mark.parametrize("shard_pages", [256, 20])
def test_detects_template_from_repetition_alone(spark, shard_pages):
    articles = {page_id: make_article_blocks(page_id) for page_id in range(100)} | {
        100: make_article_blocks(0),
        101: make_article_blocks(0),
    }
    rows = [
        (page_id, f"http://a.test/{page_id}", make_plain_page(blocks))
        for page_id, blocks in articles.items()
    ]
    rows.append((200, "http://alone.test/", make_plain_page(make_article_blocks(200))))
    result = collect_by_id(
        run_extraction(spark, rows, shard_pages=shard_pages), "page_id"
    )
    assert result.pop(200).n_repeated == 0
    assert {
        page_id: row.text.split("\n") for page_id, row in result.items()
    } == articles
    assert {row.n_repeated for row in result.values()} == {3}


@pytest.mark.parametrize("shard_pages", [256, 8, 1])
def test_removes_notice_on_two_pages_of_same_host_regardless_of_sharding(
    spark, any_size, shard_pages
):
    def make_page(page_id):
        return make_plain_page(
            [*make_article_blocks(page_id), prose(5000 + page_id // 2, 15, "bb")]
        )

    rows = [
        (page_id, f"http://a.test/{page_id}", make_page(page_id))
        for page_id in range(61)
    ]
    rows += [
        (page_id, f"http://b.test/{page_id}", make_page(page_id))
        for page_id in range(61, 100)
    ]
    result = {
        row.page_id: row.text.split("\n")
        for row in run_extraction(spark, rows, shard_pages=shard_pages).collect()
    }
    cross_host_pages = {
        page_id: [*make_article_blocks(page_id), prose(5030, 15, "bb")]
        for page_id in (60, 61)
    }
    assert (
        result
        == {page_id: make_article_blocks(page_id) for page_id in range(100)}
        | cross_host_pages
    )


def test_removes_only_template_blocks_inside_articles(spark):
    quotation = prose(-3, 20, "bb")
    boilerplate = prose(-4, 10, "bb")
    articles = {
        page_id: [*make_article_blocks(page_id), *[quotation] * (page_id < 4)]
        for page_id in range(12)
    }
    rows = [
        (
            page_id,
            "http://a.test/",
            f"<article><p>{'<p>'.join([boilerplate, *blocks])}</article>",
        )
        for page_id, blocks in articles.items()
    ]
    assert {
        row.page_id: row.text.split("\n")
        for row in run_extraction(spark, rows).collect()
    } == articles


@pytest.mark.parametrize("sharding", [{}, {"shard_pages": 7}, {"shard_bytes": 1500}])
def test_removes_notice_inside_articles_by_host_wide_frequency(spark, sharding):
    common_notice = prose(-3, 20, "bb")
    rarer_notice = prose(-4, 20, "bb")
    articles = {
        page_id: [*make_article_blocks(page_id), *[rarer_notice] * (page_id < 59)]
        for page_id in range(100)
    }
    rows = [
        (
            page_id,
            "http://a.test/",
            f"<article><p>{'<p>'.join([*[common_notice] * (page_id >= 39), *blocks])}</article>",
        )
        for page_id, blocks in articles.items()
    ]
    result = run_extraction(spark, rows, **sharding)
    assert {row.page_id: row.text.split("\n") for row in result.collect()} == articles
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("MapInArrow") == 1, "pages are parsed once"


@pytest.mark.parametrize(
    "opening",
    [
        "<form><article>",
        '<div class="content-sidebar-wrap"><article>',
        '<article class="post comments-open">',
    ],
)
def test_preserves_article_regardless_of_wrapper_or_class_name(opening):
    page = f"""<nav>Home</nav>{opening}<header><p>A lead.</p><time>May 5</time></header>
        <p>Mass is <math>m</math> in <acronym>SI</acronym> units.<section id="related-work">Earlier</section>
        <div id="related-posts">More</div></article><section id="comments"><article>First!</article></section>"""
    article_blocks = [
        block for block, zone in zip(*extract_text_blocks(page)) if zone == ARTICLE
    ]
    assert article_blocks == ["A lead.", "Mass is m in SI units.", "Earlier"]


def test_excludes_non_repeated_boilerplate_by_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p>a{}</style><script>x="</p><article>"</script></head>
        <body class="sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><!-- <p>no</p> -->
        <div class="page has-sidebar"><div id="cookie-notice">Accept</div>
        <ARTICLE><header><h1>A &amp; B</h1><p>By someone</p></header>
          <p title="a>b">One\n  <b>t</b>wo<span hidden>x</span>&nbsp;&#x1F600; 1 < 2<br>three<p>&lt;four&gt;
          <div class="ad">Buy</div><ul><li>five<li><a href=x>six</a></ul><form><label>Mail</label></form>
          <section id="comments"><article><h2>Reader</h2><p>First!</p></article></section></div>
        <aside><article>Teaser</article></aside><footer>Legal"""
    article_blocks = [
        block for block, zone in zip(*extract_text_blocks(page)) if zone == ARTICLE
    ]
    assert article_blocks == [
        "A & B",
        "One two 😀 1 < 2",
        "three",
        "<four>",
        "five",
        "six",
    ]


@pytest.mark.parametrize(
    "broken",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</div>", "&#1", "<svg/><b>"],
)
def test_parses_malformed_markup_in_one_pass(broken):
    assert (
        extract_text_blocks("<p>start</p>" + broken * 50_000 + "&#" + "9" * 5000)[0][0]
        == "start"
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    rows = [
        (1, None, None),
        (2, "http://a.test/", ""),
        (None, "x", "bare"),
        (3, "http://b.test/", f"<p>{long_text}"),
    ]
    rows += [(4, "http://c.test/", f"<p>{prose(2)}")] * 2
    result = run_extraction(spark, rows).collect()
    assert len(result) == len(rows)
    assert {row.page_id: row.text for row in result} == {
        1: "",
        2: "",
        None: "bare",
        3: long_text,
        4: prose(2),
    }
    assert run_extraction(spark, []).count() == 0
