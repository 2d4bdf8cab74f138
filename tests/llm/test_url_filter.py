import random

import pytest

from plantseries.llm import queries, statements
from plantseries.llm.url_filter import evaluate_urls, create_rule_table
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_native_plan,
    collect_by_id,
    run_sql,
    with_conflicting_columns,
)

# All URLs and rules in this module are synthetic test data.


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string", list(rows))


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert_native_plan(result_df)
    assert_same_rows(result_df, run_sql(statements.URL_VERDICTS, data_dir))


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "http://WWW.Example.COM/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://shop.example.com/en/": (
            "shop.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?next=/en/": ("example.com", "", None, "allow"),
        "https://É.example.net/fr/x#http://a.com/": (
            "É.example.net",
            "/fr/x",
            "net/fr/",
            "block",
        ),
        "https://example.net/es": ("example.net", "/es", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = evaluate_urls(
        with_conflicting_columns(pages(spark, enumerate(cases))),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in result_df.collect()
    } == cases


def test_prefix_collisions_match_brute_force(spark, any_size):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(300)]
    pages_df = pages(spark, enumerate(f"http://{host}{path}" for host, path in urls))
    result = collect_by_id(
        evaluate_urls(
            pages_df, create_rule_table(spark, rules), default="block", prefix_bytes=1
        ),
        "page_id",
    )
    for page_id, (host, path) in enumerate(urls):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (result[page_id].verdict, result[page_id].rule) == max(
            matches, default=(0, 0, "block", None)
        )[2:]


def test_handles_duplicate_rows_null_ids_long_urls_and_malformed_rules(spark):
    long_url = "http://" + "a." * 20_000 + "org" + "/b" * 100_000
    rows = [
        (1, "http://a.org/"),
        (1, "http://a.org/"),
        (None, "http://b.net/"),
        (2, long_url),
    ]
    rules = [
        ("block", "ORG", None),
        ("allow", "org", ""),
        (None, "net", "/"),
        ("block", None, "/"),
        ("x", "net", ""),
    ]
    result = evaluate_urls(
        pages(spark, rows), create_rule_table(spark, rules)
    ).collect()
    assert len(result) == 3
    assert {row.page_id: (row.rule, row.verdict) for row in result} == {
        1: ("org", "block"),
        2: ("org", "block"),
        None: (None, "allow"),
    }


def test_handles_empty_tables_and_rejects_invalid_default(spark):
    assert (
        evaluate_urls(
            pages(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    assert (
        evaluate_urls(
            pages(spark, [(1, "http://a.com/")]), create_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="default verdict"):
        evaluate_urls(pages(spark, []), create_rule_table(spark, []), default="maybe")
