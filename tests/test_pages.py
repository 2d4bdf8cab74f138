from plantseries.operators import page_series
from plantseries.sources import pages
from tests.builders import (
    BAD_VALUE,
    make_data_page,
    make_df,
    page,
    collect_sorted_rows,
    signal,
)

VALID_BODY = '{"statusCode": "Good", "data": {}}'


def make_pages_df(spark, *rows):
    return make_df(spark, "api_pages", rows)


def decode_page_rows(spark, *rows):
    return pages.decode_pages(make_pages_df(spark, *rows))


def test_invalid_pages_report_first_matching_rejection_reason(spark):
    # The malformed response bodies are synthetic test data.
    cases = [
        ("data", VALID_BODY, None),
        ("data", f" {VALID_BODY}\n", None),
        ("data", VALID_BODY.replace("{}", '{}, "errors": [], "errors": []'), None),
        ("context", {"data": []}, None),
        ("browse", {"tags": []}, None),
        *[("data", body, "empty") for body in (None, "", " \n\xa0")],
        *[
            ("data", body, "malformed")
            for body in (
                VALID_BODY[:-1],
                VALID_BODY + "x",
                VALID_BODY + VALID_BODY,
                f"{VALID_BODY},{VALID_BODY}",
                VALID_BODY + "]",
            )
        ],
        *[
            ("data", body, "malformed")
            for body in (
                f"[{VALID_BODY}]",
                "null",
                '"{}"',
                "<html>",
                VALID_BODY.replace('"', "'"),
            )
        ],
        *[
            ("data", body, "bad_status")
            for body in ("{}", {"statusCode": None}, {"statusCode": "good", "data": {}})
        ],
        *[
            ("data", body, "no_payload")
            for body in ({}, {"data": None}, {"data": [{"data": {}}]}, {"data": "{}"})
        ],
        ("context", {"data": {"data": []}}, "no_payload"),
        ("browse", {"data": []}, "no_payload"),
        ("data", VALID_BODY.replace("{}", '{}, "errors": [NaN]'), "malformed"),
        ("data", VALID_BODY.replace("{}", '{}, "errors": ["\\x"]'), "malformed"),
        ("other", VALID_BODY, "no_payload"),
    ]
    rows = [
        page(n, body, endpoint=endpoint) for n, (endpoint, body, _) in enumerate(cases)
    ]
    validated_df = pages.validate_pages(make_pages_df(spark, *rows, *rows))
    assert collect_sorted_rows(validated_df, "page_id", "reason") == [
        (n, reason) for n, (*_, reason) in enumerate(cases)
    ]


def test_rejects_unparseable_points_without_renumbering(spark):
    ts = "2024-01-01T01:10:00+01:00"
    points = [
        {"t": ts, "v": 1.5},
        {"t": "pending", "v": 2},
        7,
        {"v": 3},
        {"t": ts, "v": " 4 "},
        {"t": ts, "v": "1d"},
        {"t": ts, "v": True},
    ]
    pages_df = make_pages_df(
        spark,
        page(1, {"data": {"A": points, "empty": [], "odd": 3}}),
        page(2, "<html>"),
    )
    assert collect_sorted_rows(
        pages.decode_pages(pages_df), "point_no", "ts", "point_value"
    ) == [
        (0, 10, 1.5),
        (4, 10, 4),
        (5, 10, None),
        (6, 10, None),
    ]
    rejected = collect_sorted_rows(
        pages.validate_points(pages_df).filter("reason is not null"),
        "page_id",
        "point_no",
        "reason",
        "rejected_text",
    )
    assert [row[:3] for row in rejected] == [
        *[(1, n, "unreadable_time") for n in (1, 2, 3)],
        (2, None, "malformed"),
    ]
    assert "pending" in rejected[0][3] and rejected[-1][3] == "<html>"


def test_keeps_only_latest_context_per_tag(spark):
    def make_context_page(page_id, *items):
        return page(
            page_id,
            {"data": [{"tagName": tag, "tagContext": values} for tag, values in items]},
            endpoint="context",
        )

    older = make_context_page(1, ("A", {"old": "1"}), ("B", {"old": "1"}))
    newer = make_context_page(
        2,
        ("A", {"x": "1"}),
        ("A", {"Unit": "kW", "unit": None}),
        ("B", None),
        (None, {"x": "1"}),
    )
    contexts = pages.decode_tag_context(make_pages_df(spark, newer, older))
    assert collect_sorted_rows(
        contexts, "tag_name", "context_key", "context_value"
    ) == [("A", "Unit", "kW"), ("A", "unit", None)]


def test_browsed_tags_count_distinct_requests(spark):
    rows = [
        page(n, {"tags": ["A", "A", None]}, endpoint="browse", request_id=request_id)
        for n, request_id in enumerate([1, 1, 2])
    ]
    assert collect_sorted_rows(
        pages.decode_browsed_tags(make_pages_df(spark, *rows)).drop("server_name")
    ) == [("A", 2, 0, 2)]


def test_aligning_statistics_preserves_all_timestamps(spark):
    points = decode_page_rows(
        spark,
        make_data_page(1, {"A": [(0, None), (0, 9), (10, 2)]}),
        make_data_page(2, {"A": [(10, 1), (20, 3)]}, aggregate_name="Minimum2"),
        make_data_page(3, {"A": [(30, 1)]}, aggregate_name=None),
    )
    aligned = page_series.align_series(points)
    assert collect_sorted_rows(
        aligned, "ts", "avg_value", "min_value", "n_aggregates"
    ) == [
        (0, None, None, 1),
        (10, 2, 1, 2),
        (20, None, 3, 1),
    ]


def test_recorded_points_take_precedence_over_forward_filled_points(spark):
    points = decode_page_rows(
        spark,
        make_data_page(1, {"A": [(0, 1), (30, 2)]}),
        make_data_page(2, {"A": [(0, 7), (10.001, 8)]}, request_id=2),
    )
    exported = page_series.select_export_points(points, ("Avg",))
    assert collect_sorted_rows(exported, "bucket_ts", "point_value", "is_filled") == [
        (0, 1, False),
        (10, 8, False),
        (20, 1, True),
        (30, 2, False),
    ]


def test_historians_are_compared_where_both_have_a_value(spark):
    points = decode_page_rows(
        spark,
        make_data_page(
            1, {"A": [(0, 16), (5, 20), (10, None), (20, 1)], "B": [(0, 1)]}
        ),
    )
    reconciled_df = page_series.reconcile_historians(
        points, signal(spark, {"A": [(-99, 10), (5, 20), (20, BAD_VALUE)]})
    )
    assert collect_sorted_rows(reconciled_df.drop("server_name")) == [
        ("A", 4, 2, 18, 17.5, 1),
        ("B", 1, 0, None, None, None),
    ]


def test_classifies_pagination_chains_as_complete_broken_or_loop(spark):
    requests = {
        1: [(None, "a"), ("a", "b"), ("a", "refetched"), ("b", ""), ("stray", None)],
        2: [(None, "a"), ("b", None)],
        3: [(None, "a"), ("a", "b"), ("b", "a")],
        4: [("a", None)],
    }
    rows = [
        page(
            10 * request_id + n,
            {"data": {}, "continuation": next_token},
            request_id=request_id,
            sent_token=token,
        )
        for request_id, links in requests.items()
        for n, (token, next_token) in enumerate(links)
    ]
    validated_df = pages.validate_pages(
        make_pages_df(spark, *rows, *rows, page(50, "<html>", request_id=5))
    )
    assert collect_sorted_rows(page_series.follow_page_chains(validated_df)) == [
        (1, "complete", 3, 13),
        (2, "broken", 1, 20),
        (3, "loop", 3, 32),
        (4, "broken", 0, None),
        (5, "broken", 0, None),
    ]
