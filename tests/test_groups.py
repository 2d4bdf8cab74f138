import random

import pytest
from pyspark.sql import functions as F

from plantseries.operators import chains, groups
from plantseries.session import is_small
from tests.builders import make_df, collect_sorted_rows

LINKS_SCHEMA = "key int, node int, target int, is_start boolean"


@pytest.fixture
def lopsided():
    rng = random.Random(1)
    keys = [*"aaaabc", None]
    return [
        (rng.choice(keys), n, n if rng.random() < 0.03 else None)
        for n in range(0, 120_000, 300)
    ]


@pytest.mark.parametrize("order_type", ["int", "double"])
def test_rows_are_numbered_per_group(spark, order_type, lopsided):
    df = make_df(spark, f"key string, n {order_type}, x int", lopsided[::-1])
    expected = [
        (n, sum(other_key == key and m <= n for other_key, m, _ in lopsided))
        for key, n, _ in lopsided
    ]
    assert (
        collect_sorted_rows(
            groups.with_row_number(df, ["key"], ["n"], "place"), "n", "place"
        )
        == expected
    )


def test_forward_fill_uses_last_non_null_value(spark, lopsided):
    filled = groups.forward_fill(
        make_df(spark, "key string, n int, x int", lopsided[::-1]), ["key"], "n", ["x"]
    )
    last_values, expected = {}, []
    for key, n, x in lopsided:
        last_values[key] = last_values.get(key) if x is None else x
        expected.append((n, last_values[key]))
    assert collect_sorted_rows(filled, "n", "x") == expected


def test_adds_group_aggregates_to_each_row(spark, any_size):
    df = make_df(
        spark,
        "key string, n int, x int",
        [("a", 1, None), ("a", 2, 5), ("b", 3, 7), (None, 4, 8)],
    )
    result = groups.with_group_aggregates(
        df, ["key"], x=F.min_by("x", "n"), size=F.count("*")
    )
    assert collect_sorted_rows(result, "n", "x", "size") == [
        (1, None, 2),
        (2, None, 2),
        (3, 7, 1),
        (4, 8, 1),
    ]


def test_is_small_requires_known_small_input_sizes(spark):
    small_df = spark.range(10)
    assert is_small(small_df.join(small_df, "id"))
    assert not is_small(spark.range(10**9).limit(1))
    assert not is_small(small_df.join(spark.createDataFrame([(1,)], "id long"), "id"))


def make_random_links(seed: int) -> dict[int, dict[int, int]]:
    """Build one graph per key: a random functional graph, or an acyclic or cyclic chain of length near a power of four."""
    rng = random.Random(seed)
    graphs = [{node: rng.randrange(34) for node in range(30)} for _ in range(6)]
    graphs += [
        {node: node + 1 for node in range(length)}
        for length in (1, 3, 4, 5, 15, 16, 17, 70)
    ]
    graphs += [
        {node: node + 1 for node in range(length)} | {length: 2}
        for length in (2, 15, 16, 40)
    ]
    return dict(enumerate(graphs))


def walk(links: dict[int, int], node: int) -> tuple[list[int], int]:
    visited = []
    while node in links and node not in visited:
        visited.append(node)
        node = links[node]
    return visited, node


def test_resolve_chain_ends_matches_brute_force(spark):
    graphs, expected = make_random_links(2), []
    for key, links in graphs.items():
        for node in sorted(links):
            visited, end = walk(links, node)
            expected.append(
                (key, node, None, None)
                if end in visited
                else (key, node, end, len(visited))
            )
    rows = [
        (key, node, target, None)
        for key, links in graphs.items()
        for node, target in links.items()
    ]
    assert (
        collect_sorted_rows(
            chains.resolve_chain_ends(make_df(spark, LINKS_SCHEMA, rows), ["key"])
        )
        == expected
    )


def test_find_reachable_nodes_matches_brute_force(spark):
    graphs = make_random_links(3)
    expected = sorted(
        (key, node, n)
        for key, links in graphs.items()
        for n, node in enumerate(walk(links, 0)[0])
    )
    rows = [
        (key, src, dst if dst in links else None, src == 0)
        for key, links in graphs.items()
        for src, dst in links.items()
    ]
    assert (
        collect_sorted_rows(
            chains.find_reachable_nodes(make_df(spark, LINKS_SCHEMA, rows), ["key"])
        )
        == expected
    )
