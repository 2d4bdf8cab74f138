import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantseries.llm import queries
from plantseries.llm.components import find_connected_components
from plantseries.llm.darts import WeightedSets, compute_dart_signatures
from plantseries.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.builders import make_df
from tests.llm.builders import (
    collect_by_id,
    documents,
    replace_words,
    prose,
    stored,
    with_conflicting_columns,
)


def brute_force_classes(texts: dict) -> dict:
    clusters = {doc_id: {doc_id} for doc_id in texts}
    shingles, inverted_index = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        counts = shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for other_id in (
            set().union(*(inverted_index[shingle] for shingle in counts))
            - clusters[doc_id]
        ):
            overlap = sum(
                min(counts[key], shingles[other_id][key])
                for key in counts.keys() & shingles[other_id].keys()
            )
            if 5 * overlap >= 4 * (
                counts.total() + shingles[other_id].total() - overlap
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters |= dict.fromkeys(merged, merged)
        for shingle in counts:
            inverted_index[shingle].add(doc_id)
    return {
        doc_id: (min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    }


def outcome(clusters) -> dict:
    return {
        doc_id: (row.cluster_id, row.cluster_size, row.kept)
        for doc_id, row in collect_by_id(clusters).items()
    }


@pytest.mark.parametrize("size", [3, 50, 20_000])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    weights = rng.uniform(0.1, 4, (2, size))
    sets = WeightedSets(
        2, np.repeat([0, 1], size), np.tile(elements, 2), weights.ravel()
    )
    signature_a, signature_b = compute_dart_signatures(sets, 2048)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )
    single_set = WeightedSets(1, np.zeros(size, int), elements, weights[1])
    assert (compute_dart_signatures(single_set, 2048)[0] == signature_b).all()


def test_finds_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(8).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 400)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
    ]
    roots = find_connected_components(
        make_df(spark, "one bigint, other bigint", edges)
    ).collect()
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys(range(201, 400), 200)
        | {7001: 7000}
    )
    assert sorted(map(tuple, roots)) == sorted(expected.items())


def test_query_matches_brute_force(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(data_dir, "documents")}
    assert outcome(queries.duplicate_classes(spark, data_dir)) == brute_force_classes(
        texts
    )


@pytest.mark.parametrize("lane_size", [256, 4])
def test_finds_all_duplicates_among_variants_chains_and_shared_prefixes(
    spark, lane_size
):
    rng = random.Random(9)
    variants = [
        replace_words(prose(1), rng.sample(range(0, 120, 10), rng.randint(0, 5)))
        for _ in range(150)
    ]
    chain = [replace_words(prose(2), range(0, 12 * step, 6)) for step in range(10)]
    shared_prefix_texts = [
        f"{prose(3, 90)} {prose(100 + seed, 30)}" for seed in range(80)
    ]
    shared_prefix_duplicates = [
        replace_words(text, [110]) for text in shared_prefix_texts[:10]
    ]
    same_set_different_weights = [prose(4, 20) + " ka" * 6, prose(4, 20) + " ka" * 60]
    threshold_cases = [prose(5, 104), prose(5, 84), prose(6, 104), prose(6, 83)]
    texts = dict(
        enumerate(
            variants
            + chain
            + shared_prefix_texts
            + shared_prefix_duplicates
            + same_set_different_weights
            + threshold_cases
        )
    )
    clusters = find_duplicate_clusters(
        documents(spark, texts.items()), SimilarityConfig(lane_size=lane_size)
    )
    assert outcome(clusters) == brute_force_classes(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, any_size):
    long_text = prose(7, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "ka lo"),
        (5, "KA  lo"),
        (6, "ka lo mi"),
        (7, long_text),
    ]
    rows += [
        (8, long_text + " end"),
        (None, prose(1)),
        (9, prose(1)),
        (None, prose(2)),
        (None, prose(3)),
    ]
    rows += [
        (10, prose(4), "bb"),
        (10, prose(4), "aa"),
        (10, prose(4), "aa"),
        (10, prose(5)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(*rows[index], None)[:3] for index in (0, 3, 5, 6, 9, 10, 11, 13, 15)]
    assert Counter(row[:3] for row in deduplicated.collect()) == Counter(expected)


def test_avoids_shuffling_retained_texts_when_rows_are_distinct(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3))])
    )
    assert (
        "Exchange hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert set(collect_by_id(deduplicated)) == {1, 3}


def test_empty_table_has_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).count() == 0
