import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantseries.llm import queries
from plantseries.llm.corpus import TABLE_SCHEMAS, read_table
from plantseries.llm.priors import with_group_priors
from plantseries.llm.quality_classifier import QualityModel, classify_quality
from tests.builders import make_df
from tests.llm.brute_force import compute_hierarchical_priors, normalise_rows
from tests.llm.builders import collect_by_id, documents, prose, with_conflicting_columns


def junk(seed):
    # Deliberately corrupt the text to produce a low-quality example.
    return prose(seed).upper().replace(" ", "$$$ ")


def labels(spark, rows):
    return make_df(
        spark,
        TABLE_SCHEMAS["labels"],
        [(doc_id, quality, 0) for doc_id, quality in rows],
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(seed, prose(seed) if seed % 2 else junk(seed)) for seed in range(40)]
    )
    return QualityModel.fit(
        docs, labels(spark, [(seed, seed % 2) for seed in range(40)])
    )


def test_held_out_accuracy(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    fitted_model = QualityModel.fit(
        docs, labels_df.where("doc_id % 2 = 0"), max_examples=150
    )
    predictions = classify_quality(
        docs.where("text is not null"), fitted_model, "source", "lang"
    ).select("doc_id", "kept")
    held_out = predictions.join(
        labels_df.where("doc_id % 2 = 1 and quality is not null"), "doc_id"
    )
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.05


def test_queries_classify_every_document_and_page(spark, data_dir):
    for query, table in (
        (queries.document_quality, "documents"),
        (queries.page_quality, "pages"),
    ):
        rows = query(spark, data_dir).collect()
        assert len(rows) == read_table(spark, data_dir, table).count()
        assert 0.7 < np.mean([row.kept for row in rows]) < 0.95


def test_priors_are_leave_one_out_means_with_shrinkage(spark):
    groups = {"a": [1, 1, 1, 0], "b": [0, 0, 0, 0, 1], "c": [1]}
    rows = [
        (site, [1.0 - label, float(label)])
        for site, values in groups.items()
        for label in values
    ]
    result = with_group_priors(
        make_df(spark, "site string, shares array<double>", rows),
        ["site"],
        2,
        ["shares"],
    )

    within_variance = sum(
        len(values) * np.var(values) for values in groups.values()
    ) / (10 - 3)
    between_sum_squares = sum(
        len(values) * (np.mean(values) - 0.5) ** 2 for values in groups.values()
    )
    prior_strength = within_variance / (
        (between_sum_squares - 2 * within_variance) / (10 - (16 + 25 + 1) / 10)
    )
    for row in result.collect():
        row_value, values = row.shares[1], groups[row.site]
        global_prior = (5 - row_value + 0.5) / 10
        assert row.global_prior[1] == pytest.approx(global_prior)
        site_prior = (sum(values) - row_value + prior_strength * global_prior) / (
            len(values) - 1 + prior_strength
        )
        assert row.site_prior[1] == pytest.approx(site_prior)


def test_host_and_path_priors_shift_quality_less_for_sparse_groups(
    spark, model, any_size
):
    text_generators = {("good", "a"): prose, ("good", "b"): prose}
    text_generators |= {("bad", "a"): junk, ("bad", "b"): junk, ("good", "spam"): junk}
    rows = [
        (seed, generate(seed), path, host)
        for (host, path), generate in text_generators.items()
        for seed in range(30)
    ]
    rows.append((0, junk(0), "a", "sparse"))
    host_paths = [
        ("bad", "a"),
        ("good", "spam"),
        ("sparse", "a"),
        ("new", "a"),
        ("good", "new"),
        ("good", "a"),
    ]
    borderline_text = prose(1, 100) + " " + junk(2)[:300]
    rows += [
        (doc_id, borderline_text, path, host)
        for doc_id, (host, path) in enumerate(host_paths, start=100)
    ]
    predictions = collect_by_id(
        classify_quality(documents(spark, rows), model, "source", "lang")
    )
    scores = [predictions[doc_id].quality for doc_id in range(100, 106)]
    assert scores == sorted(set(scores))
    assert predictions[103].quality == pytest.approx(predictions[103].text_quality)
    assert (predictions[100].kept, predictions[105].kept) == (False, True)


def test_quality_scores_match_brute_force(spark, model):
    rng, rows = random.Random(5), []
    for host, host_noise_chars in enumerate((0, 100, 250, 400)):
        for path, path_noise_chars in enumerate((0, 60, 200)):
            for _ in range(rng.randint(1, 12)):
                noise = junk(len(rows))[
                    : host_noise_chars + path_noise_chars + rng.randrange(400)
                ]
                rows.append(
                    (
                        len(rows),
                        f"{prose(len(rows), 100)} {noise}",
                        str(path),
                        str(host),
                    )
                )
    odds = np.exp(model.log_odds(pa.array([row[1] for row in rows])))
    text_probs = normalise_rows(np.column_stack([np.ones(len(rows)), odds]))
    global_prior, host_prior, path_prior = compute_hierarchical_priors(
        [(host, path) for _, _, path, host in rows], text_probs
    )
    posterior = normalise_rows(text_probs * path_prior / global_prior)
    assert (posterior.argmax(axis=1) != text_probs.argmax(axis=1)).any()

    predictions = (
        classify_quality(documents(spark, rows), model, "source", "lang")
        .orderBy("doc_id")
        .toPandas()
    )
    expected = {
        "quality": posterior,
        "text_quality": text_probs,
        "host_quality": host_prior,
        "path_quality": path_prior,
    }
    for name, values in expected.items():
        assert predictions[name].to_numpy() == pytest.approx(
            values[:, 1], abs=1e-9
        ), name
    assert (predictions.kept == (posterior[:, 1] >= 0.5)).all()


def test_conflicting_labels_resolve_to_low_quality(spark):
    docs = documents(spark, [(1, prose(1)), (2, junk(2))])
    conflict_model = QualityModel.fit(docs, labels(spark, [(1, 1), (2, 1), (2, 0)]))
    assert np.array_equal(
        conflict_model.weights,
        QualityModel.fit(docs, labels(spark, [(1, 1), (2, 0)])).weights,
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, prose(1)),
        (1, prose(2)),
        (1, prose(2)),
        (2, prose(3, 300_000)),
        (3, None),
        (4, " \n"),
    ]
    predictions = classify_quality(
        with_conflicting_columns(documents(spark, rows)), model, "source", "lang"
    ).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id: row.kept for row in predictions} == {
        None: True,
        1: True,
        2: True,
        3: False,
        4: False,
    }
    assert classify_quality(documents(spark, []), model, "source", "lang").count() == 0


def test_model_without_usable_labels_predicts_even_odds_and_keeps_rows(spark):
    docs = documents(spark, [(1, prose(1)), (None, prose(2))])
    untrained_model = QualityModel.fit(
        docs, labels(spark, [(None, 1), (1, None), (2, 0)])
    )
    predictions = classify_quality(docs, untrained_model, "source", "lang").collect()
    assert {(row.quality, row.kept) for row in predictions} == {(0.5, True)}
