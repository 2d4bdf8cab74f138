import numpy as np
import pytest

from plantseries.llm import feast, queries
from plantseries.llm.corpus import TABLE_SCHEMAS
from plantseries.llm.whitening import WhiteningModel
from tests.builders import make_df
from tests.llm.builders import stored, with_conflicting_columns

SPECTRA = {
    "flat": np.linspace(1, 1.2, 40),
    "steep": 0.1 ** np.arange(9),
    "tied": np.repeat([5.0, 2.0, 1.0], [3, 12, 5]),
    "nearly_tied": 1 + 1e-9 * np.arange(10),
    "low_rank": np.append([3.0, 1.0], np.zeros(30)),
    "single": np.ones(1),
}


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", list(rows))
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("is_rotated", [False, True])
def test_contour_integration_finds_all_leading_eigenpairs(name, is_rotated):
    spectrum = np.sort(SPECTRA[name] / SPECTRA[name].sum())[::-1]
    size = len(spectrum)
    rotation = (
        np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
        if is_rotated
        else np.eye(size)
    )
    matrix = rotation * spectrum @ rotation.T
    pairs = [
        feast.compute_eigenpairs(matrix, interval)
        for interval in feast.slice_spectrum(matrix, 8, slice_size=3)
    ]
    eigenvalues, eigenvectors = (np.concatenate(part) for part in zip(*pairs))
    assert len(eigenvalues) >= min(8, np.count_nonzero(spectrum))
    np.testing.assert_allclose(
        np.sort(eigenvalues)[::-1], spectrum[: len(eigenvalues)], rtol=0, atol=1e-14
    )
    np.testing.assert_allclose(
        eigenvectors @ matrix, eigenvalues[:, None] * eigenvectors, atol=1e-13
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-7
    )


def test_inertia_counts_eigenvalues_above_shift():
    random_matrix = np.random.default_rng(2).normal(size=(30, 30))
    matrix = random_matrix + random_matrix.T
    shifts = np.linspace(-20, 20, 81)
    assert list(feast.Inertia(matrix).above(shifts)) == [
        (np.linalg.eigvalsh(matrix) > s).sum() for s in shifts
    ]


def test_query_matches_dense_eigensolver(spark, data_dir):
    vectors_by_id = {
        row["vec_id"]: np.array(row["embedding"], float)
        for row in stored(data_dir, "embeddings")
    }
    ids = sorted(
        vec_id for vec_id, vector in vectors_by_id.items() if np.isfinite(vector).all()
    )
    quantized = np.floor(
        256 * np.stack([vectors_by_id[vec_id] for vec_id in ids])
    ).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    result = (
        queries.whitened_components(spark, data_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    columns = {name: result[name].to_numpy().reshape(-1, 4) for name in result}
    assert (
        list(columns["vec_id"][:, 0]) == ids
        and (columns["component"] == [1, 2, 3, 4]).all()
    )
    assert (columns["n"] == len(distinct)).all() and (
        columns["identity_error"] < 1e-12
    ).all()
    assert (
        columns["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        columns["explained"][0], eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(columns["whitened"] * signs, expected, atol=1e-10)


def test_fit_is_robust_to_large_mean_and_many_duplicates(spark):
    vectors = 1e9 + np.random.default_rng(3).normal(size=(200, 12)) * np.arange(1, 13)
    embeddings_df = embeddings(
        spark, enumerate([*vectors.tolist(), *[vectors[0].tolist()] * 300])
    )
    model = WhiteningModel.fit(embeddings_df, n_components=12, slice_size=4)
    whitened = np.array(
        [
            row.whitened
            for row in model.transform(embeddings_df).where("vec_id < 200").collect()
        ]
    )
    assert model.n == 200 and model.identity_error < 1e-9
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(12), atol=1e-9)


def test_handles_edge_case_embeddings(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [np.nan, 0.0]),
        (4, [0.0, -np.inf]),
    ]
    valid_rows = [
        (None, [2.0, 2.0, 0.0]),
        (5, [2.0]),
        (5, [2.0]),
        (6, [2.0, -0.0]),
        (7, [0.0, 2.0]),
        (8, []),
    ]
    embeddings_df = embeddings(spark, invalid_rows + valid_rows)
    model = WhiteningModel.fit(embeddings_df, n_components=4)
    result = model.transform(embeddings_df).collect()
    assert (model.n, list(model.variances)) == (4, pytest.approx([1, 1]))
    assert [row.vec_id for row in result] == [vec_id for vec_id, _ in valid_rows]
    assert [np.linalg.norm(row.whitened) for row in result] == pytest.approx(
        [2**0.5] * 6
    )


@pytest.mark.parametrize(
    ("vectors", "deviations"),
    [([], []), ([[0.5, 0.5]] * 2, []), ([[3e38, 0.0], [-3e38, 0.0]], [None, None])],
)
def test_query_handles_zero_variance_and_int64_overflow(
    spark, tmp_path, vectors, deviations
):
    make_df(spark, TABLE_SCHEMAS["embeddings"], list(enumerate(vectors))).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert [
        row.deviation
        for row in queries.whitened_components(spark, str(tmp_path)).collect()
    ] == deviations
