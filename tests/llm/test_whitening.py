import numpy as np
import pytest

from pixflat.llm import whitening as W


def direct_components(x, k):
    """Eigenvalues and whitened rows by a dense eigensolver."""
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return values, centred @ vectors / np.sqrt(values)


SHAPES = {
    "isotropic": lambda g: g.normal(size=(2000, 40)),
    "steep": lambda g: g.normal(size=(500, 20)) * np.geomspace(1, 1e-5, 20),
    "fewer rows than dimensions": lambda g: g.normal(size=(9, 20)),
    "constant dimensions": lambda g: np.hstack([g.normal(size=(100, 6)), np.ones((100, 3))]),
    "equal eigenvalues": lambda g: np.vstack([np.eye(8), -np.eye(8)]) * 3,
    "copied dimensions": lambda g: np.repeat(g.normal(size=(100, 5)), 2, axis=1),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_directions_whiten(shape):
    x = SHAPES[shape](np.random.default_rng(5))
    centred = x - x.mean(0)
    triangle = np.linalg.qr(np.vstack([np.zeros((x.shape[1],) * 2), centred]), mode="r")
    values, directions = W.principal_directions(triangle, 32)
    assert values / len(x) == pytest.approx(direct_components(x, len(values))[0], rel=1e-9)
    rank = np.linalg.matrix_rank(centred, tol=1e-9)
    assert len(values) == min(rank, 32)
    white = centred @ directions / np.sqrt(values / len(x))
    assert white.T @ white / len(x) == pytest.approx(np.eye(len(values)), abs=1e-9)


def test_whitened_rows_match_a_direct_computation(spark):
    """Rows, invented for the test, include nulls, non-finite entries, repeats and another length."""
    g = np.random.default_rng(1)
    good = [(i, [float(np.float32(c)) for c in g.normal(size=6)], "label") for i in range(200)]
    good.append(good[7])
    odd = [(900, None, "a"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "b"), (902, [float("nan")] * 6, "c"), (903, [float("inf")] * 6, "d"), (904, [1.0], "e"), (905, [], "f")]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, x string").repartition(5)
    vectors = W.fixed_point(table, "embedding", 64, 1_000_000)
    model = W.fit_whitening(vectors, components=4)
    rows = W.whiten(vectors, model).toPandas()

    x = np.floor(64 * np.array([v for _, v, _ in good])).astype(int) + 1_000_000
    values, white = direct_components(x.astype(float), 4)
    assert model.n == 201 and model.identity_error < 1e-9
    assert len(rows) == 4 * 201
    ids = [i for i, _, _ in good]
    got = rows.groupby(["vec_id", "component"]).whitened.first().unstack().loc[ids].to_numpy()
    assert np.abs(got) == pytest.approx(np.abs(white), abs=1e-6)
    exact = {i: int(((len(x) * v - x.sum(0)) ** 2).sum()) for i, v in zip(ids, x)}
    assert {(r.vec_id, r.deviation) for r in rows.itertuples()} == set(exact.items())
    share = values / np.var(x, axis=0).sum()
    assert sorted(set(rows.explained), reverse=True) == pytest.approx(share, rel=1e-9)


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([], "vec_id long, x array<bigint>")
    assert W.fit_whitening(empty) is None
    assert W.whiten(empty, None).count() == 0
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<bigint>")
    assert W.whiten(same, W.fit_whitening(same)).count() == 0


def test_distances_beyond_64_bits_are_null(spark):
    far = spark.createDataFrame([(1, [2**40, 0]), (2, [0, 1]), (3, [0, 0])], "vec_id long, x array<bigint>")
    rows = W.whiten(far, W.fit_whitening(far)).where("component = 1").collect()
    assert {r.vec_id: r.deviation for r in rows} == {1: None, 2: None, 3: None}
