import numpy as np

from loanlens.llm import whitening


def whiten(spark, vectors, kind, components=4):
    rows = spark.createDataFrame([(i % 5, v, "own") for i, v in enumerate(vectors)], f"vec_id long, v array<{kind}>, whitened string")
    usable = whitening.usable_vectors(rows, "v")
    fit = whitening.fit_whitening(usable, "v", components)
    out = whitening.apply_whitening(usable, fit, "v")
    assert out.columns == ["vec_id", "v", "whitened"]
    return fit, out.collect()


def test_equals_a_local_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(1500, 6)) * [1, 30, 2, 9, 5, 3] @ rng.normal(size=(6, 6)) + 1e5).round().astype(int).tolist()
    vectors += vectors[:700] * 2  # copies don't weigh more
    fit, rows = whiten(spark, vectors, "bigint")
    distinct = np.unique(np.array(vectors), axis=0)
    mean = distinct.mean(0)
    variance, axes = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / len(distinct))
    wanted = (np.array([r.v for r in rows]) - mean) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    got = np.array([r.whitened for r in rows])
    assert fit.n == len(distinct) and list(fit.sums) == distinct.sum(0).tolist() and len(rows) == len(vectors)
    assert np.allclose(got * np.sign((got * wanted).sum(0)), wanted, atol=1e-8)
    assert np.allclose(fit.explained, variance[::-1][:4] / variance.sum()) and fit.error < 1e-9


def test_unusable_vectors_go_and_flat_directions_give_no_component(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.5, 2.0, 7.0], [3.5, 1.0, 7.0], [0.5, 0.0, 7.0], [1.5, 2.0, 7.0]]
    fit, rows = whiten(spark, [*good, None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [1.0, -inf, 1.0], [1.0, 2.0]], "float")
    assert (fit.n, len(fit.explained), len(rows)) == (3, 2, 4)
    assert rows[0].whitened == next(r.whitened for r in rows[1:] if r.v == rows[0].v)
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        fit, rows = whiten(spark, vectors, "double")
        assert fit.explained == () and all(r.whitened == [] for r in rows) and len(rows) == sum(v is not None for v in vectors)


def test_registered_columns_match_their_exact_values(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 20))
    data = [(i, v) for i, v in enumerate(vectors.tolist())] + [(900, vectors[0].tolist()), (901, None)]
    spark.createDataFrame(data, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    far = ((300 * x - x.sum(0)) ** 2).sum(1)
    assert len(rows) == 301 * 16 and {r.component for r in rows} == set(range(1, 17))
    assert all(r.n == 300 and r.deviation == far[r.vec_id % 900] and r.identity_error < 1e-9 for r in rows)
