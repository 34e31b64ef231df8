"""Whitening against a plain eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from murmur.llm import whitening


def _vectors(spark, rows, kind="double"):
    return spark.createDataFrame([(row.tolist(),) for row in rows], f"x array<{kind}>")


def test_components_span_many_orders_of_variance(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 5)) * [1, 1e-3, 1e3, 1e-5, 30] @ np.linalg.qr(rng.normal(size=(5, 5)))[0]
    found = whitening.fitted(_vectors(spark, rows), 16)
    expected = np.linalg.svd(rows - rows.mean(axis=0))[1] ** 2 / 300
    assert found.variances == pytest.approx(expected, rel=1e-6) and found.identity_error < 1e-6
    assert found.explained.sum() == pytest.approx(1)


def test_directions_without_variance_give_no_component(spark):
    rows = np.random.default_rng(2).integers(-50, 50, size=(200, 6))
    rows[:, 3], rows[:, 5] = 7, 2 * rows[:, 0]
    assert len(whitening.fitted(_vectors(spark, rows, "bigint"), 16).variances) == 4
    assert len(whitening.fitted(_vectors(spark, rows[:1].repeat(3, axis=0), "bigint"), 16).variances) == 0
    assert whitening.fitted(_vectors(spark, rows[:0], "bigint"), 16) is None


def test_embeddings_with_odd_rows(spark, scratch_dir):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(100)]
    rows += [(100, rows[0][1]), (100, rows[0][1]), (101, None), (102, [1.0] * 7 + [None]), (103, [float("nan")] * 8), (104, [float("inf")] * 8),
             (105, []), (106, [1.0, 2.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, scratch_dir, components=3).toPandas()
    assert len(found) == 102 * 3 and set(found.vec_id) == set(range(101))
    x = np.floor(64 * np.array([r[1] for r in rows[:100]], dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    one = found[found.vec_id < 100].sort_values(["component", "vec_id"])
    expected = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.abs(one.whitened.to_numpy().reshape(3, 100).T) == pytest.approx(np.abs(expected), abs=1e-8)
    assert (one.deviation.to_numpy()[:100] == ((n * x - sums) ** 2).sum(axis=1)).all() and set(found.n) == {100}
    assert one.explained.to_numpy()[::100] == pytest.approx(variances[::-1][:3] / variances.sum()) and found.identity_error.max() < 1e-9


def test_no_embeddings(spark, scratch_dir):
    spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, scratch_dir).count() == 0
