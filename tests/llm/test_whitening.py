"""Whitening against a plain computation. All vectors are made up for the tests."""

import numpy as np
import pytest

from tidewater.llm import whitening
from tidewater.llm.queries import whitened_embeddings


def test_components_match_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    x = np.random.default_rng(1).integers(-50, 50, (150, 5)) @ np.diag([9, 7, 5, 3, 1]) + 1_000_000
    x[100:] = x[0]
    rows = [(i % 140, row.tolist(), "clash") for i, row in enumerate(x)] + [(900, None, ""), (901, [], ""), (902, [1, 2], "")]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<long>, whitened string").repartition(3), components=4).collect()
    off = len(x) * x - x.sum(0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = off / len(x) @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    assert sorted((r.id, r.deviation) for r in got) == sorted((i % 140, int((row ** 2).sum())) for i, row in enumerate(off))
    assert {r.n for r in got} == {150} and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, variances[:0:-1] / variances.sum())
    assert np.allclose(sorted(np.abs([r.whitened for r in got]).tolist()), sorted(np.abs(want).tolist()))


@pytest.mark.parametrize("rows, sizes", [([], []), ([(1, None)], []), ([(1, [3, 4])], [0]), ([(1, [3, 4]), (1, [3, 4]), (2, [3, 5])], [1] * 3)])
def test_vectors_without_variance_have_no_components(spark, rows, sizes):
    got = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<long>"), components=9).collect()
    assert [len(r.whitened) for r in got] == sizes


def test_rows_with_a_missing_entry_are_left_out(spark, tmp_path):
    rows = [(1, [0.5, 0.0]), (2, [0.1, 0.3]), (3, [None, 0.3]), (4, [float("nan"), 0.3]), (5, [0.3, float("-inf")]), (6, None), (7, [0.2, 0.9])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in (1, 2, 7) for c in (1, 2)]
    assert abs(sum(r.explained for r in got) - 3) < 1e-9
