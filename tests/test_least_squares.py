import numpy as np
import pytest
from numpy.testing import assert_allclose

from areacast.models import selection
from areacast.models.design import BLOCKS, DESIGN_COLUMNS, Areas, LocalTrainingSet
from areacast.models.least_squares import least_norm, least_norm_by_last_column


@pytest.mark.parametrize("rows, shared", [(20, 0), (20, 5), (3, 5)])
def test_incremental_column_update_matches_full_refit(rows, shared):
    rng = np.random.default_rng(0)
    shared_cols = rng.normal(size=(rows, shared))
    target = rng.normal(size=(rows, 1))
    candidate_cols = [rng.normal(size=rows), np.zeros(rows), shared_cols.sum(axis=1)]
    designs = np.array([np.column_stack([shared_cols, col]) for col in candidate_cols])
    expected = least_norm(designs, target, rows)
    assert_allclose(
        least_norm_by_last_column(designs, target, rows), expected, atol=1e-12
    )


def test_forward_selection_matches_full_refit_with_bounded_svd_count(monkeypatch):
    values = np.random.default_rng(0).normal(size=(90, len(DESIGN_COLUMNS)))
    train = LocalTrainingSet(
        Areas(np.arange(90) // 9, 2013 + np.arange(90) % 9, values)
    )
    svd_counts, original_svd = [], np.linalg.svd

    def svd_spy(matrices, **kwargs):
        svd_counts.append(np.prod(matrices.shape[:-2]))
        return original_svd(matrices, **kwargs)

    monkeypatch.setattr(np.linalg, "svd", svd_spy)
    steps = selection.select_forward(train)
    assert sum(svd_counts) <= 3 * BLOCKS * len(steps)
    monkeypatch.setattr(selection, "least_norm_by_last_column", least_norm)
    assert steps == selection.select_forward(train)
