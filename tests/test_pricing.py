"""Complete weather, quotes, ranges and product models against SQL and plain pandas and NumPy versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cabcast.config import CATEGORICAL, NUMERIC
from cabcast.operators.regression import model_input_frame
from cabcast.plans import history, modeling
from tests.oracle import assert_same


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def fitted(train: pd.DataFrame):
    """A function that predicts with the default model fitted on `train`, from the dense design."""
    numeric = [c for c in NUMERIC if train[c].max() - train[c].min() > 1e-9]
    levels = [(c, v) for c in CATEGORICAL for v in train[c].dropna().unique()]

    def design(rows):
        return np.column_stack([np.ones(len(rows)), *[(rows[c] - train[c].mean()) / train[c].std(ddof=0) for c in numeric],
                                *[(rows[c] == v).astype(float) for c, v in levels]])

    x, penalty = design(train), modeling.FIT_ALPHA * len(train) * np.eye(1 + len(numeric) + len(levels))
    penalty[0, 0] = 0
    w = np.linalg.lstsq(x.T @ x + penalty, x.T @ train["price"], rcond=None)[0]
    return lambda rows: design(rows) @ w


def test_trials_needed_match_sql(spark, tables):
    assert_same(history.trials_needed(spark, tables), tables, history.TRIALS_NEEDED_SQL)
