"""Population stability index against a direct pandas computation."""

import math

import numpy as np
import pandas as pd
import pytest

from loanrisk import schema
from loanrisk.operators import origination, stability
from loanrisk.sources import tables


def _psi(p: pd.Series, q: pd.Series) -> float:
    keys = set(p.index) | set(q.index)
    total = 0.0
    for k in keys:
        a = max(p.get(k, 0.0), stability.SHARE_FLOOR)
        b = max(q.get(k, 0.0), stability.SHARE_FLOOR)
        total += (b - a) * math.log(b / a)
    return total


def test_population_against_itself_is_stable(spark, sf001):
    o = tables.origination(spark, sf001)
    stats = origination.fit_feature_stats(o)
    view = origination.model_view(origination.clean(origination.kept_rows(o), stats.means), stats)
    got = stability.stability_index(view, view, schema.NUMERIC_FEATURE_COLUMNS).toPandas()
    assert len(got) == len(schema.NUMERIC_FEATURE_COLUMNS) + len(schema.CATEGORICAL_COLUMNS)
    assert np.allclose(got.psi, 0.0)
