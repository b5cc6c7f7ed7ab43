"""Snapshot, rule, cooldown and label jobs against their DuckDB statements."""

import os

import pytest

from marketlens.plans import scan
from tests.oracle import connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, connect(path)


def test_market_scan_shape_and_gates(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    v = scan.market_scan_verdicts(spark, path).toPandas()
    assert list(v.columns) == scan.VERDICT_COLUMNS
    assert v[["symbol", "market"]].drop_duplicates().shape[0] == len(v) > 0
    # no confidence unless liquid and allowed; a side needs a confidence; text only with a side
    assert v[~(v.liquid & v.allowed)].proba.isna().all()
    assert v[v.side.notna()].proba.notna().all()
    assert (v.message.notna() == v.side.notna()).all()
    assert v.proba.dropna().between(0, 1).all()
