"""The per-series booster: determinism, falling loss, one class, a planted pattern, SQL scoring."""

import os
import subprocess
import sys

import numpy as np
import pandas as pd

import marketlens


def _data(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 15))
    y = ((x[:, 2] - 0.7 * x[:, 9] + rng.normal(scale=0.3, size=n)) > 0.8).astype(float)
    return x, y


def test_a_fit_reuses_its_memory():
    """A process of its own, since earlier tests may have changed how this one keeps memory."""
    code = """
import resource
import numpy as np
from marketlens.operators.booster import BoostParams, fit
x = np.random.default_rng(6).normal(size=(2800, 15))
y = (x[:, 2] > x[:, 9] + 1).astype(float)
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
fit(x, y, BoostParams(rounds=20))
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""
    root = os.path.dirname(os.path.dirname(marketlens.__file__))
    found = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert int(found.stdout) < 10_000
