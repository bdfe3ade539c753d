"""Landed CSV files: loading a folder of them, and taking wrong ones back."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from keelson.plans.rate_jobs import load_rate_feed, rate_store
from keelson.plans.regime_studies import best_breaks

# Made-up files: folder names of series and file, when the file landed, and its text.
FILES = [
    ("AAA", 1, 100, "date,value\n2025-01-02,1.5\n2025-01-03,.\n"),
    ("AAA", 2, 300, "﻿day;x,y,z\r\n2025-01-02,2.5,P\r\n2025-01-06,\"1,000\"\r\n2025-01-07, 7 \r\n"),
    ("AAA", 10, 300, "\n2025-01-07,8\n\n2025-01-08,9"),
    ("%", 4, 200, "header only\n"),
    ("%", 5, 200, ""),
    ("%25%41", 6, 50, "date,value\n2025-02-31,1\n2025-02-03,3\n"),
    ("B %2F+é", 7, 50, "date,value\n2025-01-02,4\n"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    top = tmp_path_factory.mktemp("landed")
    for series, batch, landed, text in FILES:
        path = top / f"series_code={series}" / f"batch_id={batch}" / "rates.csv"
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())
        os.utime(path, (landed, landed + 0.25))
    return str(top)


def stored(table) -> dict:
    return {(row["series_code"], str(row["data_referencia"])): row["valor_cambio"] for row in table.collect()}


def test_best_breaks_equal_those_of_every_split_tried():
    draws = np.random.default_rng(3)
    for case in range(60):
        n, regimes, shortest = int(draws.integers(6, 16)), int(draws.integers(1, 4)), 2
        values = np.repeat(5.0, n) if case % 10 == 0 else draws.integers(0, 4, n).astype(float)
        splits = [[0, *inner, n] for inner in itertools.combinations(range(1, n), regimes - 1)]
        splits = [x for x in splits if min(np.diff(x)) >= shortest]
        costs = [sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(x, x[1:])) for x in splits]
        near = min(costs) + 1e-9 * ((values - values.mean()) ** 2).sum() + 1e-20
        assert best_breaks(values, regimes, shortest) == next(x for x, cost in zip(splits, costs) if cost < near)
