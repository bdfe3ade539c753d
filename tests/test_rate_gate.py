"""Load checks that count dates by month, compared with plain counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from keelson.plans import rates as R
from tests.test_shuffles import plan

DAYS = [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 31), dt.date(2025, 2, 1), None]


@pytest.mark.parametrize("seed", range(4))
def test_replay_and_repeated_keys(spark, seed):
    dice = random.Random(seed)
    stored, applied = ([(dice.choice(["A", "B", None]), dice.choice(DAYS)) for _ in range(n)] for n in (12, 8))
    schema = "series_code string, data_referencia date"
    verdicts = R.key_checks(spark.createDataFrame(stored, schema), spark.createDataFrame(applied, schema), R.RATE_KEYS)
    observed = {row["check_name"]: row["observed"] for row in verdicts.collect()}
    held = Counter(stored)
    added = sum(1 - (0 if None in key else held[key]) for key in set(applied))
    assert observed == {"idempotent": added, "unique_key": len(stored) - len(held)}


def test_series_gate_counts_repeated_dates(spark):
    rows = [("A", DAYS[1]), ("A", DAYS[1]), ("A", DAYS[2]), ("A", None), ("A", None), ("B", DAYS[2]), ("B", DAYS[3])]
    schema = "series_code string, data_referencia date, valor_cambio double, is_carried_forward boolean"
    table = spark.createDataFrame([(s, d, 1.0, False) for s, d in rows], schema)
    verdicts = R.series_gate(table).where("check_name = 'unique_key'").collect()
    assert {row["series_code"]: row["observed"] for row in verdicts} == {"A": 2, "B": 0}


def test_single_dates_are_not_moved_for_the_gates(spark):
    table = spark.createDataFrame([], R.RATE_SCHEMA)
    for gate in (R.series_gate(table), R.key_checks(table, table, R.RATE_KEYS)):
        moved = [line for line in plan(gate).splitlines() if "Exchange hashpartitioning" in line]
        assert moved and not any("data_referencia" in line for line in moved)
