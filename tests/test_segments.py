"""Window operators in segments give what they give over whole histories."""

from __future__ import annotations

import random

from keelson.operators import windows as W
from keelson.operators.segments import series_changes


def test_segments_change_nothing(spark):
    pick = random.Random(8)
    # One history much longer than the others, long runs of gaps, a negative and a zero value.
    lengths = {"long": 900, "short": 5, "one": 1, "empty": 40, None: 30}
    rows = [
        (entity, at, None if entity == "empty" or at % 170 > 60 or pick.random() < 0.3 else float(pick.randint(-1, 50)))
        for entity, n in lengths.items()
        for at in range(n)
    ]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "entity string, at int, value double")
    whole = W.period_change(df, "value", "entity", "at")
    whole = W.yoy_change_pct(W.period_change_pct(whole, "value", "entity", "at"), "value", "entity", "at")
    whole = W.flag_imputed(W.fill_midpoint(whole, "value", "entity", "at"), "value", "filled")
    expected = sorted(map(tuple, whole.collect()), key=str)
    for partitions in ("3", "150"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            assert sorted(map(tuple, series_changes(df, "value", "entity", "at").collect()), key=str) == expected
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert series_changes(df.limit(0), "value", "entity", "at").count() == 0
