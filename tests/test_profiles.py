"""Estimated duplication profiles against exact counts."""

from __future__ import annotations

import pytest

from keelson.plans import panel_jobs
from tests.compare import duckdb_rows

EXACT_PANEL_KEYS_SQL = "SELECT count(*), count(DISTINCT (period, country_id)) FROM production_raw"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_panel_key_estimate_is_within_five_percent(spark, tables_root, scale):
    tables_dir = f"{tables_root}/{scale}"
    row = panel_jobs.approx_panel_duplicate_profile(spark, tables_dir).first()
    _, [(rows, keys)] = duckdb_rows(tables_dir, EXACT_PANEL_KEYS_SQL)
    assert row["row_count"] == rows
    assert abs(row["distinct_keys_approx"] - keys) <= 0.05 * keys
    if keys <= 1000:
        assert row["distinct_keys_approx"] == keys
    assert abs(row["ratio_approx"] - rows / row["distinct_keys_approx"]) < 1e-12


def test_small_key_sets_are_counted_exactly(spark):
    import os
    import tempfile

    from keelson.plans import panel as P

    # Made-up landed rows: 100 distinct keys, some repeated, one NULL key.
    rows = [(f"2020-{m:02d}", f"P{p}", "n", "1", "TBPD", "t", "s") for m in range(1, 11) for p in range(10)]
    rows += rows[:7] + [(None, "P0", "n", "1", "TBPD", "t", "s")]
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in P.RAW_COLUMNS)).write.parquet(
        os.path.join(folder, "production_raw.parquet")
    )
    row = panel_jobs.approx_panel_duplicate_profile(spark, folder).first()
    assert (row["row_count"], row["distinct_keys_approx"]) == (108, 101.0)
