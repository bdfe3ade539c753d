"""Rates and production compared within regimes."""

from __future__ import annotations

from keelson.plans.regime_studies import changes_together


def test_changes_that_never_vary_have_no_correlation(spark):
    months = [f"2025-{m:02d}" for m in range(1, 5)]
    rates = [(code, m, x, "R") for code, values in {"flat": [0.0] * 4, "up": [1.0, 2.0, 3.0, 4.0]}.items() for m, x in zip(months, values)]
    rates = spark.createDataFrame(rates, "series_code string, period string, mom_change_pct double, structural_break_flag string")
    grown = spark.createDataFrame(list(zip(months, [2.0, 4.0, 6.0, 8.0])), "period string, mom_change_pct double")
    found = {r.series_code: (r.months, r.correlation) for r in changes_together(rates, grown).collect()}
    assert found["flat"] == (4, None)
    assert found["up"][0] == 4 and abs(found["up"][1] - 1) < 1e-12
    steady = grown.selectExpr("period", "5.0D AS mom_change_pct")
    assert {r.correlation for r in changes_together(rates, steady).collect()} == {None}
