"""Panel cleaning on small built rows: the golden panel, year over year, linear fill, gates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators import quality as Q
from keelson.operators.profiles import imputation_rate, regime_summary
from keelson.plans import panel as P

RAW_SCHEMA = ", ".join(f"{c} string" for c in P.RAW_COLUMNS)
RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# (country, period, value, unit): a golden panel made up for the test, with gaps
# at both edges, a run of two gaps, an absent month, a zero base, a second unit
# and every break.
GOLDEN = [
    ("VEN", "2018-10", None, "TBPD"),
    ("VEN", "2018-11", "1000", "TBPD"),
    ("VEN", "2018-12", None, "TBPD"),
    ("VEN", "2019-01", None, "TBPD"),
    ("VEN", "2019-02", "700", "TBPD"),
    ("VEN", "2019-03", "0", "TBPD"),
    ("VEN", "2019-04", "500000", "BPD"),
    ("VEN", "2019-06", "600", "TBPD"),
    ("VEN", "2019-07", None, "TBPD"),
    ("BRA", "2025-12", "100", "TBPD"),
    ("BRA", "2026-01", None, "TBPD"),
    ("BRA", "2026-02", "300", "TBPD"),
    ("BRA", "2026-03", "150", "TBPD"),
]

# country, period -> bpd, filled, interpolated, MoM, MoM %, regime, break
EXPECTED = {
    ("VEN", "2018-10"): (None, None, False, None, None, "PRE_SANCTIONS", False),
    ("VEN", "2018-11"): (1000000.0, 1000000.0, False, None, None, "PRE_SANCTIONS", False),
    ("VEN", "2018-12"): (None, 850000.0, True, None, None, "PRE_SANCTIONS", False),
    ("VEN", "2019-01"): (None, 850000.0, True, None, None, "POST_SANCTIONS", True),
    ("VEN", "2019-02"): (700000.0, 700000.0, False, None, None, "POST_SANCTIONS", False),
    ("VEN", "2019-03"): (0.0, 0.0, False, -700000.0, -100.0, "POST_SANCTIONS", False),
    ("VEN", "2019-04"): (500000.0, 500000.0, False, 500000.0, None, "POST_SANCTIONS", False),
    ("VEN", "2019-06"): (600000.0, 600000.0, False, 100000.0, 20.0, "POST_SANCTIONS", False),
    ("VEN", "2019-07"): (None, None, False, None, None, "POST_SANCTIONS", False),
    ("BRA", "2025-12"): (100000.0, 100000.0, False, None, None, "POST_SANCTIONS", False),
    ("BRA", "2026-01"): (None, 200000.0, True, None, None, "POST_MADURO", True),
    ("BRA", "2026-02"): (300000.0, 300000.0, False, None, None, "POST_MADURO", False),
    ("BRA", "2026-03"): (150000.0, 150000.0, False, -150000.0, -50.0, "POST_HORMUZ", True),
}


def _raw(spark, rows):
    return spark.createDataFrame(
        [(p, c, c.lower(), v, u, "2026-01-01 00:00:00", "energy_stats_api") for c, p, v, u in rows], RAW_SCHEMA
    )


def _clean(spark, rows):
    return P.transform(P.accepted(P.split_keys(_raw(spark, rows))), RUN)


def test_golden_panel(spark):
    out = _clean(spark, GOLDEN)
    assert out.columns == P.PANEL_COLUMNS
    got = {
        (r["country_id"], r["period"]): (
            r["production_bpd"],
            r["production_bpd_filled"],
            r["is_interpolated"],
            r["mom_change_bpd"],
            None if r["mom_change_pct"] is None else round(r["mom_change_pct"], 9),
            r["structural_break_flag"],
            r["is_structural_break"],
        )
        for r in out.collect()
    }
    assert got == EXPECTED
    rows = out.collect()
    assert all(r["yoy_change_pct"] is None for r in rows)
    assert all(r["silver_timestamp"] == "2026-01-01T00:00:00.000000" for r in rows)
    for r in rows:
        if r["production_bpd"] is not None:
            assert r["production_tbpd"] == r["production_bpd"] / 1000

    ven = out.where(F.col("country_id") == "VEN")
    summary = {r[0]: (r[1], r[2]) for r in regime_summary(ven, "structural_break_flag", "production_bpd_filled").collect()}
    assert summary == {"POST_SANCTIONS": (530000.0, 6), "PRE_SANCTIONS": (925000.0, 3)}
    rate = imputation_rate(ven, "is_interpolated").first()
    assert (rate["imputed"], rate["total"]) == (2, 9)

    gate = {r["check_name"]: r["passed"] for r in Q.run_gate(out, P.silver_checks()).collect()}
    assert len(gate) == 12
    assert {k for k, v in gate.items() if not v} == {"min_rows", "mom_fill_rate", "yoy_fill_rate"}


def test_year_over_year_counts_rows_not_months(spark):
    months = [f"{2020 + (i // 12)}-{i % 12 + 1:02d}" for i in range(14)]
    rows = [("X", m, str(100 + 10 * i), "BPD") for i, m in enumerate(months)]
    full = {r["period"]: r["yoy_change_pct"] for r in _clean(spark, rows).collect()}
    assert full["2021-01"] == 120.0
    assert abs(full["2021-02"] - 109.0909090909) < 1e-9
    assert all(full[m] is None for m in months[:12])
    gap = {r["period"]: r["yoy_change_pct"] for r in _clean(spark, [r for r in rows if r[1] != "2020-06"]).collect()}
    assert gap["2021-01"] is None and gap["2021-02"] == 130.0


def test_linear_fill_and_calendar_changes(spark):
    rows = [("X", "2020-01", "1000", "TBPD"), ("X", "2020-02", None, "TBPD"), ("X", "2020-03", None, "TBPD"),
            ("X", "2020-04", "700", "TBPD"), ("X", "2020-06", "800", "TBPD")]
    acc = P.accepted(P.split_keys(_raw(spark, rows)))
    lin = {r["period"]: r["production_bpd_linear"] for r in P.fill_linear_rows(acc).collect()}
    assert lin == {"2020-01": 1e6, "2020-02": 9e5, "2020-03": 8e5, "2020-04": 7e5, "2020-06": 8e5}
    cal = {r["period"]: (r["mom_calendar_bpd"], r["yoy_calendar_pct"]) for r in P.calendar_changes(acc).collect()}
    assert cal["2020-06"] == (None, None)
    assert cal["2020-04"] == (None, None)
    spine = P.month_spine_rows(acc, "2020-01", "2020-06").collect()
    assert len(spine) == 6
    assert {r["period"] for r in spine if not r["present"]} == {"2020-05"}


def test_key_rejects_and_exact_text(spark):
    rows = [
        ("VEN", "2020-01", "1", "TBPD"),
        ("VEN", "2020-01", "1", "TBPD"),  # identical copy: counts once
        ("VEN", "2020-02", "1", "TBPD"),
        ("VEN", "2020-02", "2", "TBPD"),  # same key, different value: both rejected
        ("VEN ", "2020-02", "3", "TBPD"),  # trailing blank: a producer of its own
        ("ven", "2020-02", "3", "tbpd"),
    ]
    raw = _raw(spark, rows).unionByName(
        spark.createDataFrame([(None, "VEN", "x", "1", "TBPD", "t", "s")], RAW_SCHEMA)
    )
    status = sorted(
        ((r["country_id"], r["period"] or "", r["value"], r["status"]) for r in P.split_keys(raw).collect())
    )
    assert status == [
        ("VEN", "", "1", "null_key"),
        ("VEN", "2020-01", "1", "accepted"),
        ("VEN", "2020-02", "1", "repeated_key"),
        ("VEN", "2020-02", "2", "repeated_key"),
        ("VEN ", "2020-02", "3", "accepted"),
        ("ven", "2020-02", "3", "accepted"),
    ]
    units = {r["country_id"]: r["production_bpd"] for r in _clean(spark, rows[4:]).collect()}
    assert units == {"VEN ": 3000.0, "ven": 3.0}


def test_bounds_regimes_and_fill_rate_boundaries(spark):
    def gate(rows, checks):
        df = spark.createDataFrame(rows, "period string, production_bpd double, structural_break_flag string, mom_change_pct double")
        return [r["passed"] for r in Q.run_gate(df, checks).collect()]

    bounds = [Q.check_min_at_least("production_bpd", 0, "bpd_min"), Q.check_max_at_most("production_bpd", 20_000_000, "bpd_max")]
    assert gate([("2020-01", 0.0, "A", None), ("2020-02", 20_000_000.0, "A", None)], bounds) == [True, True]
    assert gate([("2020-01", -1.0, "A", None), ("2020-02", 20_000_001.0, "A", None)], bounds) == [False, False]
    assert gate([("2020-01", None, "A", None)], bounds) == [False, False]

    regimes = [Q.check_expected_labels("structural_break_flag", "period", P.PanelConfig().regimes)]
    assert gate([("2018-01", 1.0, "PRE_SANCTIONS", None), ("2025-12", 1.0, "POST_SANCTIONS", None)], regimes) == [True]
    assert gate([("2018-01", 1.0, "PRE_SANCTIONS", None), ("2026-03", 1.0, "POST_SANCTIONS", None)], regimes) == [False]

    fill = [Q.check_fill_rate("mom_change_pct", 0.8, "mom_fill_rate")]
    eight = [("p", 1.0, "A", 1.0)] * 8 + [("p", 1.0, "A", None)] * 2
    seven = [("p", 1.0, "A", 1.0)] * 7 + [("p", 1.0, "A", None)] * 3
    assert gate(eight, fill) == [True] and gate(seven, fill) == [False]
    assert gate([], fill) == [False]


def test_bronze_landing_keeps_the_latest_version_of_each_key(spark):
    # Made-up landed rows: a copy, a re-sent revision in the other time format, a NULL key.
    rows = [
        ("2020-01", "VEN", "v", "100", "TBPD", "2026-01-01T00:00:00.000000", "energy_stats_api"),
        ("2020-01", "VEN", "v", "100", "TBPD", "2026-01-01T00:00:00.000000", "energy_stats_api"),
        ("2020-01", "VEN", "v", "120", "TBPD", "2026-02-01 00:00:00", "manual_upload"),
        ("2020-02", "VEN", "v", "n/a", "TBPD", "2026-01-01T00:00:00.000000", "energy_stats_api"),
        (None, "VEN", "v", "1", "TBPD", "2026-01-01 00:00:00", "energy_stats_api"),
        ("2020-03", "VEN", "v", "1", "TBPD", "yesterday", "energy_stats_api"),
    ]
    landed, rejected = P.land_panel(spark.createDataFrame(rows, RAW_SCHEMA))
    got = sorted((r["period"], r["value"], r["source"]) for r in landed.collect())
    assert got == [("2020-01", "120", "manual_upload"), ("2020-02", "n/a", "energy_stats_api")]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_ingestion_timestamp", "null_key"]


def test_gold_layer_needs_an_approved_table(spark):
    import pytest

    from keelson.plans import gold

    months = [f"{y}-{m:02d}" for y in (2018, 2019) for m in range(1, 13)]
    rows = [("A", m, str(100 + i), "TBPD") for i, m in enumerate(months)]
    rows += [("B", m, "300", "TBPD") for m in months]
    silver = _clean(spark, rows)
    # Too few rows for the gate: nothing is built.
    with pytest.raises(Q.GateFailure):
        gold.build_gold(silver)
    lenient = P.PanelConfig(min_rows=1, mom_min_share=0.5, yoy_min_share=0.4)
    out = {(r["country_id"], r["year"]): r for r in gold.build_gold(silver, lenient).collect()}
    a17, a18, b18 = out[("A", 2018)], out[("A", 2019)], out[("B", 2019)]
    assert a17["months"] == 12 and a17["annual_change_pct"] is None
    assert a17["mean_bpd"] == 105500.0 and a18["mean_bpd"] == 117500.0
    assert abs(a18["annual_change_pct"] - (117500.0 - 105500.0) / 105500.0 * 100) < 1e-9
    assert abs(a18["share_of_year_pct"] + b18["share_of_year_pct"] - 100.0) < 1e-9
