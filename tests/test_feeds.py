"""Feed parsing, the ordered load, the quarantine and the seven-check gate on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.plans import rates as R

LINES_SCHEMA = "batch_id bigint, series_code string, line_no int, line string"
BATCHES_SCHEMA = (
    "batch_id bigint, series_code string, file_name string, source_url string, landed_at timestamp, delivery_kind string"
)


def _lines(spark, files: dict[int, list[str]], series: str = "S1"):
    rows = [(b, series, i, text) for b, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _batches(spark, ids, series="S1", url="https://feeds.example/s1", start=dt.datetime(2025, 1, 1)):
    rows = [(b, series, f"f{b}.csv", url, start + dt.timedelta(days=i), "schedule") for i, b in enumerate(ids)]
    return spark.createDataFrame(rows, BATCHES_SCHEMA)


def _empty_prior(spark):
    return spark.createDataFrame([], R.RATE_SCHEMA)


def test_positional_parsing_handles_dirty_lines(spark):
    # Made-up feed text exercising every odd shape the parser must accept.
    files = {
        1: [
            "﻿observation_date,S1",
            "2025-01-02, 36.5 ",
            '2025-01-03,"1,234.5"',
            '2025-01-06,"12.5",P',
            "2025-01-07,1.5e+01\r",
            "2025-01-08,NaN",
            "2025-01-09,ND",
            "2025-01-10,#N/A",
            "2025-02-31,4.0",
            "2025/01/13,4.0",
            "13.01.2025,4.0",
            "",
            "\r",
            "2025-01-14",
            "2025-01-15,-4.2",
            "2025-01-16,0",
            "2025-01-17,1d",
            "2025-01-20,1e999",
            "# a long footer note, with a comma",
        ]
    }
    parsed = R.parse_lines(_lines(spark, files))
    got = {r["line_no"]: (r["obs_date"], r["obs_value"], r["data_referencia"], r["valor_cambio"]) for r in parsed.collect()}
    assert 0 not in got and 11 not in got and 12 not in got
    assert got[1][3] == 36.5 and got[1][1] == " 36.5 "
    assert got[2][1] == "1,234.5" and got[2][3] is None
    assert got[3][3] == 12.5
    assert got[4][3] == 15.0 and got[4][2] == dt.date(2025, 1, 7)
    assert got[5][3] is None and got[6][3] is None and got[7][3] is None
    assert got[8][2] is None and got[9][2] is None and got[10][2] is None
    assert got[13][1] is None and got[13][3] is None
    assert got[14][3] == -4.2 and got[15][3] == 0.0
    assert got[16][3] is None and got[17][3] is None
    assert got[18][2] is None
    assert len(got) == 16


def test_golden_feed_and_upsert(spark):
    batch1 = ["DATE,VALUE", "2024-12-30,50.0", "2024-12-31,52.0", "2025-01-01,.", "2025-01-02,", "2025-01-03,53.5", "2025-01-06,NaN"]
    batch2 = ["date,value,status", "2024-12-31,.,P", "2025-01-03,54.0,R", "2025-01-07,55.0,P"]
    lines = _lines(spark, {1: batch1, 2: batch2})
    batches = _batches(spark, [1, 2])
    parsed = R.parse_lines(lines)

    profile = {r["batch_id"]: (r["raw_rows"], r["gap_rows"], r["valid_rows"]) for r in R.file_gap_profile(parsed, batches).collect()}
    assert profile[1] == (6, 3, 3)

    classified = R.classify_lines(parsed, batches)
    only_first = R.apply_files(_empty_prior(spark), R.loaded_lines(classified.where("batch_id = 1")))
    assert {(r["data_referencia"].isoformat(), r["valor_cambio"]) for r in only_first.collect()} == {
        ("2024-12-30", 50.0),
        ("2024-12-31", 52.0),
        ("2025-01-03", 53.5),
    }
    table = R.apply_files(_empty_prior(spark), R.loaded_lines(classified))
    stored = {r["data_referencia"].isoformat(): r["valor_cambio"] for r in table.collect()}
    assert stored == {"2024-12-30": 50.0, "2024-12-31": 52.0, "2025-01-03": 54.0, "2025-01-07": 55.0}
    # Applying the second file on top of the first gives the same as both at once.
    again = R.apply_files(only_first, R.loaded_lines(classified.where("batch_id = 2")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))

    gate = {r["check_name"]: r["passed"] for r in R.bronze_gate(table, R.loaded_lines(classified)).collect()}
    assert len(gate) == 7 and all(gate.values()), gate


def test_quarantine_reasons_and_precedence(spark):
    lines = _lines(
        spark,
        {
            1: ["h", "2025-01-02,1.0", "2025-01-02,2.0", "2025-01-03,3.0", "2025-01-03,3.0", "bad,1.0", "2025-01-06,."],
            2: ["h", "2025-01-02,1.0"],
        },
    )
    batches = _batches(spark, [1]).unionByName(
        spark.createDataFrame([(2, "S1", "f2.csv", None, dt.datetime(2025, 2, 1), "manual")], BATCHES_SCHEMA)
    )
    q = {(r["batch_id"], r["line_no"]): r["reason"] for r in R.quarantine(R.classify_lines(R.parse_lines(lines), batches)).collect()}
    assert q == {
        (1, 1): "conflicting_values",
        (1, 2): "conflicting_values",
        (1, 5): "bad_date",
        (2, 1): "missing_source_url",
    }


def test_gap_never_deletes_and_later_file_wins(spark):
    prior = spark.createDataFrame(
        [("S1", dt.date(2025, 1, 2), 9.0, "fred", dt.datetime(2024, 1, 1), "u", "primario_oficial", False),
         ("S1", dt.date(2025, 1, 9), 7.0, "fred", dt.datetime(2024, 1, 1), "u", None, False)],
        R.RATE_SCHEMA,
    )
    lines = _lines(spark, {1: ["h", "2025-01-02,.", "2025-01-03,1.0"], 2: ["h", "2025-01-03,2.0"], 3: ["h", "2025-01-03,1.5"]})
    # File 3 landed before file 2 but carries a higher id: landing time decides.
    batches = spark.createDataFrame(
        [(1, "S1", "a", "u1", dt.datetime(2025, 1, 1), "schedule"),
         (2, "S1", "b", "u2", dt.datetime(2025, 1, 3), "schedule"),
         (3, "S1", "c", "u3", dt.datetime(2025, 1, 2), "schedule")],
        BATCHES_SCHEMA,
    )
    loaded = R.loaded_lines(R.classify_lines(R.parse_lines(lines), batches))
    table = {r["data_referencia"].isoformat(): (r["valor_cambio"], r["source_url"], r["trust_tier"]) for r in R.apply_files(prior, loaded).collect()}
    assert table == {
        "2025-01-02": (9.0, "u", "primario_oficial"),
        "2025-01-03": (2.0, "u2", "primario_oficial"),
        "2025-01-09": (7.0, "u", None),
    }
    log = sorted((r["batch_id"], r["old_value"], r["new_value"]) for r in R.revision_log(prior, loaded).collect())
    assert log == [(2, 1.5, 2.0), (3, 1.0, 1.5)]


@pytest.mark.parametrize(
    "values,passes",
    [([1.0, 99.9], True), ([1.0, 100.0], False), ([0.0, 5.0], False), ([], False)],
)
def test_spread_check_boundaries(spark, values, passes):
    from keelson.operators import quality as Q

    df = spark.createDataFrame([(v,) for v in values], "valor_cambio double")
    row = Q.run_gate(df, [Q.check_spread("valor_cambio", 100)]).first()
    assert row["passed"] is passes
    if not passes and (not values or min(values) <= 0):
        assert row["observed"] is None


def test_history_start_and_flag_checks(spark):
    from keelson.operators import quality as Q

    ok = spark.createDataFrame([(dt.date(2025, 1, 1), False), (dt.date(2025, 3, 1), None)], "d date, f boolean")
    late = spark.createDataFrame([(dt.date(2025, 1, 2), True)], "d date, f boolean")
    checks = [Q.check_history_start("d", "2025-01-01"), Q.check_flag_unset("f", "carry_forward_unset")]
    assert [r["passed"] for r in Q.run_gate(ok, checks).collect()] == [True, True]
    assert [r["passed"] for r in Q.run_gate(late, checks).collect()] == [False, False]
    empty = Q.run_gate(ok.limit(0), checks).collect()
    assert empty[0]["passed"] is False and empty[0]["observed"] is None
    assert empty[1]["passed"] is True


def test_series_duplicate_profile_counts_distinct_dates_exactly(spark):
    rows = [(1, i, "S1", dt.date(2025, 1, 1) + dt.timedelta(days=i % 5), 1.0) for i in range(40)]
    rows += [(2, i, "S2", dt.date(1999, 1, 1) + dt.timedelta(days=i * 40), 1.0) for i in range(300)]
    kept = spark.createDataFrame(rows, "batch_id bigint, line_no int, series_code string, data_referencia date, valor_cambio double")
    got = {r["series_code"]: (r["row_count"], r["distinct_dates_approx"]) for r in R.series_duplicate_profile(kept, exact=False).collect()}
    assert got == {"S1": (40, 5.0), "S2": (300, 300.0)}


def test_carry_forward_fills_unpublished_days_with_the_last_value(spark):
    lines = _lines(
        spark,
        {
            1: ["h", "2025-01-01,.", "2025-01-02,10.0", "2025-01-03,.", "2025-01-06,.", "2025-01-07,12.0", "2025-01-08,."],
            2: ["h", "2025-01-06,11.0"],
        },
    )
    batches = _batches(spark, [1, 2])
    classified = R.classify_lines(R.parse_lines(lines), batches)
    table = R.apply_files(_empty_prior(spark), R.loaded_lines(classified))
    out = {
        r["data_referencia"].isoformat(): (r["valor_cambio"], r["is_carried_forward"])
        for r in R.carry_forward_days(table, R.gap_days(classified)).collect()
    }
    assert out == {
        "2025-01-02": (10.0, False),
        "2025-01-03": (10.0, True),
        "2025-01-06": (11.0, False),
        "2025-01-07": (12.0, False),
        "2025-01-08": (12.0, True),
    }
