"""Codes of one series are found by their values."""

from __future__ import annotations

from datetime import date, timedelta

from keelson.plans import series_identity
from keelson.plans.series_identity import find_renamed_series
from keelson.sources.tables import stage

SCHEMA = "series_code string, data_referencia date, valor_cambio double"


def days(code: str, first: int, last: int, value=float) -> list[tuple]:
    return [(code, date(2024, 1, 1) + timedelta(k), float(value(k))) for k in range(first, last)]


def test_codes_match_by_shared_dates_and_equal_values(spark):
    rows = [
        *days("A", 0, 50),
        *days("B", 40, 90),  # shares ten dates with A, all equal
        *days("C", 81, 120),  # shares nine with B
        *days("D", 0, 20, lambda k: k + (k == 3)),  # 19 of 20 equal to A's: just enough
        *days("E", 0, 40, lambda k: k + 0.5 * (k % 13 == 0)),  # 36 of 40 equal to A's
        (None, date(2024, 1, 1), 0.0), ("F", None, 1.0), ("F", date(2024, 1, 1), None),
        *days("A", 0, 5),  # repeated rows count once
    ]
    found = {(r.old_code, r.new_code): r for r in find_renamed_series(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {("A", "B"), ("D", "A")}
    pair = found["A", "B"]
    assert (pair.shared_dates, pair.equal_dates, pair.old_last_date, pair.new_first_date) == (10, 10, date(2024, 2, 19), date(2024, 2, 10))
    assert (found["D", "A"].shared_dates, found["D", "A"].equal_dates) == (20, 19)


def test_ties_go_to_the_code_that_begins_first_then_to_the_lesser_text(spark):
    rows = [*days("b", 5, 30), *days("a", 5, 30), *days("z", 0, 30)]
    found = {(r.old_code, r.new_code) for r in find_renamed_series(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("a", "b"), ("z", "a"), ("z", "b")}
    assert find_renamed_series(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_with_one_history_are_compared_once(spark, monkeypatch):
    copies = [row for k in range(40) for row in days(f"c{k:02d}", 0, 30)]
    rows = [*copies, *days("d", 15, 45), *days("e", 0, 9), *days("f", 0, 9)]
    staged = []
    monkeypatch.setattr(series_identity, "stage", lambda df, path: staged.append(stage(df, path)) or staged[-1])
    found = find_renamed_series(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({(r.old_code, r.new_code) for r in found}) == 40 * 39 // 2 + 40
    assert all(r.old_code < r.new_code for r in found)
    assert {(r.shared_dates, r.equal_dates) for r in found if r.new_code != "d"} == {(30, 30)}
    assert {(r.shared_dates, r.equal_dates) for r in found if r.new_code == "d"} == {(15, 15)}
    assert staged[0].count() == 3
