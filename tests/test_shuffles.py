"""How often large tables move between tasks, read from the plans, and what is written on the way."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from pathlib import Path

from keelson.plans import rates as R
from keelson.plans.rate_history import history_gaps, value_history
from keelson.plans.rate_jobs import rate_store
from keelson.sources import tables
from keelson.sources.tables import new_run_dir, read_input, spread_by

LINES = "batch_id long, series_code string, line_no int, line string"
FILES = "batch_id long, series_code string, landed_at timestamp, source_url string"


def plan(rows) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        rows.explain()
    return text.getvalue()


def shuffles(rows) -> int:
    return plan(rows).count("Exchange hashpartitioning")


def test_more_rows_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    assert spread_by(spark.range(1000), ["id"]).rdd.getNumPartitions() == 100


def test_tasks_that_each_have_enough_rows_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        assert spread_by(spark.range(1000), ["id"]).rdd.getNumPartitions() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_the_past_of_a_rate_is_brought_together_once(spark, sf0001):
    prior = read_input(spark, sf0001, "rate_bronze_prior")
    loaded = prior.withColumns({"batch_id": prior.valor_cambio.cast("long"), "landed_at": prior.ingestion_timestamp})
    assert shuffles(R.revision_log(prior, loaded)) == 1
    assert shuffles(value_history(loaded)) == 1


def test_more_history_is_searched_for_gaps_in_more_tasks(spark, sf0001, monkeypatch):
    stored = read_input(spark, sf0001, "rate_bronze_prior")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", stored.count() // 20)
    gaps = history_gaps(stored, stored.limit(0))
    assert shuffles(gaps) == 1
    assert gaps.rdd.getNumPartitions() >= 20


def test_a_replay_reads_the_files_once_and_counts_as_an_upsert_does(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    row = ("s", noon, "u", "t", False)
    day = [dt.date(2025, 1, d) for d in range(1, 5)]
    stored = [("A", day[0], 1.0, *row), ("A", day[1], 1.0, *row), ("A", day[1], 2.0, *row), ("A", day[3], 2.0, *row), ("A", day[3], 3.0, *row)]
    table = spark.createDataFrame(stored, R.RATE_SCHEMA)
    lines = spark.createDataFrame([(1, "A", 1, "2025-01-01,5"), (1, "A", 2, "2025-01-02,5"), (1, "A", 3, "2025-01-03,5")], LINES)
    loaded = R.loaded_lines(R.classify_files(lines, spark.createDataFrame([(1, "A", noon, "u")], FILES)))
    gate = R.bronze_gate(table, loaded)
    assert plan(gate).count("Window [") == 1
    observed = {r["check_name"]: r["observed"] for r in gate.collect()}
    assert observed["idempotent"] == R.upsert(table, R.latest_rows(loaded), R.RATE_KEYS).count() - table.count() == 0
    assert observed["unique_key"] == 2 and len(observed) == 7


def test_the_groups_that_a_load_rewrites_are_found_without_moving_the_table(spark, sf0001):
    table = read_input(spark, sf0001, "rate_bronze_prior").select(*R.RATE_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if both sides were large
    try:
        assert "SortMergeJoin" not in plan(rate_store(spark, new_run_dir(spark, "groups")).touched(table, table))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
