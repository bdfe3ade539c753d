"""Stored tables: partition round trips, gated publishing, restartable loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.operators import quality as Q
from keelson.plans import panel as P
from keelson.plans import panel_jobs, rate_jobs
from keelson.plans import rates as R
from keelson.plans.storage import TableStore, load_table
from keelson.sources.tables import new_run_dir, read_table, write_table


def _panel_rows(spark, rows):
    base = {c: None for c in P.PANEL_COLUMNS}
    out = []
    for period, year, cid, bpd in rows:
        r = dict(base, period=period, year=year, country_id=cid, production_bpd=bpd, silver_timestamp="t", source="s",
                 structural_break_flag="PRE_SANCTIONS", is_interpolated=False, is_structural_break=False)
        out.append(tuple(r[c] for c in P.PANEL_COLUMNS))
    return spark.createDataFrame(out, P.PANEL_SCHEMA)


def test_partition_round_trip_keeps_text_and_null_years(spark):
    store = TableStore(spark, new_run_dir(spark, "t") + "/tbl", new_run_dir(spark, "t"), P.PANEL_SCHEMA, P.PARTITION_COLUMNS)
    rows = [("2020-01", 2020, "007", 1.0), ("2020-02", 2020, "VEN ", 2.0), ("2020-03", 2020, "ven", 3.0),
            ("bad", None, "VEN", 4.0), ("2021-01", 2021, "A/B=C", 5.0), ("2021-02", 2021, "", 6.0), ("2021-03", 2021, None, 7.0),
            ("2021-04", 2021, "%", 8.0), ("2021-05", 2021, "%41", 9.0), ("2021-06", 2021, "__HIVE_DEFAULT_PARTITION__", 10.0)]
    df = _panel_rows(spark, rows)
    run_id, staged = store.stage(df)
    back = store.publish(run_id, staged)
    assert back.columns == P.PANEL_COLUMNS
    assert back.schema == P.PANEL_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_dynamic_overwrite_leaves_untouched_partitions(spark):
    store = TableStore(spark, new_run_dir(spark, "t") + "/tbl", new_run_dir(spark, "t"), P.PANEL_SCHEMA, P.PARTITION_COLUMNS)
    first = _panel_rows(spark, [("2020-01", 2020, "A", 1.0), ("2021-01", 2021, "A", 2.0), ("2020-01", 2020, "B", 3.0)])
    store.publish(*store.stage(first))
    second = _panel_rows(spark, [("2020-02", 2020, "A", 9.0)])
    back = store.publish(*store.stage(second))
    got = sorted((r["period"], r["country_id"], r["production_bpd"]) for r in back.collect())
    assert got == [("2020-01", "B", 3.0), ("2020-02", "A", 9.0), ("2021-01", "A", 2.0)]


def test_recover_finishes_a_publish_that_stopped(spark):
    store = TableStore(spark, new_run_dir(spark, "t") + "/tbl", new_run_dir(spark, "t"), P.PANEL_SCHEMA, P.PARTITION_COLUMNS)
    rows = _panel_rows(spark, [("2020-01", 2020, "A", 1.0)])
    run_id, staged = store.stage(rows)
    # Simulate a stop after logging the staged version and before copying it.
    store.log.record(run_id, "staged", f"{store.state_dir}/staged/{run_id}")
    assert store.read() is None
    store.recover()
    assert [r["production_bpd"] for r in store.read().collect()] == [1.0]
    assert store.log.is_published(run_id)


def test_failed_gate_raises_and_leaves_table_unchanged(spark, sf001):
    raw, prior = panel_jobs._inputs(spark, sf001)
    store = panel_jobs.panel_store(spark, new_run_dir(spark, "gate"))
    write_table(prior.select(*P.PANEL_COLUMNS), store.table_path, P.PARTITION_COLUMNS)
    before = sorted(map(tuple, store.read().collect()), key=str)
    with pytest.raises(Q.GateFailure) as failure:
        panel_jobs.clean_panel(spark, raw, prior, store)
    assert "bpd_min" in failure.value.failed
    assert sorted(map(tuple, store.read().collect()), key=str) == before


def test_passing_gate_publishes_and_rerun_changes_nothing(spark, sf001):
    raw, prior = panel_jobs._inputs(spark, sf001)
    lenient = P.PanelConfig(bpd_min=-1e15, bpd_max=1e15)
    run_dir = new_run_dir(spark, "pass")
    store = panel_jobs.panel_store(spark, run_dir)
    first = panel_jobs.clean_panel(spark, raw, prior, store, cfg=lenient)
    assert first.published
    stored = sorted(map(tuple, store.read().collect()), key=str)
    expected = sorted(map(tuple, panel_jobs.resulting_table(spark, sf001).collect()), key=str)
    assert stored == expected
    panel_jobs.clean_panel(spark, raw, prior, store, cfg=lenient)
    assert sorted(map(tuple, store.read().collect()), key=str) == expected
    focus = {r["structural_break_flag"] for r in first.regime_summary.collect()}
    assert "PRE_SANCTIONS" in focus


def test_rerun_publishes_what_one_run_computes(spark, tables_root):
    for scale in ("sf0.01", "odd"):
        rerun = panel_jobs.clean_production_panel_rerun(spark, f"{tables_root}/{scale}")
        computed = panel_jobs.computed_production_panel(spark, f"{tables_root}/{scale}")
        assert sorted(map(tuple, rerun.collect()), key=str) == sorted(map(tuple, computed.collect()), key=str)


def test_precondition_aborts_before_any_work(spark, sf001):
    raw, prior = panel_jobs._inputs(spark, sf001)
    store = panel_jobs.panel_store(spark, new_run_dir(spark, "pre"))
    with pytest.raises(Q.GateFailure) as failure:
        panel_jobs.clean_panel(spark, raw.where(F.col("country_id") != "VEN"), prior, store)
    assert failure.value.failed == ["focus_present"]
    assert store.read() is None


def test_restartable_load_equals_one_run(spark, sf001):
    inputs = rate_jobs.rate_inputs(spark, sf001)
    one = rate_jobs.load_rate_feed(spark, inputs, rate_jobs._rate_store(spark, "one")).table
    store = rate_jobs._rate_store(spark, "restart")
    rate_jobs.load_new_files(spark, inputs, store, until="2024-09-01 00:00:00")
    rate_jobs.load_new_files(spark, inputs, store, until="2025-06-01 00:00:00")
    done = rate_jobs.load_new_files(spark, inputs, store)
    want = sorted(map(tuple, one.collect()), key=str)
    assert sorted(map(tuple, done.collect()), key=str) == want
    again = rate_jobs.load_new_files(spark, inputs, store)
    assert sorted(map(tuple, again.collect()), key=str) == want


def test_read_series_csv_from_landed_files(spark, tmp_path):
    from keelson.sources.feeds import read_series_csv

    folder = tmp_path / "landed"
    folder.mkdir()
    # Made-up feed files: a byte-order mark, CRLF endings, an extra column and a quoted value.
    (folder / "a.csv").write_bytes("﻿observation_date,XBLVUSD\r\n2025-01-02,36.5\r\n2025-01-03,.\r\n".encode())
    (folder / "b.csv").write_text('date,value,status\n2025-01-06,"1,234.5",P\n2025-01-07,37.0,R\n')
    rows = sorted((r["obs_date"], r["obs_value"], os.path.basename(r["file_path"])) for r in read_series_csv(spark, str(folder)).collect())
    assert rows == [
        ("2025-01-02", "36.5", "a.csv"),
        ("2025-01-03", ".", "a.csv"),
        ("2025-01-06", "1,234.5", "b.csv"),
        ("2025-01-07", "37.0", "b.csv"),
    ]


def test_coarser_panel_layout_gives_the_same_table(spark, sf0001):
    raw, prior = panel_jobs._inputs(spark, sf0001)
    lenient = P.PanelConfig(bpd_min=-1e15, bpd_max=1e15, min_rows=1, mom_min_share=0, yoy_min_share=0)
    by_year = panel_jobs.panel_store(spark, new_run_dir(spark, "year"), partition_by=["year"])
    panel_jobs.clean_panel(spark, raw, prior, by_year, cfg=lenient)
    panel_jobs.clean_panel(spark, raw, prior, by_year, cfg=lenient)
    expected = sorted(map(tuple, panel_jobs.resulting_table(spark, sf0001).collect()), key=str)
    assert sorted(map(tuple, by_year.read().collect()), key=str) == expected


def _folders(path: str) -> list[str]:
    return sorted(name for name in os.listdir(path.removeprefix("file:")) if "=" in name)


def test_folders_of_the_rate_table_do_not_grow_with_its_series(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(f"S{k}", dt.date(2025, 1, 1), float(k), "s", at, "u", "t", False) for k in range(300)]
    store = rate_jobs.rate_store(spark, new_run_dir(spark, "many"))
    store.publish(*store.stage(spark.createDataFrame(rows, R.RATE_SCHEMA)))
    assert len(_folders(store.table_path)) <= rate_jobs.RATE_GROUPS
    other = spark.createDataFrame([("S7", dt.date(2025, 1, 2), 0.5, "s", at, "u", "t", False)], R.RATE_SCHEMA)
    back = load_table(store, other, R.RATE_KEYS)
    assert sorted(map(tuple, back.collect())) == sorted([*rows, *map(tuple, other.collect())])


def test_many_partition_folders_are_listed_by_few_tasks(spark):
    path = f"{new_run_dir(spark, 'listed')}/table"
    spark.range(100).selectExpr("id AS value", "id AS part").write.partitionBy("part").parquet(path)
    spark.sparkContext.setJobGroup("listing", "many folders")
    table = read_table(spark, path, StructType.fromDDL("value bigint, part bigint"))
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sum(status.getStageInfo(s).numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert table.count() == 100


def test_a_new_table_is_written_once_from_its_first_state_and_the_source(spark):
    store = TableStore(spark, new_run_dir(spark, "t") + "/tbl", new_run_dir(spark, "t"), P.PANEL_SCHEMA, P.PARTITION_COLUMNS)
    initial = _panel_rows(spark, [("2020-01", 2020, "A", 1.0), ("2020-02", 2020, "A", 2.0), ("2020-01", 2020, "B", 3.0)])
    source = _panel_rows(spark, [("2020-02", 2020, "A", 9.0)])
    table = load_table(store, source, P.PANEL_KEYS, initial=initial)
    assert sorted((r["period"], r["country_id"], r["production_bpd"]) for r in table.collect()) == [
        ("2020-01", "A", 1.0), ("2020-01", "B", 3.0), ("2020-02", "A", 9.0)
    ]
    assert spark.read.parquet(store.log.path).where("event = 'published'").count() == 1


def test_partitions_that_stay_the_same_are_not_written_again(spark):
    store = TableStore(spark, new_run_dir(spark, "t") + "/tbl", new_run_dir(spark, "t"), P.PANEL_SCHEMA, P.PARTITION_COLUMNS)
    rows = [("2020-01", 2020, "A", 1.0), ("2020-01", 2020, "%", None), ("2021-01", None, "A", 2.0)]
    before = store.publish(*store.stage(_panel_rows(spark, rows)))
    files = set(before.inputFiles())
    changed = [*rows[:2], ("2021-01", None, "A", 5.0)]
    after = store.publish(*store.stage(_panel_rows(spark, changed)), before.localCheckpoint())
    assert len(files & set(after.inputFiles())) == 2
    assert sorted(map(str, after.collect())) == sorted(map(str, _panel_rows(spark, changed).collect()))
