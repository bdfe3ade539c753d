"""Row-level cleaning steps, the catalog helpers and the generic table load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.functions.regimes import PRODUCTION_REGIMES
from keelson.operators import clean as C
from keelson.plans import panel as P
from keelson.plans.storage import TableStore, load_table
from keelson.sources.tables import ensure_table, new_run_dir, read_table, register_view


def test_cleaning_steps_chain(spark):
    df = spark.createDataFrame(
        [("2018-12", " 1,5", "TBPD", "t0"), ("2019-01", "2", "TBPD", "t1"), ("2019-1", "3000", "BPD", "t2"), (None, "4", "tbpd", "t3")],
        "period string, value string, unit string, ingestion_timestamp string",
    )
    out = C.chain(
        df,
        lambda d: C.coerce_numeric(d, "value", "v"),
        C.parse_period,
        lambda d: C.normalize_units(d, "v", "unit"),
        lambda d: C.label_regimes(d, "period", PRODUCTION_REGIMES),
        lambda d: C.flag_breaks(d, "period", PRODUCTION_REGIMES),
    )
    rows = {r["ingestion_timestamp"]: r for r in out.collect()}
    assert rows["t0"]["v"] is None and rows["t0"]["structural_break_flag"] == "PRE_SANCTIONS"
    assert rows["t1"]["production_bpd"] == 2000.0 and rows["t1"]["is_structural_break"] is True
    assert rows["t2"]["month"] == 1 and rows["t2"]["period_date"] is None and rows["t2"]["production_tbpd"] == 3.0
    assert rows["t3"]["structural_break_flag"] == "POST_HORMUZ" and rows["t3"]["production_bpd"] == 4.0
    assert C.drop_gaps(out, "v").count() == 3
    assert C.slice_series(out, F.col("unit") == "TBPD").count() == 2
    lineage = C.stamp_lineage(out, ["period", "bronze_timestamp", "silver_timestamp"], dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert lineage.first()["silver_timestamp"] == "2026-01-01T00:00:00.000000"


def test_parse_date_with_explicit_format(spark):
    df = spark.createDataFrame([("2025-01-03",), ("03.01.2025",)], "d string")
    got = [r["out"] for r in C.parse_date(df, "d", "out").collect()]
    assert got == [dt.date(2025, 1, 3), None]


def test_catalog_table_and_view(spark):
    ensure_table(spark, "keelson_test.rates", P.PANEL_SCHEMA, comment="clean monthly table", partition_by=["year", "country_id"])
    ensure_table(spark, "keelson_test.rates", P.PANEL_SCHEMA)
    assert read_table(spark, "keelson_test.rates").columns[:2] == ["period", "period_date"]
    register_view(spark.createDataFrame([(1,)], "x int"), "keelson_view")
    assert spark.sql("SELECT x FROM keelson_view").first()["x"] == 1


def test_load_table_creates_then_upserts(spark):
    run = new_run_dir(spark, "load")
    schema = "k int, p string, v int"
    from pyspark.sql.types import StructType

    store = TableStore(spark, f"{run}/t", f"{run}/_state", StructType.fromDDL(schema), ["p"])
    first = load_table(store, spark.createDataFrame([(1, "a", 1), (2, "b", 2)], schema), ["k"])
    assert sorted(map(tuple, first.collect())) == [(1, "a", 1), (2, "b", 2)]
    second = load_table(store, spark.createDataFrame([(1, "a", 9), (3, "a", 3)], schema), ["k"])
    assert sorted(map(tuple, second.collect())) == [(1, "a", 9), (2, "b", 2), (3, "a", 3)]
