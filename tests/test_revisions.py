"""Logs of changed and withdrawn values, against a plain recomputation of their inputs."""

from __future__ import annotations

from keelson.plans import panel_jobs, rate_jobs
from keelson.sources.feeds import feed_fields


def test_revision_log_lists_each_changed_measure_once(spark, sf001):
    log = panel_jobs.panel_revision_log(spark, sf001).toPandas()
    new = {(r["period"], r["country_id"]): r for r in panel_jobs.panel_transform(spark, sf001).collect()}
    stored = spark.read.parquet(f"{sf001}/production_silver_prior.parquet").collect()
    expected = {
        (*key, measure)
        for row in stored
        if (key := (row["period"], row["country_id"])) in new
        for measure in panel_jobs.MEASURES
        if row[measure] != new[key][measure]
    }
    assert sorted(expected) == sorted(zip(log["period"], log["country_id"], log["column_name"]))


def test_withdrawn_rates_are_gaps_in_their_last_file(spark, sf001):
    rows = rate_jobs.withdrawn_rates(spark, sf001)
    assert rows.count() == rows.select("series_code", "data_referencia").distinct().count() > 0
    lines = feed_fields(spark.read.parquet(f"{sf001}/feed_lines.parquet"))
    same_day = lines.batch_id.eqNullSafe(rows.withdrawn_by) & (lines.obs_date == rows.data_referencia.cast("string"))
    values = {r["obs_value"] for r in rows.join(lines, same_day).select("obs_value").distinct().collect()}
    assert values and not any((v or "").strip().replace(".", "", 1).isdigit() for v in values)


def test_a_line_of_many_quoted_fields_is_read(spark):
    line = ",".join(['"x"'] * 100_000)
    rows = spark.createDataFrame([(1, 1, "S", line), (1, 2, "S", "only")], "batch_id long, line_no int, series_code string, line string")
    assert [(r["obs_date"], r["obs_value"]) for r in feed_fields(rows).orderBy("line_no").collect()] == [("x", "x"), ("only", None)]
