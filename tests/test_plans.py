"""Plan shape: one shuffle for the panel windows, no forward-open frames, no Python UDFs,
pruned scans; and properties of the upsert and the fill."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators.upsert import upsert
from keelson.operators.windows import fill_midpoint
from keelson.plans import panel as P
from keelson.plans import panel_jobs, rate_jobs

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_windows_plan_as_one_shuffle_and_one_window(spark, sf0001):
    accepted = P.accepted(P.split_keys(spark.read.parquet(f"{sf0001}/production_raw.parquet")))
    rows = spark.createDataFrame(P.row_transforms(accepted, RUN).collect())
    plan = _plan(P.window_transforms(rows))
    lines = plan.splitlines()
    windows = [x for x in lines if "Window [" in x]
    exchanges = [x for x in lines if "Exchange " in x]
    assert len(windows) == 1, plan
    assert len(exchanges) == 1 and "hashpartitioning(country_id" in exchanges[0], plan
    assert "unboundedfollowing" not in plan.lower()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    plan = rate_jobs.coerce_feed_values(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<batch_id:bigint,line_no:int,line:string>" in plan or "line_no:int,line:string" in plan


def test_no_python_in_the_load_plan(spark, sf0001):
    from keelson.plans import rates as R

    inputs = rate_jobs.rate_inputs(spark, sf0001)
    loaded = R.loaded_lines(R.classify_lines(R.parse_lines(inputs.lines), inputs.batches))
    plan = _plan(R.apply_files(inputs.prior, loaded))
    assert "Python" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/production_raw.parquet")
    a = P.transform(P.accepted(P.split_keys(raw)), RUN)
    b = P.transform(P.accepted(P.split_keys(raw.repartition(7, "value").sortWithinPartitions("unit"))), RUN)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


keys = st.integers(min_value=0, max_value=6)
values = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.dictionaries(keys, values, max_size=6),
    source=st.dictionaries(keys, values, max_size=6),
)
def test_upsert_twice_equals_once(spark, target, source):
    schema = "k int, v int"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    expected = dict(target)
    expected.update(source)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected.items(), key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(expected.items(), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=1000)), min_size=1, max_size=12))
def test_fill_keeps_known_values_and_stays_between_neighbours(spark, series):
    rows = [("E", i, None if v is None else float(v)) for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    out = {r["t"]: r["filled"] for r in fill_midpoint(df, "v", "e", "t").collect()}
    for i, v in enumerate(series):
        if v is not None:
            assert out[i] == v
            continue
        before = [x for x in series[:i] if x is not None]
        after = [x for x in series[i + 1:] if x is not None]
        if not before or not after:
            assert out[i] is None
        else:
            assert out[i] == (before[-1] + after[0]) / 2
            assert min(before[-1], after[0]) <= out[i] <= max(before[-1], after[0])


def test_resulting_table_has_one_row_per_key(spark, sf0001):
    t = panel_jobs.resulting_table(spark, sf0001)
    assert t.count() == t.select("period", "country_id").distinct().count()
