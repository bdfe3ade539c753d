"""Panel cleaning jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding ``production_raw``
and ``production_silver_prior`` and returns a DataFrame. The cleaning job
stores its table, partitioned by year and producer, under a fresh folder of the
shared workspace (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import quality as Q
from keelson.operators.profiles import (
    approx_distinct_keys,
    coverage_profile,
    duplicate_profile,
    imputation_rate,
    null_profile,
    ordered_report,
    regime_summary,
)
from keelson.operators.upsert import upsert
from keelson.plans import panel as P
from keelson.plans.storage import TableStore, of_partitions, refuse_nulls
from keelson.sources.tables import new_run_dir, read_input, stage

# The run time the registered panel jobs stamp into silver_timestamp. Fixed, so
# running a job again over the same input leaves an identical table.
RUN_TIME = datetime(2026, 4, 10, 0, 0, 0, tzinfo=timezone.utc)

# Default month range of the producer × month spine.
SPINE_START, SPINE_END = "2009-01", "2026-12"


@dataclass
class CleanResult:
    """What a cleaning run leaves behind, each as a DataFrame."""

    table: DataFrame
    published: bool
    gate: DataFrame
    rejected: DataFrame
    regime_summary: DataFrame
    imputation: DataFrame
    duplicates: DataFrame


def panel_store(spark: SparkSession, run_dir: str, partition_by: list[str] | None = None) -> TableStore:
    """The clean monthly table under ``run_dir``, partitioned by year and producer by default.

    Year × producer partitions hold at most twelve rows each; with very many
    producers a coarser layout (``["year"]``) keeps the folder count bounded. Any
    layout works as long as its columns are functions of the (period, country_id)
    key, so replacing touched partitions stays correct.
    """
    layout = P.PARTITION_COLUMNS if partition_by is None else partition_by
    return TableStore(spark, f"{run_dir}/production_clean", f"{run_dir}/_state", P.PANEL_SCHEMA, layout)


def clean_panel(
    spark: SparkSession,
    raw: DataFrame,
    prior: DataFrame,
    store: TableStore,
    run_ts: datetime = RUN_TIME,
    cfg: P.PanelConfig = P.PanelConfig(),
    on_fail: str = "raise",
) -> CleanResult:
    """Clean the landed panel and upsert it into the stored clean table, gated.

    1. The input precondition (non-empty, focus producer present) aborts early.
    2. Rows with NULL or repeated keys go to quarantine; accepted rows are
       transformed and staged.
    3. The upsert result is computed only for the (year, producer) partitions
       the source touches, and staged; the gate runs over those partitions
       together with the untouched stored ones, in one aggregation.
    4. Only a passing gate publishes, replacing just the partitions that change. In
       'raise' mode a failing gate raises ``GateFailure`` naming the failed
       checks and leaves the stored table as it was.
    """
    store.recover()
    run_id = uuid.uuid4().hex
    state = store.state_dir
    pre = Q.run_gate(raw, P.precondition_checks(cfg))
    Q.enforce(pre, "raise")

    status = stage(P.split_keys(raw), f"{state}/keys/{run_id}")
    rejected = stage(status.where(F.col("status") != "accepted"), f"{state}/quarantine/{run_id}")
    source = stage(P.transform(P.accepted(status), run_ts, cfg), f"{state}/source/{run_id}")

    current = store.read()
    if current is not None:  # its many small files are read once
        current = stage(current, f"{state}/current/{run_id}")
    target = prior.select(*P.PANEL_COLUMNS) if current is None else current
    layout = store.partition_by or []
    if current is None or not layout:
        changed = upsert(target, source, P.PANEL_KEYS)
        untouched = None
    else:
        changed = upsert(of_partitions(target, source, layout), source, P.PANEL_KEYS)
        untouched = of_partitions(target, source, layout, inside=False)
    run_id, staged = store.stage(changed, run_id)
    result = staged if untouched is None else staged.unionByName(untouched)

    gate = stage(Q.run_gate(result, P.silver_checks(cfg)), f"{state}/gate/{run_id}")
    failed = Q.failed_checks(gate)

    # Reports are written with the run, before it publishes or fails, so they show why a
    # gate failed and stay readable after later runs replace partitions.
    focus = result.where(F.col("country_id") == F.lit(cfg.focus))
    summary = regime_summary(focus, "structural_break_flag", "production_bpd_filled")
    summary = ordered_report(stage(summary, f"{state}/regime_summary/{run_id}"), ["structural_break_flag"])
    rate = imputation_rate(focus, "is_interpolated").select(
        F.lit(cfg.focus).alias("country_id"), "imputed", "total", "pct"
    )
    rate = stage(rate, f"{state}/imputation/{run_id}")
    dups = stage(duplicate_diagnostics(raw, result), f"{state}/duplicates/{run_id}")
    if not failed:
        refuse_nulls(staged, ["period", "country_id"])
        result = store.publish(run_id, staged, current)
    elif on_fail == "raise":
        raise Q.GateFailure(failed, result)
    return CleanResult(result, not failed, gate, rejected, summary, rate, dups)


def duplicate_diagnostics(raw: DataFrame, table: DataFrame) -> DataFrame:
    """Key duplication of the landed panel and of the clean table."""
    bronze = duplicate_profile(raw, P.PANEL_KEYS).select(F.lit("bronze").alias("layer"), "*")
    silver = duplicate_profile(table, P.PANEL_KEYS).select(F.lit("silver").alias("layer"), "*")
    return bronze.unionByName(silver)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _raw(spark, tables_dir), read_input(spark, tables_dir, "production_silver_prior")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed panel alone, for jobs that do not touch the stored clean table."""
    return read_input(spark, tables_dir, "production_raw")


def run_clean(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    on_fail: str = "report",
    cfg: P.PanelConfig = P.PanelConfig(),
) -> CleanResult:
    raw, prior = _inputs(spark, tables_dir)
    store = panel_store(spark, run_dir or new_run_dir(spark, "panel"))
    return clean_panel(spark, raw, prior, store, cfg=cfg, on_fail=on_fail)


def resulting_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table one run produces: the upsert of the cleaned rows into the prior."""
    raw, prior = _inputs(spark, tables_dir)
    source = P.transform(P.accepted_of(raw), RUN_TIME)
    return upsert(prior.select(*P.PANEL_COLUMNS), source, P.PANEL_KEYS)


def clean_production_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gated cleaning job and return the published table.

    A failing gate raises ``GateFailure`` with the failed checks' names; the stored table
    stays as it was, and the run's quarantine and reports are kept.
    """
    return run_clean(spark, tables_dir, on_fail="raise").table


def computed_production_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table that the cleaning job computes, published or not, for row-by-row inspection."""
    return run_clean(spark, tables_dir, on_fail="report").table


def clean_production_panel_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning twice on one stored table; the second run changes nothing.

    Production of any size passes here, so that values outside the usual bounds do not
    keep both runs from publishing.
    """
    run_dir = new_run_dir(spark, "panel-rerun")
    open_bounds = P.PanelConfig(bpd_min=float("-inf"), bpd_max=float("inf"))
    run_clean(spark, tables_dir, run_dir, cfg=open_bounds)
    run_clean(spark, tables_dir, run_dir, cfg=open_bounds)
    raw, prior = _inputs(spark, tables_dir)
    stored = panel_store(spark, run_dir).read()
    return stored if stored is not None else prior.select(*P.PANEL_COLUMNS)


MEASURES = ["production_bpd", "production_tbpd", "production_bpd_filled", "mom_change_bpd", "mom_change_pct", "yoy_change_pct"]


def panel_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored measure that the landed rows change, with both values and load times."""
    stored = read_input(spark, tables_dir, "production_silver_prior")
    old = stored.select(*P.PANEL_KEYS, F.struct("bronze_timestamp", *MEASURES).alias("old"))
    new = _transformed(spark, tables_dir).select(*P.PANEL_KEYS, F.struct("bronze_timestamp", *MEASURES).alias("new"))
    pairs = [F.struct(F.lit(m).alias("column_name"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in MEASURES]
    values = old.join(new, P.PANEL_KEYS).select(
        *P.PANEL_KEYS,
        F.inline(F.array(*pairs)),
        F.col("old.bronze_timestamp").alias("old_loaded_at"),
        F.col("new.bronze_timestamp").alias("new_loaded_at"),
    )
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def measure_break_impact(
    spark: SparkSession, tables_dir: str, breaks: tuple[str, ...] = ("2019-01", "2026-01", "2026-03")
) -> DataFrame:
    """Each producer's mean production in the twelve months before and from every break month."""
    table = resulting_table(spark, tables_dir)
    aggregates = []
    for k, month in enumerate(breaks):
        start = F.to_date(F.lit(f"{month}-01"))
        day, value = F.col("period_date"), F.col("production_bpd_filled")
        before = F.when((day >= F.add_months(start, -12)) & (day < start), value)
        after = F.when((day >= start) & (day < F.add_months(start, 12)), value)
        sides = [F.count(before), F.count(after), F.avg(before), F.avg(after)]
        aggregates.append(F.struct(F.lit(month), *sides).alias(f"break_{k}"))
    per_producer = table.groupBy("country_id").agg(*aggregates)
    columns = ["break_period", "before_months", "after_months", "before_bpd", "after_bpd"]
    rows = F.array(*[F.col(f"break_{k}").cast("struct<a:string,b:bigint,c:bigint,d:double,e:double>") for k in range(len(breaks))])
    out = per_producer.select("country_id", F.inline(rows)).toDF("country_id", *columns)
    change = (F.col("after_bpd") - F.col("before_bpd")) / F.col("before_bpd") * 100
    return out.withColumn("change_pct", F.when(F.col("before_bpd") > 0, change))


def load_panel_table(spark: SparkSession, tables_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create the clean table when absent, else upsert into it; no gate.

    ``partition_by`` is its layout, by default that of ``panel_store``.
    """
    from keelson.plans.storage import load_table

    raw, prior = _inputs(spark, tables_dir)
    store = panel_store(spark, new_run_dir(spark, "panel-load"), partition_by)
    source = P.transform(P.accepted_of(raw), RUN_TIME)
    return load_table(store, source, P.PANEL_KEYS, initial=prior.select(*P.PANEL_COLUMNS))


def write_panel_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned rows partitioned by year and producer; read them back."""
    raw = _raw(spark, tables_dir)
    store = panel_store(spark, new_run_dir(spark, "panel-write"))
    source = P.transform(P.accepted_of(raw), RUN_TIME)
    run_id, staged = store.stage(source)
    return store.publish(run_id, staged)


def silver_panel_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.run_gate(resulting_table(spark, tables_dir), P.silver_checks())


def panel_input_precondition(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return Q.run_gate(raw, P.precondition_checks())


def panel_duplicate_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = _inputs(spark, tables_dir)
    return duplicate_diagnostics(raw, resulting_table(spark, tables_dir))


def approx_panel_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows and an estimate of their distinct keys, in one pass.

    A theta sketch keeps up to 16,384 hashed keys: it is exact for fewer keys and within
    about one percent for more.
    """
    raw = _raw(spark, tables_dir)
    profile = raw.agg(F.count("*").alias("row_count"), approx_distinct_keys(P.PANEL_KEYS).alias("distinct_keys_approx"))
    return profile.withColumn("ratio_approx", F.try_divide(F.col("row_count").cast("double"), F.col("distinct_keys_approx")))


def _focus(spark, tables_dir, cfg=P.PanelConfig()):
    return resulting_table(spark, tables_dir).where(F.col("country_id") == F.lit(cfg.focus))


def regime_production_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = regime_summary(_focus(spark, tables_dir), "structural_break_flag", "production_bpd_filled")
    return ordered_report(summary, ["structural_break_flag"])


def focus_imputation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = P.PanelConfig()
    return imputation_rate(_focus(spark, tables_dir, cfg), "is_interpolated").select(
        F.lit(cfg.focus).alias("country_id"), "imputed", "total", "pct"
    )


def regime_summary_all_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regime_summary(
        resulting_table(spark, tables_dir), "structural_break_flag", "production_bpd_filled", by=["country_id"]
    )


def imputation_rate_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputation_rate(resulting_table(spark, tables_dir), "is_interpolated", by=["country_id"])


def producer_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.producer_quality(resulting_table(spark, tables_dir))


def slice_focus_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _focus(spark, tables_dir)


def panel_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(resulting_table(spark, tables_dir))


def regime_label_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keelson.operators.profiles import distinct_labels

    return distinct_labels(resulting_table(spark, tables_dir), "structural_break_flag")


def _prior_gate(spark, tables_dir, checks) -> DataFrame:
    prior = read_input(spark, tables_dir, "production_silver_prior")
    return Q.run_gate(prior, checks)


def check_panel_min_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prior_gate(spark, tables_dir, [Q.check_row_count(P.PanelConfig().min_rows, "min_rows")])


def check_panel_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prior_gate(spark, tables_dir, [Q.check_column_not_null(c) for c in P.REQUIRED_COLUMNS])


def check_production_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = P.PanelConfig()
    return _prior_gate(
        spark,
        tables_dir,
        [
            Q.check_min_at_least("production_bpd", cfg.bpd_min, "bpd_min"),
            Q.check_max_at_most("production_bpd", cfg.bpd_max, "bpd_max"),
        ],
    )


def check_expected_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prior_gate(spark, tables_dir, [Q.check_expected_labels("structural_break_flag", "period", P.PanelConfig().regimes)])


def check_panel_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prior_gate(spark, tables_dir, [Q.check_unique_key(P.PANEL_KEYS)])


def check_change_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = P.PanelConfig()
    return _prior_gate(
        spark,
        tables_dir,
        [
            Q.check_fill_rate("mom_change_pct", cfg.mom_min_share, "mom_fill_rate"),
            Q.check_fill_rate("yoy_change_pct", cfg.yoy_min_share, "yoy_fill_rate"),
        ],
    )


def _accepted(spark, tables_dir) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return P.accepted_of(raw)


def _transformed(spark, tables_dir) -> DataFrame:
    return P.transform(_accepted(spark, tables_dir), RUN_TIME)


def panel_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed rows with what became of their key; rejected ones are kept in a quarantine."""
    run = new_run_dir(spark, "panel-keys")
    status = stage(P.split_keys(_raw(spark, tables_dir)), f"{run}/keys")
    stage(status.where(F.col("status") != "accepted"), f"{run}/quarantine")
    return status


def panel_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir)


def parse_panel_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "year", "month", "period_date")


def normalize_production_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "production_bpd", "production_tbpd")


def label_panel_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "structural_break_flag")


def flag_break_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "is_structural_break")


def mom_change_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "mom_change_bpd")


def mom_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "mom_change_pct")


def yoy_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "yoy_change_pct")


def fill_gap_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "production_bpd_filled")


def flag_imputed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir).select("period", "country_id", "is_interpolated")


def panel_coverage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_profile(
        _accepted(spark, tables_dir), "period", by=["country_id"], names=("row_count", "first_period", "last_period")
    )


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.month_spine_rows(_accepted(spark, tables_dir), SPINE_START, SPINE_END)


def fill_gap_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.fill_linear_rows(_accepted(spark, tables_dir))


def calendar_mom_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.calendar_changes(_accepted(spark, tables_dir)).select(
        "period", "country_id", "mom_calendar_bpd", "mom_calendar_pct"
    )


def calendar_yoy_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.calendar_changes(_accepted(spark, tables_dir)).select("period", "country_id", "yoy_calendar_pct")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, over the input
# tables registered as views under their names. Tests compare each query with
# its statement. The run time literal equals RUN_TIME.

# Distinct landed rows with their key status, then the eighteen clean columns.
PANEL_ROWS_SQL = r"""
distinct_rows AS (
  SELECT DISTINCT period, country_id, country_name, value, unit, ingestion_timestamp, source FROM production_raw
),
key_status AS (
  SELECT *, CASE WHEN period IS NULL OR country_id IS NULL THEN 'null_key'
                 WHEN count(*) OVER (PARTITION BY period, country_id) > 1 THEN 'repeated_key'
                 ELSE 'accepted' END AS status
  FROM distinct_rows
),
accepted AS (SELECT * EXCLUDE (status) FROM key_status WHERE status = 'accepted'),
valued AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                     '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                  AND isfinite(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE))
                 THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v
  FROM accepted
),
row_level AS (
  SELECT period,
         CASE WHEN regexp_matches(period, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(period || '-01' AS DATE) END AS period_date,
         CASE WHEN regexp_matches(substr(period, 1, 4), '^[0-9]+$') THEN TRY_CAST(substr(period, 1, 4) AS INTEGER) END AS year,
         CASE WHEN regexp_matches(substr(period, 6, 2), '^[0-9]+$') THEN TRY_CAST(substr(period, 6, 2) AS INTEGER) END AS month,
         country_id, country_name,
         CASE WHEN unit = 'TBPD' THEN v * 1000 ELSE v END AS production_bpd,
         CASE WHEN unit = 'TBPD' THEN v ELSE v / 1000 END AS production_tbpd,
         CASE WHEN period < '2019-01' THEN 'PRE_SANCTIONS' WHEN period < '2026-01' THEN 'POST_SANCTIONS'
              WHEN period < '2026-03' THEN 'POST_MADURO' ELSE 'POST_HORMUZ' END AS structural_break_flag,
         coalesce(period IN ('2019-01', '2026-01', '2026-03'), false) AS is_structural_break,
         ingestion_timestamp AS bronze_timestamp,
         '2026-04-10T00:00:00.000000' AS silver_timestamp,
         source
  FROM valued
),
windowed AS (
  SELECT *,
         lag(production_bpd) OVER w AS prev,
         lag(production_bpd, 12) OVER w AS base,
         lag(production_bpd IGNORE NULLS) OVER w AS before,
         lead(production_bpd IGNORE NULLS) OVER w AS after
  FROM row_level WINDOW w AS (PARTITION BY country_id ORDER BY period)
),
clean AS (
  SELECT period, period_date, year, month, country_id, country_name, production_bpd, production_tbpd,
         coalesce(production_bpd, (before + after) / 2) AS production_bpd_filled,
         production_bpd IS NULL AND coalesce(production_bpd, (before + after) / 2) IS NOT NULL AS is_interpolated,
         production_bpd - prev AS mom_change_bpd,
         CASE WHEN prev > 0 THEN ((production_bpd - prev) / prev) * 100 END AS mom_change_pct,
         CASE WHEN base > 0 THEN ((production_bpd - base) / base) * 100 END AS yoy_change_pct,
         structural_break_flag, is_structural_break, bronze_timestamp, silver_timestamp, source
  FROM windowed
),
resulting AS (
  SELECT * FROM clean
  UNION ALL
  SELECT * FROM production_silver_prior p
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.period = p.period AND c.country_id = p.country_id)
)"""

PANEL_KEY_REJECTS_SQL = f"WITH {PANEL_ROWS_SQL} SELECT * FROM key_status"

PANEL_TRANSFORM_SQL = f"WITH {PANEL_ROWS_SQL} SELECT * FROM clean"

CLEAN_PRODUCTION_PANEL_SQL = f"WITH {PANEL_ROWS_SQL} SELECT * FROM resulting"

PARSE_PANEL_PERIODS_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, year, month, period_date FROM clean"

NORMALIZE_PRODUCTION_UNITS_SQL = (
    f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, production_bpd, production_tbpd FROM clean"
)

FILL_GAP_MIDPOINT_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, production_bpd_filled FROM clean"

MOM_CHANGE_PCT_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, mom_change_pct FROM clean"

YOY_CHANGE_PCT_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, yoy_change_pct FROM clean"

REGIME_PRODUCTION_SUMMARY_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT structural_break_flag, avg(production_bpd_filled) AS mean_bpd, count(*) AS months
FROM resulting WHERE country_id = 'VEN' GROUP BY structural_break_flag ORDER BY structural_break_flag"""

REGIME_SUMMARY_ALL_PRODUCERS_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT country_id, structural_break_flag, avg(production_bpd_filled) AS mean_bpd, count(*) AS months
FROM resulting GROUP BY country_id, structural_break_flag"""

IMPUTATION_RATE_BY_PRODUCER_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT country_id, count(*) FILTER (WHERE is_interpolated) AS imputed, count(*) AS total,
       100.0 * count(*) FILTER (WHERE is_interpolated) / count(*) AS pct
FROM resulting GROUP BY country_id"""

PANEL_COVERAGE_PROFILE_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT country_id, count(*) AS row_count, min(period) AS first_period, max(period) AS last_period
FROM accepted GROUP BY country_id"""

FILL_GAP_LINEAR_SQL = f"""WITH {PANEL_ROWS_SQL},
dated AS (
  SELECT period, country_id, production_bpd, year * 12 + month AS m,
         CASE WHEN production_bpd IS NOT NULL THEN year * 12 + month END AS known_m
  FROM row_level WHERE period_date IS NOT NULL
),
neighbours AS (
  SELECT *,
         lag(production_bpd IGNORE NULLS) OVER w AS a, lag(known_m IGNORE NULLS) OVER w AS ma,
         lead(production_bpd IGNORE NULLS) OVER w AS b, lead(known_m IGNORE NULLS) OVER w AS mb
  FROM dated WINDOW w AS (PARTITION BY country_id ORDER BY period)
)
SELECT period, country_id, coalesce(production_bpd, a + (b - a) * (m - ma) / (mb - ma)) AS production_bpd_linear
FROM neighbours"""

CALENDAR_MOM_CHANGE_SQL = f"""WITH {PANEL_ROWS_SQL},
dated AS (SELECT period, country_id, production_bpd, year * 12 + month AS m FROM row_level WHERE period_date IS NOT NULL)
SELECT d.period, d.country_id, d.production_bpd - p.production_bpd AS mom_calendar_bpd,
       CASE WHEN p.production_bpd > 0 THEN ((d.production_bpd - p.production_bpd) / p.production_bpd) * 100 END
         AS mom_calendar_pct
FROM dated d LEFT JOIN dated p ON p.country_id = d.country_id AND p.m = d.m - 1"""

CALENDAR_YOY_CHANGE_PCT_SQL = f"""WITH {PANEL_ROWS_SQL},
dated AS (SELECT period, country_id, production_bpd, year * 12 + month AS m FROM row_level WHERE period_date IS NOT NULL)
SELECT d.period, d.country_id,
       CASE WHEN p.production_bpd > 0 THEN ((d.production_bpd - p.production_bpd) / p.production_bpd) * 100 END
         AS yoy_calendar_pct
FROM dated d LEFT JOIN dated p ON p.country_id = d.country_id AND p.m = d.m - 12"""

MONTH_SPINE_SQL = f"""WITH {PANEL_ROWS_SQL},
producers AS (SELECT DISTINCT country_id FROM accepted),
months AS (SELECT strftime(d, '%Y-%m') AS period
           FROM range(DATE '2009-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
spine AS (SELECT m.period, p.country_id FROM producers p, months m)
SELECT s.period, s.country_id, c.period IS NOT NULL AS present, c.production_bpd
FROM spine s LEFT JOIN row_level c ON c.period = s.period AND c.country_id = s.country_id"""

CHECK_PANEL_NOT_NULL_SQL = """
SELECT 'not_null_' || c AS check_name, n = 0 AS passed, CAST(n AS DOUBLE) AS observed, 'NULL cells in ' || c AS detail
FROM (
  SELECT 'period' AS c, count(*) FILTER (WHERE period IS NULL) AS n FROM production_silver_prior
  UNION ALL SELECT 'country_id', count(*) FILTER (WHERE country_id IS NULL) FROM production_silver_prior
  UNION ALL SELECT 'structural_break_flag', count(*) FILTER (WHERE structural_break_flag IS NULL) FROM production_silver_prior
  UNION ALL SELECT 'silver_timestamp', count(*) FILTER (WHERE silver_timestamp IS NULL) FROM production_silver_prior
  UNION ALL SELECT 'source', count(*) FILTER (WHERE source IS NULL) FROM production_silver_prior
)"""

CHECK_CHANGE_FILL_RATES_SQL = """
SELECT 'mom_fill_rate' AS check_name, coalesce(count(mom_change_pct) / count(*) >= 0.8, false) AS passed,
       CASE WHEN count(*) > 0 THEN count(mom_change_pct) / count(*) END AS observed,
       'non-NULL share of mom_change_pct >= 0.8' AS detail
FROM production_silver_prior
UNION ALL
SELECT 'yoy_fill_rate', coalesce(count(yoy_change_pct) / count(*) >= 0.6, false),
       CASE WHEN count(*) > 0 THEN count(yoy_change_pct) / count(*) END,
       'non-NULL share of yoy_change_pct >= 0.6'
FROM production_silver_prior"""


def ingest_production_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw monthly panel into the bronze panel table; return it.

    One row per (period, country_id): re-sent rows replace earlier ones by load
    time, exact copies collapse, and rows with a NULL key or an unreadable load
    time go to a quarantine table beside it. The bronze table is upserted by
    key, so landing the same rows again changes nothing.
    """
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType

    raw = _raw(spark, tables_dir)
    run_dir = new_run_dir(spark, "panel-bronze")
    schema = StructType([StructField(c, StringType(), True) for c in P.RAW_COLUMNS] + [StructField("landed_at", TimestampType(), True)])
    store = TableStore(spark, f"{run_dir}/production_bronze", f"{run_dir}/_state", schema)
    landed, rejected = P.land_panel(raw)
    run_id = uuid.uuid4().hex
    stage(rejected, f"{run_dir}/_state/rejected/{run_id}")
    current = store.read()
    result = landed if current is None else upsert(current, landed, P.PANEL_KEYS)
    run_id, staged = store.stage(result, run_id)
    return store.publish(run_id, staged)


def build_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the annual producer table from an approved clean monthly table."""
    from keelson.plans import gold

    silver = read_input(spark, tables_dir, "production_silver_prior")
    return gold.build_gold(silver.select(*P.PANEL_COLUMNS))

LOAD_PANEL_TABLE_SQL = CLEAN_PRODUCTION_PANEL_SQL

WRITE_PANEL_PARTITIONED_SQL = PANEL_TRANSFORM_SQL

SLICE_FOCUS_PRODUCER_SQL = f"WITH {PANEL_ROWS_SQL} SELECT * FROM resulting WHERE country_id = 'VEN'"

LABEL_PANEL_REGIMES_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, structural_break_flag FROM clean"

FLAG_BREAK_MONTHS_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, is_structural_break FROM clean"

FLAG_IMPUTED_MONTHS_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, is_interpolated FROM clean"

MOM_CHANGE_ABS_SQL = f"WITH {PANEL_ROWS_SQL} SELECT period, country_id, mom_change_bpd FROM clean"

REGIME_LABEL_SET_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT DISTINCT structural_break_flag FROM resulting WHERE structural_break_flag IS NOT NULL"""

FOCUS_IMPUTATION_RATE_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT 'VEN' AS country_id, count(*) FILTER (WHERE is_interpolated) AS imputed, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_interpolated) / count(*) END AS pct
FROM resulting WHERE country_id = 'VEN'"""

PRODUCER_QUALITY_REPORT_SQL = f"""WITH {PANEL_ROWS_SQL},
per AS (
  SELECT country_id, count(*) AS row_count, min(production_bpd) AS bpd_min, max(production_bpd) AS bpd_max,
         count(mom_change_pct) / count(*) AS mom_share, count(yoy_change_pct) / count(*) AS yoy_share
  FROM resulting GROUP BY country_id
)
SELECT *, coalesce(bpd_min >= 0 AND bpd_max <= 20000000 AND mom_share >= 0.8 AND yoy_share >= 0.6, false) AS passed
FROM per"""

PANEL_INPUT_PRECONDITION_SQL = """
SELECT 'input_not_empty' AS check_name, count(*) > 0 AS passed, CAST(count(*) AS DOUBLE) AS observed,
       'input has rows' AS detail FROM production_raw
UNION ALL
SELECT 'focus_present', count(*) FILTER (WHERE country_id = 'VEN') > 0,
       CAST(count(*) FILTER (WHERE country_id = 'VEN') AS DOUBLE), 'rows with country_id = VEN' FROM production_raw"""

CHECK_PANEL_UNIQUE_KEY_SQL = """
SELECT 'unique_key' AS check_name, count(*) - count(DISTINCT (period, country_id)) = 0 AS passed,
       CAST(count(*) - count(DISTINCT (period, country_id)) AS DOUBLE) AS observed,
       'rows minus distinct (period, country_id)' AS detail
FROM production_silver_prior"""

CHECK_PRODUCTION_BOUNDS_SQL = """
SELECT 'bpd_min' AS check_name, coalesce(min(production_bpd) >= 0, false) AS passed, min(production_bpd) AS observed,
       'min production_bpd >= 0' AS detail FROM production_silver_prior
UNION ALL
SELECT 'bpd_max', coalesce(max(production_bpd) <= 20000000, false), max(production_bpd),
       'max production_bpd <= 2e+07' FROM production_silver_prior"""

PANEL_DUPLICATE_DIAGNOSTICS_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT (period, country_id)) AS distinct_keys,
       CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT (period, country_id)) END AS ratio,
       CAST(floor(CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT (period, country_id)) END) AS BIGINT) AS floored_ratio
FROM production_raw
UNION ALL
SELECT 'silver', count(*), count(DISTINCT (period, country_id)),
       CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT (period, country_id)) END,
       CAST(floor(CASE WHEN count(*) > 0 THEN count(*) / count(DISTINCT (period, country_id)) END) AS BIGINT)
FROM resulting"""

CHECK_PANEL_MIN_ROWS_SQL = """
SELECT 'min_rows' AS check_name, count(*) >= 300 AS passed, CAST(count(*) AS DOUBLE) AS observed,
       'at least 300 rows' AS detail
FROM production_silver_prior"""

# Missing expected regime labels of a table: the first two always, later ones once reached.
_EXPECTED_REGIMES = """
  (CASE WHEN count(*) FILTER (WHERE structural_break_flag = 'PRE_SANCTIONS') = 0 THEN 1 ELSE 0 END
 + CASE WHEN count(*) FILTER (WHERE structural_break_flag = 'POST_SANCTIONS') = 0 THEN 1 ELSE 0 END
 + CASE WHEN max(period) >= '2026-01' AND count(*) FILTER (WHERE structural_break_flag = 'POST_MADURO') = 0
        THEN 1 ELSE 0 END
 + CASE WHEN max(period) >= '2026-03' AND count(*) FILTER (WHERE structural_break_flag = 'POST_HORMUZ') = 0
        THEN 1 ELSE 0 END)"""

CHECK_EXPECTED_REGIMES_SQL = f"""
SELECT 'expected_regimes' AS check_name, {_EXPECTED_REGIMES} = 0 AS passed,
       CAST({_EXPECTED_REGIMES} AS DOUBLE) AS observed, 'expected regime labels present' AS detail
FROM production_silver_prior"""

SILVER_PANEL_GATE_SQL = f"""WITH {PANEL_ROWS_SQL}
SELECT 'min_rows' AS check_name, count(*) >= 300 AS passed, CAST(count(*) AS DOUBLE) AS observed,
       'at least 300 rows' AS detail FROM resulting
UNION ALL SELECT 'not_null_period', count(*) FILTER (WHERE period IS NULL) = 0,
       CAST(count(*) FILTER (WHERE period IS NULL) AS DOUBLE), 'NULL cells in period' FROM resulting
UNION ALL SELECT 'not_null_country_id', count(*) FILTER (WHERE country_id IS NULL) = 0,
       CAST(count(*) FILTER (WHERE country_id IS NULL) AS DOUBLE), 'NULL cells in country_id' FROM resulting
UNION ALL SELECT 'not_null_structural_break_flag', count(*) FILTER (WHERE structural_break_flag IS NULL) = 0,
       CAST(count(*) FILTER (WHERE structural_break_flag IS NULL) AS DOUBLE), 'NULL cells in structural_break_flag'
       FROM resulting
UNION ALL SELECT 'not_null_silver_timestamp', count(*) FILTER (WHERE silver_timestamp IS NULL) = 0,
       CAST(count(*) FILTER (WHERE silver_timestamp IS NULL) AS DOUBLE), 'NULL cells in silver_timestamp' FROM resulting
UNION ALL SELECT 'not_null_source', count(*) FILTER (WHERE source IS NULL) = 0,
       CAST(count(*) FILTER (WHERE source IS NULL) AS DOUBLE), 'NULL cells in source' FROM resulting
UNION ALL SELECT 'bpd_min', coalesce(min(production_bpd) >= 0, false), min(production_bpd),
       'min production_bpd >= 0' FROM resulting
UNION ALL SELECT 'bpd_max', coalesce(max(production_bpd) <= 20000000, false), max(production_bpd),
       'max production_bpd <= 2e+07' FROM resulting
UNION ALL SELECT 'expected_regimes', {_EXPECTED_REGIMES} = 0, CAST({_EXPECTED_REGIMES} AS DOUBLE),
       'expected regime labels present' FROM resulting
UNION ALL SELECT 'unique_key', count(*) - count(DISTINCT (period, country_id)) = 0,
       CAST(count(*) - count(DISTINCT (period, country_id)) AS DOUBLE), 'rows minus distinct (period, country_id)'
       FROM resulting
UNION ALL SELECT 'mom_fill_rate', coalesce(count(mom_change_pct) / count(*) >= 0.8, false),
       CASE WHEN count(*) > 0 THEN count(mom_change_pct) / count(*) END,
       'non-NULL share of mom_change_pct >= 0.8' FROM resulting
UNION ALL SELECT 'yoy_fill_rate', coalesce(count(yoy_change_pct) / count(*) >= 0.6, false),
       CASE WHEN count(*) > 0 THEN count(yoy_change_pct) / count(*) END,
       'non-NULL share of yoy_change_pct >= 0.6' FROM resulting"""

PANEL_NULL_PROFILE_SQL = f"WITH {PANEL_ROWS_SQL} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM resulting"
    for c in P.PANEL_COLUMNS
)

INGEST_PRODUCTION_PANEL_SQL = r"""
WITH rows AS (
  SELECT *, coalesce(TRY_STRPTIME(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
                     TRY_STRPTIME(ingestion_timestamp, '%Y-%m-%d %H:%M:%S')) AS landed_at
  FROM production_raw
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, country_id
                               ORDER BY landed_at DESC, country_name DESC, value DESC NULLS LAST, unit DESC NULLS LAST,
                                        ingestion_timestamp DESC, source DESC) AS rn
  FROM rows WHERE period IS NOT NULL AND country_id IS NOT NULL AND landed_at IS NOT NULL
)
SELECT period, country_id, country_name, value, unit, ingestion_timestamp, source, landed_at FROM ranked WHERE rn = 1"""

BUILD_GOLD_LAYER_SQL = """
WITH annual AS (
  SELECT country_id, year, count(*) AS months, count(production_bpd) AS reported_months,
         count(*) FILTER (WHERE is_interpolated) AS filled_months, avg(production_bpd_filled) AS mean_bpd,
         min(production_bpd) AS min_bpd, max(production_bpd) AS max_bpd
  FROM production_silver_prior WHERE year IS NOT NULL GROUP BY country_id, year
),
framed AS (
  SELECT *, lag(mean_bpd) OVER (PARTITION BY country_id ORDER BY year) AS prev,
         lag(year) OVER (PARTITION BY country_id ORDER BY year) AS prev_year,
         sum(mean_bpd) OVER (PARTITION BY year) AS year_total
  FROM annual
)
SELECT country_id, year, months, reported_months, filled_months, mean_bpd, min_bpd, max_bpd,
       CASE WHEN prev_year = year - 1 AND prev > 0 THEN (mean_bpd - prev) / prev * 100 END AS annual_change_pct,
       CASE WHEN year_total <> 0 THEN mean_bpd * 100 / year_total END AS share_of_year_pct
FROM framed"""


MEASURE_BREAK_IMPACT_SQL = f"""
WITH t AS ({CLEAN_PRODUCTION_PANEL_SQL}), b AS (SELECT unnest(['2019-01', '2026-01', '2026-03']) AS break_period),
w AS (SELECT country_id, break_period, production_bpd_filled AS v,
  date_diff('month', CAST(break_period || '-01' AS DATE), period_date) AS k FROM t CROSS JOIN b),
s AS (SELECT country_id, break_period,
  count(v) FILTER (k BETWEEN -12 AND -1) AS before_months, count(v) FILTER (k BETWEEN 0 AND 11) AS after_months,
  avg(v) FILTER (k BETWEEN -12 AND -1) AS before_bpd, avg(v) FILTER (k BETWEEN 0 AND 11) AS after_bpd FROM w GROUP BY 1, 2)
SELECT *, CASE WHEN before_bpd > 0 THEN (after_bpd - before_bpd) / before_bpd * 100 END AS change_pct FROM s
"""
