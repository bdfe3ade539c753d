"""Tables made from loaded daily rates: one rate out of two feeds, and a monthly rate panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.regimes import PRODUCTION_REGIMES
from keelson.operators.segments import series_changes
from keelson.plans import rates as R
from keelson.plans.rate_jobs import (
    INGEST_RATE_FEED_SQL,
    RATE_TABLE_SQL,
    SERIES_GATE_SQL,
    RateInputs,
    load_rate_feed,
    loaded_rates,
    rate_inputs,
    rate_store,
)
from keelson.sources.tables import new_run_dir, read_input, stage


def combine_sources(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per series and date of two daily rate tables; the first one's value wins.

    A value that only the second table has counts as carried forward when it equals that
    table's value on the series' date before.
    """
    before = F.lag("valor_cambio").over(Window.partitionBy("series_code").orderBy("data_referencia"))
    repeated = F.coalesce(F.col("valor_cambio") == before, F.lit(False))
    held = F.struct("valor_cambio", F.col("carried").alias("is_carried_forward"))
    nothing = F.lit(None).cast("struct<valor_cambio:double,is_carried_forward:boolean>")
    ours = first.withColumn("carried", F.col("is_carried_forward")).select(*R.RATE_KEYS, held.alias("a"), nothing.alias("b"))
    theirs = second.withColumn("carried", repeated).select(*R.RATE_KEYS, nothing.alias("a"), held.alias("b"))
    both = ours.unionByName(theirs).groupBy(*R.RATE_KEYS).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    chosen = F.when(F.col("a").isNotNull(), F.col("a")).otherwise(F.col("b"))
    return both.select(
        *R.RATE_KEYS,
        chosen["valor_cambio"].alias("valor_cambio"),
        F.when(F.col("a").isNotNull(), "first").otherwise("second").alias("source"),
        F.col("b.valor_cambio").alias("second_value"),
        chosen["is_carried_forward"].alias("is_carried_forward"),
    )


def consolidate_rate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official daily rates, completed by those of a second feed.

    Both loads keep their refused lines, with the reason, in their own quarantine.
    """
    run = new_run_dir(spark, "rates-combined")
    official = rate_inputs(spark, tables_dir)
    other = RateInputs(
        read_input(spark, tables_dir, "carried_batches"),
        read_input(spark, tables_dir, "carried_lines"),
        official.prior.limit(0),
    )
    first = load_rate_feed(spark, official, rate_store(spark, f"{run}/first"), reports=False).table
    second = load_rate_feed(spark, other, rate_store(spark, f"{run}/second"), reports=False).table
    return stage(combine_sources(first, second), f"{run}/rate_combined")


def monthly_rates(daily: DataFrame) -> DataFrame:
    """Each series' published months: days, mean and last rate, change and regime."""
    months = daily.groupBy("series_code", F.date_format("data_referencia", "yyyy-MM").alias("period")).agg(
        F.count("*").alias("published_days"),
        F.avg("valor_cambio").alias("mean_rate"),
        F.max_by("valor_cambio", "data_referencia").alias("last_rate"),
    )
    before = F.lag("mean_rate").over(Window.partitionBy("series_code").orderBy("period"))
    change = (F.col("mean_rate") - before) / before * 100
    return months.select(
        "*", change.alias("mom_change_pct"), PRODUCTION_REGIMES.label("period").alias("structural_break_flag")
    )


def promote_rates_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly panel of all rate series that pass their load gate.

    The other series are stored beside it, with the names of the checks they failed.
    """
    run = new_run_dir(spark, "rates-monthly")
    daily = load_rate_feed(spark, rate_inputs(spark, tables_dir), rate_store(spark, run), reports=False).table
    failed = F.collect_list(F.when(~F.col("passed"), F.col("check_name")))
    verdicts = stage(R.series_gate(daily).groupBy("series_code").agg(failed.alias("failed_checks")), f"{run}/verdicts")
    held_back = stage(verdicts.where(F.size("failed_checks") > 0), f"{run}/held_back")
    refused = held_back.select(F.col("series_code").alias("_refused"))
    promoted = daily.join(refused, F.col("series_code").eqNullSafe(F.col("_refused")), "left_anti")
    return stage(monthly_rates(promoted), f"{run}/rate_monthly")


# Reference SQL of the two jobs. The second feed goes through the same statement as the
# first one, over its own tables and no stored state.
SECOND_RATE_TABLE_SQL = (
    INGEST_RATE_FEED_SQL.replace("FROM feed_lines", "FROM carried_lines")
    .replace("JOIN feed_batches", "JOIN carried_batches")
    .replace("FROM rate_bronze_prior p", "FROM (SELECT * FROM rate_bronze_prior WHERE false) p")
)

CONSOLIDATE_RATE_SOURCES_SQL = f"""
WITH a AS ({INGEST_RATE_FEED_SQL}),
b AS (
  SELECT *, coalesce(valor_cambio = lag(valor_cambio) OVER (PARTITION BY series_code ORDER BY data_referencia), false) AS again
  FROM ({SECOND_RATE_TABLE_SQL})
)
SELECT coalesce(a.series_code, b.series_code) AS series_code,
       coalesce(a.data_referencia, b.data_referencia) AS data_referencia,
       CASE WHEN a.series_code IS NOT NULL THEN a.valor_cambio ELSE b.valor_cambio END AS valor_cambio,
       CASE WHEN a.series_code IS NOT NULL THEN 'first' ELSE 'second' END AS source,
       b.valor_cambio AS second_value,
       CASE WHEN a.series_code IS NOT NULL THEN a.is_carried_forward ELSE b.again END AS is_carried_forward
FROM a FULL JOIN b ON a.series_code = b.series_code AND a.data_referencia = b.data_referencia"""

PROMOTE_RATES_TO_SILVER_SQL = f"""WITH {SERIES_GATE_SQL},
good AS (SELECT series_code FROM series_gate GROUP BY series_code HAVING bool_and(passed)),
months AS (
  SELECT series_code, strftime(data_referencia, '%Y-%m') AS period, count(*) AS published_days,
         avg(valor_cambio) AS mean_rate, arg_max(valor_cambio, data_referencia) AS last_rate
  FROM rate_table WHERE series_code IN (SELECT series_code FROM good) GROUP BY ALL
)
SELECT *, (mean_rate - lag(mean_rate) OVER w) / lag(mean_rate) OVER w * 100 AS mom_change_pct,
       CASE WHEN period < '2019-01' THEN 'PRE_SANCTIONS' WHEN period < '2026-01' THEN 'POST_SANCTIONS'
            WHEN period < '2026-03' THEN 'POST_MADURO' ELSE 'POST_HORMUZ' END AS structural_break_flag
FROM months WINDOW w AS (PARTITION BY series_code ORDER BY period)"""


def daily_rate_moves(spark: SparkSession, tables_dir: str, year: int = 252) -> DataFrame:
    """How every stored rate moved since the series' day before, and since ``year`` stored days before.

    Computed in segments, so a series of any length is shared by many tasks.
    """
    load = loaded_rates(spark, tables_dir)
    moves = series_changes(load.table.select(*R.RATE_KEYS, "valor_cambio"), "valor_cambio", "series_code", "data_referencia", year)
    return moves.select(*R.RATE_KEYS, "valor_cambio", "change", "change_pct", F.col("yoy_change_pct").alias("year_change_pct"))


DAILY_RATE_MOVES_SQL = f"""WITH {RATE_TABLE_SQL},
moves AS (
  SELECT series_code, data_referencia, valor_cambio, lag(valor_cambio) OVER w AS prev, lag(valor_cambio, 252) OVER w AS base
  FROM rate_table WINDOW w AS (PARTITION BY series_code ORDER BY data_referencia)
)
SELECT series_code, data_referencia, valor_cambio, valor_cambio - prev AS change,
       CASE WHEN prev > 0 THEN (valor_cambio - prev) / prev * 100 END AS change_pct,
       CASE WHEN base > 0 THEN (valor_cambio - base) / base * 100 END AS year_change_pct
FROM moves"""
