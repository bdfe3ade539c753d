"""Monthly production panel: from landed rows to the clean eighteen-column table.

Landed rows are de-duplicated and split by key first (``key_status``): a row
with a NULL key, or whose (period, country_id) is still held by more than one
distinct row, is quarantined. Accepted rows then go through row transforms
(period parts, units, regimes) and one window pass per producer (fill, monthly
and yearly changes), which Spark plans as one shuffle by producer, one sort and
one window node.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from keelson.functions.regimes import PRODUCTION_REGIMES, Regimes
from keelson.functions.text import (
    finite_number,
    month_index,
    period_first_day,
    period_month,
    period_year,
    utc_iso,
)
from keelson.operators import quality as Q
from keelson.operators import windows as W
from keelson.operators.upsert import accepted_rows, key_status

RAW_COLUMNS = ["period", "country_id", "country_name", "value", "unit", "ingestion_timestamp", "source"]
PANEL_KEYS = ["period", "country_id"]
PARTITION_COLUMNS = ["year", "country_id"]

PANEL_SCHEMA = StructType(
    [
        StructField("period", StringType(), True),
        StructField("period_date", DateType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("country_id", StringType(), True),
        StructField("country_name", StringType(), True),
        StructField("production_bpd", DoubleType(), True),
        StructField("production_tbpd", DoubleType(), True),
        StructField("production_bpd_filled", DoubleType(), True),
        StructField("is_interpolated", BooleanType(), True),
        StructField("mom_change_bpd", DoubleType(), True),
        StructField("mom_change_pct", DoubleType(), True),
        StructField("yoy_change_pct", DoubleType(), True),
        StructField("structural_break_flag", StringType(), True),
        StructField("is_structural_break", BooleanType(), True),
        StructField("bronze_timestamp", StringType(), True),
        StructField("silver_timestamp", StringType(), True),
        StructField("source", StringType(), True),
    ]
)
PANEL_COLUMNS = PANEL_SCHEMA.fieldNames()

# Columns of the clean table that must hold no NULL, one verdict each.
REQUIRED_COLUMNS = ["period", "country_id", "structural_break_flag", "silver_timestamp", "source"]


@dataclass(frozen=True)
class PanelConfig:
    """Units, regimes, focus producer and gate thresholds of the panel cleaning."""

    scaled_unit: str = "TBPD"
    unit_factor: float = 1000.0
    regimes: Regimes = PRODUCTION_REGIMES
    focus: str = "VEN"
    min_rows: int = 300
    bpd_min: float = 0.0
    bpd_max: float = 20_000_000.0
    mom_min_share: float = 0.80
    yoy_min_share: float = 0.60
    yoy_periods: int = 12


def split_keys(raw: DataFrame) -> DataFrame:
    """Distinct landed rows with status 'accepted', 'null_key' or 'repeated_key'."""
    return key_status(raw.select(*RAW_COLUMNS), PANEL_KEYS)


def accepted(status: DataFrame) -> DataFrame:
    return status.where(F.col("status") == "accepted").select(*RAW_COLUMNS)


def accepted_of(raw: DataFrame) -> DataFrame:
    """The landed rows that ``split_keys`` accepts, where the others are not needed."""
    return accepted_rows(raw.select(*RAW_COLUMNS), PANEL_KEYS)


def production_bpd(cfg: PanelConfig = PanelConfig(), number: Column | None = None) -> tuple[Column, Column]:
    """(barrels/day, thousand barrels/day); the unit match is exact and case-sensitive.

    ``number`` is the already parsed value; by default the value text is parsed.
    """
    v = finite_number(F.col("value")) if number is None else number
    scaled = F.col("unit") == F.lit(cfg.scaled_unit)
    bpd = F.when(scaled, v * cfg.unit_factor).otherwise(v)
    tbpd = F.when(scaled, v).otherwise(v / cfg.unit_factor)
    return bpd, tbpd


def row_transforms(rows: DataFrame, run_ts: datetime, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Row-local columns: period parts, units, regime, break flag, lineage.

    The value is parsed in its own projection first, so both unit columns read
    the parsed number instead of parsing the text twice.
    """
    rows = rows.select("*", finite_number(F.col("value")).alias("_number"))
    bpd, tbpd = production_bpd(cfg, F.col("_number"))
    return rows.select(
        "period",
        period_first_day("period").alias("period_date"),
        period_year("period").alias("year"),
        period_month("period").alias("month"),
        "country_id",
        "country_name",
        bpd.alias("production_bpd"),
        tbpd.alias("production_tbpd"),
        cfg.regimes.label("period").alias("structural_break_flag"),
        cfg.regimes.is_break("period").alias("is_structural_break"),
        F.col("ingestion_timestamp").cast("string").alias("bronze_timestamp"),
        F.lit(utc_iso(run_ts)).alias("silver_timestamp"),
        "source",
    )


def window_transforms(rows: DataFrame, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Gap fill and changes per producer, ordered by period text, in one window pass."""
    w = W._spec("country_id", "period")
    prev = F.lag("production_bpd", 1).over(w)
    base = F.lag("production_bpd", cfg.yoy_periods).over(w)
    filled = W.fill_midpoint_expr("production_bpd", "country_id", "period")
    out = rows.select(
        "*",
        filled.alias("production_bpd_filled"),
        (F.col("production_bpd") - prev).alias("mom_change_bpd"),
        W.pct_change(F.col("production_bpd"), prev).alias("mom_change_pct"),
        W.pct_change(F.col("production_bpd"), base).alias("yoy_change_pct"),
    )
    out = out.withColumn(
        "is_interpolated", F.col("production_bpd").isNull() & F.col("production_bpd_filled").isNotNull()
    )
    return out.select(*PANEL_COLUMNS)


def transform(accepted_rows: DataFrame, run_ts: datetime, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """The eighteen-column clean rows of accepted landed rows, without writing."""
    return window_transforms(row_transforms(accepted_rows, run_ts, cfg), cfg)


def precondition_checks(cfg: PanelConfig = PanelConfig()) -> list[Q.Check]:
    return [Q.check_non_empty("input_not_empty"), Q.check_value_present("country_id", cfg.focus, "focus_present")]


def silver_checks(cfg: PanelConfig = PanelConfig()) -> list[Q.Check]:
    """The twelve checks of the clean monthly table."""
    return [
        Q.check_row_count(cfg.min_rows, "min_rows"),
        *[Q.check_column_not_null(c) for c in REQUIRED_COLUMNS],
        Q.check_min_at_least("production_bpd", cfg.bpd_min, "bpd_min"),
        Q.check_max_at_most("production_bpd", cfg.bpd_max, "bpd_max"),
        Q.check_expected_labels("structural_break_flag", "period", cfg.regimes),
        Q.check_unique_key(PANEL_KEYS),
        Q.check_fill_rate("mom_change_pct", cfg.mom_min_share, "mom_fill_rate"),
        Q.check_fill_rate("yoy_change_pct", cfg.yoy_min_share, "yoy_fill_rate"),
    ]


def producer_quality(table: DataFrame, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Bounds and change-fill checks per producer, in one grouped aggregation."""
    agg = table.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("production_bpd").alias("bpd_min"),
        F.max("production_bpd").alias("bpd_max"),
        F.try_divide(F.count("mom_change_pct").cast("double"), F.count(F.lit(1))).alias("mom_share"),
        F.try_divide(F.count("yoy_change_pct").cast("double"), F.count(F.lit(1))).alias("yoy_share"),
    )
    ok = (
        (F.col("bpd_min") >= cfg.bpd_min)
        & (F.col("bpd_max") <= cfg.bpd_max)
        & (F.col("mom_share") >= cfg.mom_min_share)
        & (F.col("yoy_share") >= cfg.yoy_min_share)
    )
    return agg.withColumn("passed", F.coalesce(ok, F.lit(False)))


def month_spine_rows(accepted_rows: DataFrame, start: str, end: str, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Every producer × month of [start, end], with presence and production."""
    from keelson.operators.windows import month_spine

    bpd, _ = production_bpd(cfg)
    producers = accepted_rows.select("country_id").distinct()
    spine = month_spine(producers, "country_id", start, end)
    rows = accepted_rows.select("period", "country_id", bpd.alias("production_bpd"), F.lit(True).alias("present"))
    out = spine.join(rows, ["period", "country_id"], "left")
    return out.select(
        "period", "country_id", F.coalesce("present", F.lit(False)).alias("present"), "production_bpd"
    )


def dated_rows(accepted_rows: DataFrame, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Accepted rows with a real month, their month index and production."""
    bpd, _ = production_bpd(cfg)
    return accepted_rows.select(
        "period",
        "country_id",
        bpd.alias("production_bpd"),
        month_index(period_year("period"), period_month("period")).alias("m"),
        period_first_day("period").alias("period_date"),
    ).where(F.col("period_date").isNotNull())


def fill_linear_rows(accepted_rows: DataFrame, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    rows = dated_rows(accepted_rows, cfg)
    out = W.fill_linear(rows, "production_bpd", "country_id", "period", "m", out="production_bpd_linear")
    return out.select("period", "country_id", "production_bpd_linear")


def calendar_changes(accepted_rows: DataFrame, cfg: PanelConfig = PanelConfig()) -> DataFrame:
    """Changes against exactly one and twelve calendar months earlier."""
    rows = dated_rows(accepted_rows, cfg)
    prev = W.calendar_lag("production_bpd", "country_id", "m", 1)
    base = W.calendar_lag("production_bpd", "country_id", "m", 12)
    v = F.col("production_bpd")
    return rows.select(
        "period",
        "country_id",
        (v - prev).alias("mom_calendar_bpd"),
        W.pct_change(v, prev).alias("mom_calendar_pct"),
        W.pct_change(v, base).alias("yoy_calendar_pct"),
    )


# Load-time formats of the landed panel (UTC): ISO with a T and microseconds, or a blank separator.
INGESTION_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd HH:mm:ssXXX")


def ingestion_time(text: Column) -> Column:
    """The landed load-time text, which is UTC, as a timestamp whatever the session time zone."""
    utc = F.concat(text, F.lit("+00:00"))
    return F.coalesce(*[F.try_to_timestamp(utc, F.lit(fmt)) for fmt in INGESTION_FORMATS])


def land_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Land raw panel rows as the bronze panel: (landed rows, rejected rows).

    Identical rows count once. A re-sent row replaces the earlier version of its
    (period, country_id): the latest load time wins, ties broken by the row's
    text so the choice never depends on input order. Rows with a NULL key or an
    unreadable load time are rejected. The choice is a grouped ``max_by`` with a
    partial aggregate per task, so a producer whose history was appended many
    times still shuffles one row per key and task.
    """
    rows = raw.select(*RAW_COLUMNS, ingestion_time(F.col("ingestion_timestamp")).alias("landed_at"))
    bad = F.col("period").isNull() | F.col("country_id").isNull() | F.col("landed_at").isNull()
    rejected = rows.where(bad).select(
        *RAW_COLUMNS,
        F.when(F.col("landed_at").isNull() & F.col("period").isNotNull() & F.col("country_id").isNotNull(),
               F.lit("bad_ingestion_timestamp")).otherwise(F.lit("null_key")).alias("reason"),
    )
    good = rows.where(~bad)
    payload = [c for c in RAW_COLUMNS if c not in PANEL_KEYS] + ["landed_at"]
    ordering = F.struct("landed_at", *[F.col(c) for c in payload if c != "landed_at"])
    latest = good.groupBy(*PANEL_KEYS).agg(F.max_by(F.struct(*payload), ordering).alias("_row"))
    landed = latest.select(*PANEL_KEYS, *[F.col("_row")[c].alias(c) for c in payload]).select(*RAW_COLUMNS, "landed_at")
    return landed, rejected
