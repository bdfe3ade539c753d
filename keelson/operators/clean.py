"""Row-level cleaning steps as DataFrame functions.

Each takes a DataFrame and column names and returns a DataFrame with one
projection or filter added, so steps chain with ``DataFrame.transform`` and
Catalyst folds them into the scan's pipeline (no shuffle, pushed filters).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.regimes import Regimes
from keelson.functions.text import finite_number, period_first_day, period_month, period_year, utc_iso


def coerce_numeric(df: DataFrame, col: str, out: str, strict: bool = False) -> DataFrame:
    """Text to double: a finite decimal number, else NULL; ``strict`` fails on bad text."""
    value = F.col(col).cast("double") if strict else finite_number(F.col(col))
    return df.withColumn(out, value)


def parse_date(df: DataFrame, col: str, out: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Text to date with an explicit format; text that does not match gives NULL."""
    return df.withColumn(out, F.try_to_date(F.col(col), fmt))


def drop_gaps(df: DataFrame, value: str) -> DataFrame:
    """Rows that carry a value; no value is carried into a gap."""
    return df.where(F.col(value).isNotNull())


def parse_period(df: DataFrame, period: str = "period") -> DataFrame:
    """Year, month and first-of-month date of a yyyy-MM period."""
    return df.select(
        "*",
        period_year(period).alias("year"),
        period_month(period).alias("month"),
        period_first_day(period).alias("period_date"),
    )


def normalize_units(
    df: DataFrame, value: str, unit: str, scaled_unit: str = "TBPD", factor: float = 1000.0,
    out: tuple[str, str] = ("production_bpd", "production_tbpd"),
) -> DataFrame:
    """The measure in base units and in thousands; only an exact ``scaled_unit`` is scaled."""
    scaled = F.col(unit) == F.lit(scaled_unit)
    v = F.col(value)
    return df.select(
        "*",
        F.when(scaled, v * factor).otherwise(v).alias(out[0]),
        F.when(scaled, v).otherwise(v / factor).alias(out[1]),
    )


def label_regimes(df: DataFrame, time: str, regimes: Regimes, out: str = "structural_break_flag") -> DataFrame:
    """The regime label of each period between the ordered breaks."""
    return df.withColumn(out, regimes.label(time))


def flag_breaks(df: DataFrame, time: str, regimes: Regimes, out: str = "is_structural_break") -> DataFrame:
    """True exactly in a break month."""
    return df.withColumn(out, regimes.is_break(time))


def stamp_lineage(
    df: DataFrame, columns: list[str], run_ts: datetime, upstream: str = "ingestion_timestamp"
) -> DataFrame:
    """Upstream load time as ``bronze_timestamp``, run time as ``silver_timestamp``, in ``columns`` order."""
    stamped = df.withColumn("bronze_timestamp", F.col(upstream).cast("string")).withColumn(
        "silver_timestamp", F.lit(utc_iso(run_ts))
    )
    return stamped.select(*columns)


def slice_series(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows of one entity, a NULL test or a flag; pushed down to the scan."""
    return df.where(predicate)


def chain(df: DataFrame, *steps) -> DataFrame:
    """Apply ``steps`` (functions of a DataFrame) in order with ``DataFrame.transform``."""
    for step in steps:
        df = df.transform(step)
    return df

