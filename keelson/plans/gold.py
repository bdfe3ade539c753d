"""Consumption layer built from the clean monthly table once its gate approves it.

The clean table is checked with the twelve silver checks first; a failing gate
raises and nothing is built. The gold table then gives, per producer and year,
how many months exist, how many were reported or filled, the mean filled
production, the change of that mean against the previous year and the
producer's share of all producers' production that year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators import quality as Q
from keelson.plans import panel as P


def annual_production(silver: DataFrame) -> DataFrame:
    """Per (country_id, year): month counts, mean filled bpd, change and share.

    One grouped aggregation, then two small windows over its output: the
    previous year per producer and the year's total across producers. Both
    windows read one row per producer and year, never monthly rows.
    """
    annual = silver.where(F.col("year").isNotNull()).groupBy("country_id", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("production_bpd").alias("reported_months"),
        F.count_if(F.col("is_interpolated")).alias("filled_months"),
        F.avg("production_bpd_filled").alias("mean_bpd"),
        F.min("production_bpd").alias("min_bpd"),
        F.max("production_bpd").alias("max_bpd"),
    )
    by_producer = Window.partitionBy("country_id").orderBy("year")
    by_year = Window.partitionBy("year")
    prev = F.lag("mean_bpd").over(by_producer)
    prev_year = F.lag("year").over(by_producer)
    consecutive = prev_year == F.col("year") - 1
    return annual.select(
        "country_id",
        "year",
        "months",
        "reported_months",
        "filled_months",
        "mean_bpd",
        "min_bpd",
        "max_bpd",
        F.when(consecutive & (prev > 0), (F.col("mean_bpd") - prev) / prev * 100).alias("annual_change_pct"),
        F.try_divide(F.col("mean_bpd") * 100, F.sum("mean_bpd").over(by_year)).alias("share_of_year_pct"),
    )


def build_gold(silver: DataFrame, cfg: P.PanelConfig = P.PanelConfig()) -> DataFrame:
    """Gate the clean table with the silver checks, then build the annual table."""
    Q.enforce(Q.run_gate(silver, P.silver_checks(cfg)), "raise")
    return annual_production(silver)
