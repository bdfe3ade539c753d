"""Studies of the production regimes: where histories break by themselves, and what rates have to do with it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.panel import PanelConfig
from keelson.plans.panel_jobs import CLEAN_PRODUCTION_PANEL_SQL, resulting_table
from keelson.plans.rate_products import PROMOTE_RATES_TO_SILVER_SQL, promote_rates_to_silver


def best_breaks(values: np.ndarray, regimes: int, shortest: int) -> list[int]:
    """Where to split a series so that its values lie closest to the means of their regimes.

    Returns the first position of every regime and the series' length. Of splits whose sums
    of squares differ by less than a billionth of the whole series', the earliest wins.
    """
    n = len(values)
    centred = values - values.mean()
    total = float((centred**2).sum())
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    at = np.arange(n + 1)
    length = at[None, :] - at[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / length
    cost = np.where(length >= shortest, np.maximum(cost, 0), np.inf)  # cost[a, b] of one regime from a up to b
    rest = [cost[:, n]]  # rest[k][a]: the least cost of k + 1 regimes from a on
    for _ in range(regimes - 1):
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    slack = total * 1e-9 if total > np.abs(values).max() ** 2 * n * 1e-24 else np.inf
    allowed, spent, found = rest[-1][0] + slack, 0.0, [0]
    for left in range(regimes - 2, -1, -1):
        whole = spent + cost[found[-1]] + rest[left]
        found.append(int(np.argmax(whole < allowed)))
        spent += cost[found[-2], found[-1]]
    return [*found, n]


REGIME_COLUMNS = "country_id string, regime_no int, first_period string, last_period string, months bigint, mean_bpd double"


def regime_breaks(table: DataFrame, regimes: int = 4, shortest: int = 6) -> DataFrame:
    """Each producer's history split into the regimes that fit it best.

    A producer has at most one row for each month, so its history is small; producers are
    spread over the cluster. Those with too few months for the regimes have no rows.
    """

    def split(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("period", key=lambda text: text.str.encode("utf-8"))
        values, periods = history["production_bpd"].to_numpy(), history["period"].tolist()
        if len(values) < regimes * shortest:
            return pd.DataFrame(columns=[name.split()[0] for name in REGIME_COLUMNS.split(", ")])
        breaks = best_breaks(values, regimes, shortest)
        rows = [
            (history["country_id"].iloc[0], k + 1, periods[a], periods[b - 1], b - a, values[a:b].mean())
            for k, (a, b) in enumerate(zip(breaks, breaks[1:]))
        ]
        return pd.DataFrame(rows, columns=[name.split()[0] for name in REGIME_COLUMNS.split(", ")])

    return table.select("country_id", "period", "production_bpd").groupBy("country_id").applyInPandas(split, REGIME_COLUMNS)


def find_regime_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three months at which each producer's reported production breaks most clearly."""
    cfg = PanelConfig()
    return regime_breaks(resulting_table(spark, tables_dir).where(F.col("production_bpd").between(cfg.bpd_min, cfg.bpd_max)))


def changes_together(rates: DataFrame, production: DataFrame, least: int = 3) -> DataFrame:
    """How closely the monthly changes of each series follow those of one producer, by regime.

    Both tables have period and mom_change_pct; months without a change on either side are
    left out. Fewer than ``least`` months, or a side that never varies, have no correlation.
    """
    ours = production.where(F.col("mom_change_pct").isNotNull()).select("period", F.col("mom_change_pct").alias("produced"))
    pairs = rates.where(F.col("mom_change_pct").isNotNull()).join(ours, "period")
    sides = ("mom_change_pct", "produced")
    spread = [F.max(name) - F.min(name) > 1e-9 for name in sides]
    varies = (F.count("*") >= least) & spread[0] & spread[1]
    # F.corr would fail on a side that never varies, even where its result is not used.
    deviations = F.stddev_pop(sides[0]) * F.stddev_pop(sides[1])
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(*sides), deviations)))
    return pairs.groupBy("series_code", "structural_break_flag").agg(
        F.count("*").alias("months"), F.when(varies, correlation).alias("correlation")
    )


def relate_rates_to_production(spark: SparkSession, tables_dir: str, producer: str = PanelConfig().focus) -> DataFrame:
    """The correlation of every exchange rate's monthly changes with one producer's output, by regime."""
    production = resulting_table(spark, tables_dir).where(F.col("country_id") == producer)
    return changes_together(promote_rates_to_silver(spark, tables_dir), production)


RELATE_RATES_TO_PRODUCTION_SQL = f"""
WITH rates AS ({PROMOTE_RATES_TO_SILVER_SQL}),
pairs AS (
  SELECT r.series_code, r.structural_break_flag, r.mom_change_pct AS x, p.mom_change_pct AS y
  FROM rates r JOIN ({CLEAN_PRODUCTION_PANEL_SQL}) p USING (period)
  WHERE p.country_id = 'VEN' AND r.mom_change_pct IS NOT NULL AND p.mom_change_pct IS NOT NULL
)
SELECT series_code, structural_break_flag, count(*) AS months,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""
