"""Per-entity time-series window operators.

Every operator orders one entity's rows by time and looks at neighbouring rows.
They share one window specification, so however many are chained Spark plans a
single shuffle by entity, a single sort and one window node. No frame reaches to
``unboundedFollowing``: the next known value comes from ``lead ... IGNORE
NULLS``, which is linear in series length where a forward-open frame is
quadratic. An entity's history is sorted inside one task; parallelism comes
from the number of entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _spec(entity: str, time: str) -> Window:
    return Window.partitionBy(entity).orderBy(F.col(time).asc())


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _over(fn: str, value: str, offset: int, entity: str, time: str, ignore_nulls: bool) -> Column:
    nulls = " IGNORE NULLS" if ignore_nulls else ""
    return F.expr(
        f"{fn}({_q(value)}, {offset}){nulls} OVER (PARTITION BY {_q(entity)} ORDER BY {_q(time)} ASC)"
    )


def pct_change(current: Column, base: Column) -> Column:
    """((current - base) / base) * 100 when base is above 0; NULL otherwise."""
    return F.when(base > 0, ((current - base) / base) * 100)


def period_change(
    df: DataFrame, value: str, entity: str, time: str, out: str = "change", lag: int = 1
) -> DataFrame:
    """Value minus the value ``lag`` rows earlier (rows, not calendar months)."""
    prev = F.lag(value, lag).over(_spec(entity, time))
    return df.withColumn(out, F.col(value) - prev)


def period_change_pct(
    df: DataFrame, value: str, entity: str, time: str, out: str = "change_pct", lag: int = 1
) -> DataFrame:
    """Percentage change against the row ``lag`` rows earlier; NULL on a base <= 0."""
    prev = F.lag(value, lag).over(_spec(entity, time))
    return df.withColumn(out, pct_change(F.col(value), prev))


def yoy_change_pct(
    df: DataFrame, value: str, entity: str, time: str, out: str = "yoy_change_pct", periods: int = 12
) -> DataFrame:
    """Year-over-year percentage change against the row ``periods`` rows back."""
    return period_change_pct(df, value, entity, time, out=out, lag=periods)


def fill_midpoint_expr(value: str, entity: str, time: str) -> Column:
    """The value, or the mean of the nearest earlier and later known values."""
    before = _over("lag", value, 1, entity, time, ignore_nulls=True)
    after = _over("lead", value, 1, entity, time, ignore_nulls=True)
    return F.coalesce(F.col(value), (before + after) / 2)


def fill_midpoint(df: DataFrame, value: str, entity: str, time: str, out: str = "filled") -> DataFrame:
    """Fill each NULL with the midpoint of its nearest known neighbours.

    Every NULL of a run gets the same midpoint; leading and trailing NULLs stay
    NULL and known values never change.
    """
    return df.withColumn(out, fill_midpoint_expr(value, entity, time))


def flag_imputed(df: DataFrame, value: str, filled: str, out: str = "is_interpolated") -> DataFrame:
    """True when the original is NULL and the filled value is not; never NULL."""
    return df.withColumn(out, F.col(value).isNull() & F.col(filled).isNotNull())


def fill_linear(
    df: DataFrame, value: str, entity: str, time: str, index: str, out: str = "linear"
) -> DataFrame:
    """Fill each NULL on the straight line between its nearest known neighbours.

    ``index`` is a numeric position (a month index), so the weight is the
    distance in months, not in rows. Edges without a neighbour stay NULL.
    """
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(index).alias("i"), F.col(value).alias("v")))
    tmp = "_known_point"
    with_point = df.withColumn(tmp, known)
    before = _over("lag", tmp, 1, entity, time, ignore_nulls=True)
    after = _over("lead", tmp, 1, entity, time, ignore_nulls=True)
    i = F.col(index)
    line = before["v"] + (after["v"] - before["v"]) * (i - before["i"]) / (after["i"] - before["i"])
    return with_point.withColumn(out, F.coalesce(F.col(value), line)).drop(tmp)


def calendar_lag(value: str, entity: str, index: str, months: int) -> Column:
    """The value of the same entity's row exactly ``months`` index steps earlier.

    A range frame of one exact offset, so an absent month gives NULL rather than
    reaching to an older row.
    """
    w = Window.partitionBy(entity).orderBy(F.col(index)).rangeBetween(-months, -months)
    return F.first(value).over(w)


def month_spine(
    entities: DataFrame, entity: str, start: str, end: str, period: str = "period"
) -> DataFrame:
    """One row per entity and calendar month of [start, end], as yyyy-MM text.

    Each entity row is expanded in place with ``explode(sequence(...))``, so the
    spine is generated where the entity row sits, without a cross join.
    """
    months = F.sequence(
        F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")), F.expr("INTERVAL 1 MONTH")
    )
    spine = entities.select(F.explode(months).alias("_month"), F.col(entity))
    return spine.select(F.date_format("_month", "yyyy-MM").alias(period), F.col(entity))
