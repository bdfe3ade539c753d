"""Profiles: row counts, ranges, NULL counts, duplication and regime summaries.

Each profile is one aggregation (grouped where it says so), returned as a
DataFrame rather than printed, so callers can join, store or gate on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.quality import distinct_keys


def coverage_profile(df: DataFrame, time: str, by: Sequence[str] = (), names=("row_count", "first", "last")) -> DataFrame:
    """Row count and earliest and latest time, per group; NULL times count as rows only."""
    n, lo, hi = names
    aggs = [F.count(F.lit(1)).alias(n), F.min(time).alias(lo), F.max(time).alias(hi)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, null_count), from a single aggregation.

    ``count_if`` is 0 on empty input, so an empty table gives zeros.
    """
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*rows)))


def duplicate_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys (NULL counting as a value), their ratio and its floor."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), distinct_keys(keys).alias("distinct_keys")
    ).select(
        "row_count",
        "distinct_keys",
        F.try_divide(F.col("row_count").cast("double"), F.col("distinct_keys")).alias("ratio"),
    ).withColumn("floored_ratio", F.floor("ratio").cast("bigint"))


def approx_distinct_keys(keys: Sequence[str], log_entries: int = 14):
    """Theta-sketch estimate of distinct keys, NULL counting as a value.

    Exact while the keys fit the sketch's 2 ** ``log_entries`` entries.
    """
    key = F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})
    return F.theta_sketch_estimate(F.theta_sketch_agg(key, log_entries)).cast("double")


def bitmap_distinct(df: DataFrame, value, by: Sequence[str], out: str) -> DataFrame:
    """Distinct count of a non-negative integer column per group, through bitmaps.

    Values are split into fixed 32,768-bit buckets; each (group, bucket) keeps one
    4 KB bitmap built by a partial aggregate in every task, so the shuffle moves a
    few kilobytes per group however many rows repeat a value. Dates as day
    numbers fall into one or two buckets, which makes this as cheap as a sketch
    while staying exact.
    """
    v = F.col(value) if isinstance(value, str) else value
    per_bucket = (
        df.where(v.isNotNull())
        .groupBy(*by, F.bitmap_bucket_number(v).alias("_bucket"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(v))).alias("_n"))
    )
    return per_bucket.groupBy(*by).agg(F.sum("_n").cast("bigint").alias(out))


def distinct_labels(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-NULL values of a label column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def regime_summary(df: DataFrame, regime: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean of non-NULL values and row count per regime (and group).

    The mean skips NULLs while the count includes their rows.
    """
    return df.groupBy(*by, regime).agg(F.avg(value).alias("mean_bpd"), F.count(F.lit(1)).alias("months"))


def imputation_rate(df: DataFrame, flag: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows with the flag true, all rows and the percentage, per group."""
    aggs = [F.count_if(F.col(flag)).alias("imputed"), F.count(F.lit(1)).alias("total")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.withColumn("pct", F.try_divide(F.col("imputed") * F.lit(100.0), F.col("total")))


def ordered_report(df: DataFrame, by: Sequence[str], n: int | None = None) -> DataFrame:
    """Rows sorted ascending; a limit only when the caller asks for a top-n."""
    out = df.orderBy(*[F.col(c).asc() for c in by])
    return out.limit(n) if n is not None else out
