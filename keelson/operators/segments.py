"""The window operators for series of any length, in segments that many tasks share.

``operators.windows`` sorts an entity's whole history in one task. Here the rows of all
entities are range-sorted together, so that a long history is cut into segments, each in a
task of its own. What a row needs from beyond its segment (the values just before it, the
nearest known values on both sides) is found in a table with one row for each segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.windows import pct_change
from keelson.sources.tables import new_run_dir, stage


def with_neighbours(df: DataFrame, value: str, entity: str, time: str, lags: tuple[int, ...]) -> DataFrame:
    """Add lag_<n>, the value n rows before in the entity's history, and known_before and known_after.

    The latter are the nearest non-NULL values before and after the row. Equal times of an
    entity come in any order. Tables with very many rows for each shuffle partition need
    more partitions, as a segment is what a partition holds of an entity.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(tasks, entity, time).sortWithinPartitions(entity, time)
    place = F.monotonically_increasing_id()  # the number of the partition stands in the upper bits
    rows = stage(ordered.withColumn("_place", place), f"{new_run_dir(df.sparkSession, 'segments')}/ordered")
    rows = rows.withColumns({"_entity": F.col(entity), "_segment": F.shiftright("_place", 33)})
    keys, most = ["_entity", "_segment"], max(lags)

    # One row for each segment: its last values and its first and last known one.
    in_segment = Window.partitionBy(*keys).orderBy("_place")
    from_end = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_place")))
    entry = F.struct("_place", F.col(value).alias("value"))
    known = F.when(F.col(value).isNotNull(), F.col("_place"))
    segments = rows.withColumn("_from_end", from_end).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_from_end") <= most, entry))).alias("ends"),
        F.min_by(value, known).alias("first_known"),
        F.max_by(value, known).alias("last_known"),
    )
    of_entity = Window.partitionBy("_entity").orderBy("_segment")
    earlier = F.flatten(F.collect_list("ends").over(of_entity.rowsBetween(-most, -1)))
    segments = segments.select(
        F.col("_entity").alias("_e"),
        F.col("_segment").alias("_s"),
        F.reverse(F.transform(earlier, lambda x: x["value"])).alias("_earlier"),  # the nearest first
        F.last("last_known", ignorenulls=True).over(of_entity.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.expr("lead(first_known, 1) IGNORE NULLS OVER (PARTITION BY _entity ORDER BY _segment)").alias("_after"),
    )
    joined = rows.join(segments, F.col("_entity").eqNullSafe(F.col("_e")) & (F.col("_segment") == F.col("_s")), "left")
    number = F.row_number().over(in_segment)
    near = "(`{}`, 1) IGNORE NULLS OVER (PARTITION BY _entity, _segment ORDER BY _place)".format(value)
    columns = {f"lag_{n}": F.when(number > n, F.lag(value, n).over(in_segment)).otherwise(F.get("_earlier", n - number)) for n in lags}
    columns["known_before"] = F.coalesce(F.expr("lag" + near), "_before")
    columns["known_after"] = F.coalesce(F.expr("lead" + near), "_after")
    return joined.select(*df.columns, *[column.alias(name) for name, column in columns.items()])


def series_changes(df: DataFrame, value: str, entity: str, time: str, periods: int = 12) -> DataFrame:
    """Changes, filled values and their flag for each row, as ``operators.windows`` gives them.

    Adds change and change_pct against the row before, yoy_change_pct against the row
    ``periods`` before, filled (a gap takes the midpoint of its nearest known neighbours)
    and is_interpolated.
    """
    rows = with_neighbours(df, value, entity, time, (1, periods))
    own = F.col(value)
    filled = F.coalesce(own, (F.col("known_before") + F.col("known_after")) / 2)
    return rows.select(
        *df.columns,
        (own - F.col("lag_1")).alias("change"),
        pct_change(own, F.col("lag_1")).alias("change_pct"),
        pct_change(own, F.col(f"lag_{periods}")).alias("yoy_change_pct"),
        filled.alias("filled"),
        (own.isNull() & filled.isNotNull()).alias("is_interpolated"),
    )
