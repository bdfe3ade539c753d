"""Series that go by several codes, told by their values alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import new_run_dir, stage


def find_renamed_series(rates: DataFrame, least_dates: int = 10, least_equal: float = 0.95) -> DataFrame:
    """Pairs of codes in ``rates`` (series_code, data_referencia, valor_cambio) that look like one series.

    A source that renames a series usually publishes both codes for a while. Two codes match
    when they share at least ``least_dates`` dates and have exactly the same value on at least
    the share ``least_equal`` of them, which must be above zero. The old code is the one that ends
    first, then the one that begins first, then the lesser text. Rows with a null are ignored; of
    rows repeated for a code and date the greatest value counts. A code may be in several pairs.

    Codes with the very same history are compared as one, and their pairs listed at the end.
    The others meet only on a date and value that both have, and those with too few such dates
    are dropped before shared dates are counted. That count compares sorted lists of dates, at
    most one entry for each day of a history.
    """
    rates = rates.select("series_code", "data_referencia", "valor_cambio").dropna()
    rates = rates.groupBy("series_code", "data_referencia").agg(F.max("valor_cambio").alias("valor_cambio"))
    history = F.array_sort(F.collect_list(F.struct("data_referencia", "valor_cambio"))).alias("history")
    histories = rates.groupBy("series_code").agg(history).groupBy("history")
    histories = histories.agg(F.min("series_code").alias("id"), F.collect_list("series_code").alias("codes"))
    histories = stage(histories, f"{new_run_dir(rates.sparkSession, 'renamed')}/histories")

    one, two = (histories.select(F.col("id").alias(name), F.inline("history")) for name in ("one", "two"))
    equal = one.join(two, ["data_referencia", "valor_cambio"]).where("one < two")
    equal = equal.groupBy("one", "two").agg(F.count("*").alias("equal_dates"))
    equal = equal.where(F.col("equal_dates") >= least_dates * least_equal)

    dates = F.col("history.data_referencia")
    for name in ("one", "two"):
        side_of = histories.select(F.col("id").alias(name), dates.alias(f"{name}_dates"), F.col("codes").alias(f"{name}_codes"))
        equal = equal.join(side_of, name)
    shared = F.size(F.array_intersect("one_dates", "two_dates")).cast("bigint")
    pairs = equal.withColumn("shared_dates", shared)
    pairs = pairs.where((F.col("shared_dates") >= least_dates) & (F.col("equal_dates") >= least_equal * F.col("shared_dates")))

    def ends(name: str) -> list[Column]:
        known = F.col(f"{name}_dates")
        return [F.element_at(known, 1).alias(f"{name}_first"), F.element_at(known, -1).alias(f"{name}_last")]

    pairs = pairs.select("shared_dates", "equal_dates", *ends("one"), *ends("two"), "one_codes", "two_codes")
    same = histories.where((F.size("codes") > 1) & (F.size("history") >= least_dates))
    same = same.select(F.size("history").cast("bigint").alias("shared_dates"), dates.alias("one_dates"), dates.alias("two_dates"), "codes")
    same = same.select("shared_dates", F.col("shared_dates").alias("equal_dates"), *ends("one"), *ends("two"), "codes")
    same = same.select("*", F.explode("codes").alias("one")).select("*", F.explode("codes").alias("two")).where("one < two").drop("codes")
    pairs = pairs.select("*", F.explode("one_codes").alias("one")).select("*", F.explode("two_codes").alias("two"))
    pairs = pairs.drop("one_codes", "two_codes").unionByName(same)

    def side(name: str):
        return F.struct(F.col(f"{name}_last").alias("last"), F.col(f"{name}_first").alias("first"), F.col(name).alias("code"))

    pairs = pairs.select("shared_dates", "equal_dates", F.least(side("one"), side("two")).alias("old"), F.greatest(side("one"), side("two")).alias("new"))
    return pairs.select(
        F.col("old.code").alias("old_code"),
        F.col("new.code").alias("new_code"),
        "shared_dates",
        "equal_dates",
        F.col("old.last").alias("old_last_date"),
        F.col("new.first").alias("new_first_date"),
    )
