"""The past of the daily rates: every value a rate ever had, and the holes in each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.plans import rates as R
from keelson.plans.rate_jobs import FEED_STATUS_SQL, RATE_TABLE_SQL, loaded_rates
from keelson.sources.tables import new_run_dir, read_input, spread_by, stage


def value_history(loaded: DataFrame) -> DataFrame:
    """The spans of time in which each (series, date) held one value, from the lines that load.

    Files of a series that landed together count as one landing, in which the greatest
    batch_id decides. All landings of a date are brought together once, for every step here.
    """
    landings = spread_by(loaded.select(*R.RATE_KEYS, "landed_at", "batch_id", "valor_cambio"), R.RATE_KEYS)
    landings = landings.groupBy(*R.RATE_KEYS, "landed_at").agg(F.max_by("valor_cambio", "batch_id").alias("valor_cambio"))
    of_key = Window.partitionBy(*R.RATE_KEYS).orderBy("landed_at")
    changed = ~F.lag("valor_cambio").over(of_key).eqNullSafe(F.col("valor_cambio"))
    spans = landings.withColumn("_new", changed).where("_new")
    return spans.select(
        *R.RATE_KEYS, "valor_cambio", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(of_key).alias("valid_to")
    )


def rate_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each rate had since its first file, with when it held; stored as a table."""
    lines, files = read_input(spark, tables_dir, "feed_lines"), read_input(spark, tables_dir, "feed_batches")
    run = new_run_dir(spark, "rate-history")
    loaded = R.loaded_lines(R.classify_files(lines, files)).select(*R.RATE_KEYS, "landed_at", "batch_id", "valor_cambio")
    return stage(value_history(stage(loaded, f"{run}/lines")), f"{run}/rate_value_history")


def weekdays_before(day: Column) -> Column:
    """Days from Monday to Friday between a fixed Monday and ``day``, which is not counted."""
    days = F.unix_date(day) + 3  # 1970-01-01 was a Thursday
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def history_gaps(table: DataFrame, unpublished: DataFrame) -> DataFrame:
    """Runs of days without a stored rate in each series, plain weekends left out.

    ``unpublished`` holds the (series_code, data_referencia) that some file marked as
    having no value, repeated or not. A series has at most one row for each calendar day
    and source here, so its history fits a task however many files brought it. Whole
    series are brought together once, in more tasks the more days there are.
    """
    day, in_series = F.col("data_referencia"), Window.partitionBy("series_code").orderBy("data_referencia")
    marks = unpublished.select(*R.RATE_KEYS).distinct().withColumn("stored", F.lit(False))
    marks = stage(marks, f"{new_run_dir(table.sparkSession, 'rate-gaps')}/unpublished")
    days = table.select(*R.RATE_KEYS, F.lit(True).alias("stored")).unionByName(marks)
    days = spread_by(days, ["series_code"]).groupBy(*R.RATE_KEYS).agg(F.bool_or("stored").alias("stored"))
    last = F.last(F.when(F.col("stored"), day), ignorenulls=True).over(in_series)
    days = days.select("*", last.alias("after"))  # the last stored day so far
    holes = days.groupBy("series_code", "after").agg(F.count_if(~F.col("stored")).alias("unpublished_days"))
    following = F.lead("after").over(Window.partitionBy("series_code").orderBy("after"))
    holes = holes.where(F.col("after").isNotNull()).select("*", following.alias("before"))
    first, last = F.date_add("after", 1), F.date_sub("before", 1)
    return holes.select(
        "series_code",
        first.alias("first_missing"),
        last.alias("last_missing"),
        (F.datediff("before", "after") - 1).cast("bigint").alias("missing_days"),
        (weekdays_before(F.col("before")) - weekdays_before(first)).cast("bigint").alias("missing_weekdays"),
        "unpublished_days",
    ).where(F.col("missing_weekdays") > 0)


def rate_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holes in every stored rate history, and how many of their days the source left unpublished."""
    load = loaded_rates(spark, tables_dir)
    # Lines of files without a source are refused, but tell as well that a day had no value.
    unpublished = load.lines.where(F.col("data_referencia").isNotNull() & F.col("valor_cambio").isNull())
    return history_gaps(load.table, unpublished)


RATE_VALUE_HISTORY_SQL = f"""WITH {FEED_STATUS_SQL},
landings AS (
  SELECT series_code, data_referencia, landed_at, max_by(valor_cambio, batch_id) AS valor_cambio
  FROM feed_status WHERE status = 'loaded' GROUP BY ALL
),
changes AS (
  SELECT *, lag(valor_cambio) OVER (PARTITION BY series_code, data_referencia ORDER BY landed_at) AS old FROM landings
)
SELECT series_code, data_referencia, valor_cambio, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY series_code, data_referencia ORDER BY landed_at) AS valid_to
FROM changes WHERE old IS DISTINCT FROM valor_cambio"""

RATE_HISTORY_GAPS_SQL = f"""WITH {RATE_TABLE_SQL},
followed AS (
  SELECT series_code, data_referencia AS a, lead(data_referencia) OVER (PARTITION BY series_code ORDER BY data_referencia) AS b
  FROM rate_table
),
missing AS (
  SELECT series_code, a + 1 AS first_missing, b - 1 AS last_missing,
         unnest(generate_series(a + 1, b - 1, INTERVAL 1 DAY))::DATE AS day
  FROM followed WHERE b > a + 1
),
unpublished AS (
  SELECT DISTINCT series_code, data_referencia AS day, true AS marked FROM feed_parsed
  WHERE data_referencia IS NOT NULL AND valor_cambio IS NULL
)
SELECT series_code, first_missing, last_missing, count(*) AS missing_days,
       count(*) FILTER (WHERE isodow(day) < 6) AS missing_weekdays, count(marked) AS unpublished_days
FROM missing LEFT JOIN unpublished USING (series_code, day)
GROUP BY ALL HAVING count(*) FILTER (WHERE isodow(day) < 6) > 0"""
