"""Daily rate feeds: from landed feed files to the keyed daily rate table.

Landed files are applied in landing order (``landed_at``, then ``batch_id``). A
line is loaded when its file has a source URL, its date is a real yyyy-MM-dd day,
its value is a finite number and its file does not give that date two distinct
values. Applying files one after another is the same as keeping, for every
(series, date), the loaded line of the latest file and upserting those rows into
the stored table: a grouped ``max`` (with a partial aggregate in every task)
followed by one anti join. Nothing iterates over files on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keelson.functions.text import decimal_or_null, finite_or_null, strict_date, trim_space
from keelson.operators import quality as Q
from keelson.operators.profiles import bitmap_distinct, coverage_profile
from keelson.operators.upsert import keep_rows, latest_per_key, null_key, upsert
from keelson.sources.feeds import feed_fields
from keelson.sources.tables import spread_by

RATE_KEYS = ["series_code", "data_referencia"]

RATE_SCHEMA = StructType(
    [
        StructField("series_code", StringType(), True),
        StructField("data_referencia", DateType(), True),
        StructField("valor_cambio", DoubleType(), True),
        StructField("source_system", StringType(), True),
        StructField("ingestion_timestamp", TimestampType(), True),
        StructField("source_url", StringType(), True),
        StructField("trust_tier", StringType(), True),
        StructField("is_carried_forward", BooleanType(), True),
    ]
)
RATE_COLUMNS = RATE_SCHEMA.fieldNames()

# Line outcomes: loaded, a gap (unpublished value), or a quarantine reason.
LOADED, GAP = "loaded", "gap"
MISSING_SOURCE_URL, BAD_DATE, CONFLICTING = "missing_source_url", "bad_date", "conflicting_values"


@dataclass(frozen=True)
class RateFeedConfig:
    """Provenance constants and gate thresholds of a rate feed load."""

    source_system: str = "fred"
    trust_tier: str = "primario_oficial"
    history_start: str = "2025-01-01"
    max_ratio: float = 100.0


def parse_lines(lines: DataFrame) -> DataFrame:
    """Positional fields plus the parsed date, its validity and the parsed value."""
    fields = feed_fields(lines).select("*", trim_space(F.col("obs_value")).alias("_trimmed"))
    number = fields.select("*", decimal_or_null(F.col("_trimmed")).alias("_number"))
    parsed = number.select(
        "batch_id",
        "line_no",
        "series_code",
        "obs_date",
        "obs_value",
        strict_date(F.col("obs_date")).alias("data_referencia"),
        finite_or_null(F.col("_number")).alias("valor_cambio"),
    )
    return parsed.withColumn("date_ok", F.col("data_referencia").isNotNull())


def kept_lines(parsed: DataFrame) -> DataFrame:
    """Lines with a published value on a valid date; no value is carried forward."""
    cols = parsed.select("batch_id", "line_no", "series_code", "data_referencia", "valor_cambio")
    return keep_rows(cols, lambda r: r["data_referencia"].isNotNull() & r["valor_cambio"].isNotNull())


def classify_lines(parsed: DataFrame, batches: DataFrame) -> DataFrame:
    """Every data line with its file's provenance and its outcome in ``status``.

    A file gives a date conflicting values when its valid values for that
    (series, date) differ: min != max over a window on (file, series, date), so
    no value list is collected. Precedence: missing source URL, bad date, gap,
    conflict.
    """
    files = batches.select("batch_id", "landed_at", "source_url")
    joined = parsed.join(files, "batch_id", "left")
    w = Window.partitionBy("batch_id", "data_referencia", "series_code")
    valid = F.when(F.col("date_ok"), F.col("valor_cambio"))
    conflict = F.min(valid).over(w) != F.max(valid).over(w)
    status = (
        F.when(F.col("source_url").isNull(), F.lit(MISSING_SOURCE_URL))
        .when(~F.col("date_ok"), F.lit(BAD_DATE))
        .when(F.col("valor_cambio").isNull(), F.lit(GAP))
        .when(F.coalesce(conflict, F.lit(False)), F.lit(CONFLICTING))
        .otherwise(F.lit(LOADED))
    )
    return joined.withColumn("status", status)


def classify_files(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Raw feed lines parsed and classified, with each file's lines brought together first.

    The join with the files and the search for conflicts then need no further shuffle.
    """
    return classify_lines(parse_lines(spread_by(lines, ["batch_id"])), batches)


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines refused for a reason other than an unpublished value."""
    return classified.where(~F.col("status").isin(LOADED, GAP)).select(
        "batch_id", "line_no", "series_code", F.col("status").alias("reason")
    )


def stamp_provenance(rows: DataFrame, cfg: RateFeedConfig = RateFeedConfig()) -> DataFrame:
    """The stored column order with the five provenance columns, plus the line id.

    ``rows`` carries the file's ``landed_at`` and ``source_url``.
    """
    return rows.select(
        "series_code",
        "data_referencia",
        "valor_cambio",
        F.lit(cfg.source_system).alias("source_system"),
        F.col("landed_at").alias("ingestion_timestamp"),
        "source_url",
        F.lit(cfg.trust_tier).alias("trust_tier"),
        F.lit(False).alias("is_carried_forward"),
        "batch_id",
        "line_no",
    )


def stamped_kept_lines(parsed: DataFrame, batches: DataFrame, cfg: RateFeedConfig = RateFeedConfig()) -> DataFrame:
    """Kept lines of files with a source URL, stamped with provenance."""
    files = batches.where(F.col("source_url").isNotNull()).select("batch_id", "landed_at", "source_url")
    return stamp_provenance(kept_lines(parsed).join(files, "batch_id"), cfg)


def loaded_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == LOADED)


def latest_rows(
    loaded: DataFrame, cfg: RateFeedConfig = RateFeedConfig(), files: DataFrame | None = None
) -> DataFrame:
    """One stamped row per (series, date): the loaded line of the latest file.

    With ``files`` (batch_id, source_url) the lines need not carry the file's
    URL: the grouped ``max`` then holds only the value, landing time and file
    id, and the URL is joined back on the one-row-per-key result.
    """
    values = ["valor_cambio", "landed_at", "batch_id"] + ([] if files is not None else ["source_url"])
    latest = latest_per_key(loaded, RATE_KEYS, order=["landed_at", "batch_id"], values=values)
    if files is not None:
        latest = latest.join(files.select("batch_id", "source_url"), "batch_id", "left")
    return stamp_provenance(latest.withColumn("line_no", F.lit(None).cast("int")), cfg).select(*RATE_COLUMNS)


def apply_files(target: DataFrame, loaded: DataFrame, cfg: RateFeedConfig = RateFeedConfig()) -> DataFrame:
    """The stored table after applying the loaded lines' files in landing order."""
    return upsert(target.select(*RATE_COLUMNS), latest_rows(loaded, cfg), RATE_KEYS)


def file_gap_profile(parsed: DataFrame, batches: DataFrame) -> DataFrame:
    """Raw, gap and valid data-line counts of every landed file (zeros when none)."""
    counts = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("valor_cambio").isNull()).alias("gap_rows")
    )
    out = batches.select("batch_id", "series_code").join(counts, "batch_id", "left")
    raw = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    gap = F.coalesce(F.col("gap_rows"), F.lit(0)).cast("bigint")
    return out.select("batch_id", "series_code", raw.alias("raw_rows"), gap.alias("gap_rows"), (raw - gap).alias("valid_rows"))


def revision_log(target: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every stored rate a later file changed: the file, the value before and after.

    The value held just before a file is the previous file's value for the same
    (series, date), or the stored value before the first file. All rows of a key are
    brought together once; collapsing them to one value for each file and looking back
    then need no further shuffle.
    """
    lines = loaded.select(*RATE_KEYS, "batch_id", "landed_at", "valor_cambio")
    stored = target.select(*RATE_KEYS, "valor_cambio")  # as if from a file before all others
    together = spread_by(lines.unionByName(stored, allowMissingColumns=True), RATE_KEYS)
    per_file = together.groupBy(*RATE_KEYS, "batch_id", "landed_at").agg(F.first("valor_cambio").alias("value"))
    in_order = Window.partitionBy(*RATE_KEYS).orderBy(F.col("landed_at").asc_nulls_first(), F.col("batch_id").asc_nulls_first())
    steps = per_file.select("*", F.lag("value").over(in_order).alias("old_value"))
    changed = F.col("batch_id").isNotNull() & (F.col("old_value") != F.col("value"))
    return steps.where(changed).select(*RATE_KEYS, "batch_id", "old_value", F.col("value").alias("new_value"))


def load_checks(cfg: RateFeedConfig, keys: list[str]) -> list[Q.Check]:
    """The six table checks of a rate load (the replay check is computed apart)."""
    return [
        Q.check_not_null(["source_system", "ingestion_timestamp", "trust_tier"], "metadata_not_null"),
        Q.check_unique_key(keys),
        Q.check_history_start("data_referencia", cfg.history_start),
        Q.check_complete_rows([*keys, "valor_cambio"]),
        Q.check_spread("valor_cambio", cfg.max_ratio),
        Q.check_flag_unset("is_carried_forward", "carry_forward_unset"),
    ]


def series_checks(cfg: RateFeedConfig) -> list[Q.Check]:
    """Per-series checks: history start, unique dates, complete rows, spread, no carried values."""
    return [
        Q.check_history_start("data_referencia", cfg.history_start),
        Q.check_unique_key(["data_referencia"]),
        Q.check_complete_rows(["data_referencia", "valor_cambio"]),
        Q.check_spread("valor_cambio", cfg.max_ratio),
        Q.check_flag_unset("is_carried_forward", "carry_forward_unset"),
    ]


def repeated_rows_check(keys: list[str]) -> Q.Check:
    """``quality.check_unique_key`` over months that hold their number of repeated rows in ``_repeated``."""
    unique = Q.check_unique_key(keys)
    extra = F.coalesce(F.sum("_repeated"), F.lit(0))
    return Q.Check(unique.name, {"extra": extra}, lambda m: m["extra"], lambda m: m["extra"] == 0, unique.detail)


def month() -> Column:
    return F.trunc("data_referencia", "month").alias("_month")


def day_bit(day: Column) -> Column:
    """A day of the month as one bit of an integer, so that a small row stands for all dates of a month."""
    return F.call_function("shiftleft", F.lit(1), day - 1)


def date_bits() -> Column:
    """The dates among a month's rows."""
    return F.bit_or(day_bit(F.dayofmonth("data_referencia")))


def distinct_dates() -> Column:
    """Number of dates among a month's rows; a NULL date has no bit and counts as one."""
    return F.coalesce(F.bit_count(date_bits()), F.lit(1))


def key_checks(table: DataFrame, applied: DataFrame, keys: list[str]) -> DataFrame:
    """The checks that need the rows of each key: whether a replay adds rows, and whether keys are unique.

    ``applied`` holds the keys that the replayed files load, each once or more. Both sides are
    first gathered by month. A replay leaves one row where there is an applied key, and all
    stored rows elsewhere. Keys with a NULL never match, as in ``upsert``.
    """
    others = [key for key in keys if key != "data_referencia"]
    stored = table.groupBy(*others, month()).agg(F.count("*").alias("_stored"), F.collect_list(F.dayofmonth("data_referencia")).alias("_days"))
    replayed = applied.groupBy(*others, month()).agg(date_bits().alias("_bits"), distinct_dates().alias("_dates"))
    months = stored.unionByName(replayed, allowMissingColumns=True).groupBy(*others, "_month").agg(
        *[F.max(name).alias(name) for name in ("_stored", "_days", "_bits", "_dates")]
    )
    matched = F.size(F.filter("_days", lambda day: F.col("_bits").bitwiseAND(day_bit(day)) != 0))
    replaced = F.when(null_key([*others, "_month"]) | F.col("_days").isNull() | F.col("_bits").isNull(), 0).otherwise(matched)
    distinct = F.when(F.col("_month").isNull(), 1).otherwise(F.size(F.array_distinct("_days")))
    months = months.select(
        (F.coalesce("_dates", F.lit(0)) - replaced).alias("_added"), (F.col("_stored") - distinct).alias("_repeated")
    )
    detail = "rows after replaying every file minus rows before"
    replay = Q.Check("idempotent", {"added": F.sum("_added")}, lambda m: m["added"], lambda m: m["added"] == 0, detail)
    return Q.run_gate(months, [replay, repeated_rows_check(keys)])


def bronze_gate(
    table: DataFrame,
    loaded: DataFrame,
    cfg: RateFeedConfig = RateFeedConfig(),
    keys=None,
) -> DataFrame:
    """The seven load checks over a loaded table: replay plus six table checks.

    The replay applies the files again, given the lines of theirs that load.
    """
    keys = keys or RATE_KEYS
    others = [check for check in load_checks(cfg, keys) if check.name != "unique_key"]
    return key_checks(table, loaded, keys).unionByName(Q.run_gate(table, others))


def series_gate(table: DataFrame, cfg: RateFeedConfig = RateFeedConfig()) -> DataFrame:
    """Five checks per series; repeated dates are counted by month, so that hardly anything is shuffled for them."""
    others = [check for check in series_checks(cfg) if check.name != "unique_key"]
    months = table.groupBy("series_code", month()).agg((F.count("*") - distinct_dates()).alias("_repeated"))
    unique = Q.run_gate(months, [repeated_rows_check(["data_referencia"])], by=["series_code"])
    return unique.unionByName(Q.run_gate(table, others, by=["series_code"]))


def load_summary(
    batches: DataFrame, parsed: DataFrame, prior: DataFrame, table: DataFrame, gate: DataFrame
) -> DataFrame:
    """One row per series: files, raw rows, gaps, stored rows, date range, verdict.

    Every input is first reduced to one row per series, so the joins are between
    small per-series tables.
    """
    profile = file_gap_profile(parsed, batches)
    files = profile.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("files"), F.sum("raw_rows").alias("raw_rows"), F.sum("gap_rows").alias("gap_rows")
    )
    stored = coverage_profile(table, "data_referencia", by=["series_code"], names=("stored_rows", "first_date", "last_date"))
    verdict = gate.groupBy("series_code").agg(F.bool_and("passed").alias("gate_passed"))
    series = batches.select("series_code").unionByName(prior.select("series_code")).distinct()
    out = series.join(files, "series_code", "left").join(stored, "series_code", "left").join(verdict, "series_code", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "series_code",
        F.coalesce("files", zero).cast("bigint").alias("files"),
        F.coalesce("raw_rows", zero).cast("bigint").alias("raw_rows"),
        F.coalesce("gap_rows", zero).cast("bigint").alias("gap_rows"),
        F.coalesce("stored_rows", zero).cast("bigint").alias("stored_rows"),
        "first_date",
        "last_date",
        F.coalesce("gate_passed", F.lit(False)).alias("gate_passed"),
    )


def series_duplicate_profile(kept: DataFrame, exact: bool = True) -> DataFrame:
    """Per series: kept rows, distinct dates and rows per distinct date.

    The distinct count uses date bitmaps: exact, with a fixed few kilobytes of
    aggregate state per series, so repeated dates never travel in the shuffle.
    """
    rows = kept.groupBy("series_code").agg(F.count(F.lit(1)).alias("row_count"))
    day = F.unix_date(F.col("data_referencia")) + F.lit(_DAYS_FROM_YEAR_ZERO)
    dates = bitmap_distinct(kept, day, ["series_code"], "distinct_dates")
    out = rows.join(dates, "series_code")
    if exact:
        return out.select(
            "series_code", "row_count", "distinct_dates",
            (F.col("row_count") / F.col("distinct_dates")).alias("dup_ratio"),
        )
    return out.select(
        "series_code",
        "row_count",
        F.col("distinct_dates").cast("double").alias("distinct_dates_approx"),
        (F.col("row_count") / F.col("distinct_dates")).alias("dup_ratio_approx"),
    )


# Bitmap positions must be non-negative: count days from 0000-01-01, the
# earliest date a four-digit year can name.
_DAYS_FROM_YEAR_ZERO = 719528



def carry_forward_days(published: DataFrame, gap_days: DataFrame) -> DataFrame:
    """The daily table a carry-forward feed gives: unpublished days repeat the last value.

    ``published`` holds stored rows (one per series and date); ``gap_days`` the
    (series_code, data_referencia, ingestion_timestamp, source_url) of days a
    feed marked unpublished. Each gap day without a published value takes the
    latest published value before it in its series and is flagged
    ``is_carried_forward``; a gap before any published value stays absent.
    The look-back is a running ``last(... ignorenulls)`` frame that ends at the
    current row, linear in series length.
    """
    from pyspark.sql import Window

    days = gap_days.join(published.select(*RATE_KEYS), RATE_KEYS, "left_anti").select(
        *RATE_KEYS,
        F.lit(None).cast("double").alias("valor_cambio"),
        "ingestion_timestamp",
        "source_url",
    )
    real = published.select(*RATE_KEYS, "valor_cambio", "ingestion_timestamp", "source_url")
    w = Window.partitionBy("series_code").orderBy("data_referencia").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        real.unionByName(days)
        .select("*", F.last("valor_cambio", ignorenulls=True).over(w).alias("_carried"))
        .where(F.col("valor_cambio").isNull() & F.col("_carried").isNotNull())
    )
    filled = carried.select(
        *RATE_KEYS,
        F.col("_carried").alias("valor_cambio"),
        F.lit("fred").alias("source_system"),
        "ingestion_timestamp",
        "source_url",
        F.lit("primario_oficial").alias("trust_tier"),
        F.lit(True).alias("is_carried_forward"),
    )
    return published.select(*RATE_COLUMNS).unionByName(filled)


def gap_days(classified: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Days the latest file carrying them marked unpublished, per series.

    A day counts as a gap only when its latest loaded-or-gap line is a gap, so a
    later published value for the same day wins. With ``files`` the file's URL
    is joined back after the per-day choice.
    """
    lines = classified.where(F.col("status").isin(LOADED, GAP))
    values = ["status", "landed_at", "batch_id"] + ([] if files is not None else ["source_url"])
    latest = latest_per_key(lines, RATE_KEYS, order=["landed_at", "batch_id"], values=values)
    if files is not None:
        latest = latest.join(files.select("batch_id", "source_url"), "batch_id", "left")
    return latest.where(F.col("status") == GAP).select(
        *RATE_KEYS, F.col("landed_at").alias("ingestion_timestamp"), "source_url"
    )
