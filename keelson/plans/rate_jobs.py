"""Rate feed jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding ``feed_batches``,
``feed_lines`` and ``rate_bronze_prior`` and returns a DataFrame. Jobs that
store tables write them under a fresh folder of the shared workspace
(``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from keelson.operators import quality as Q
from keelson.operators.profiles import coverage_profile, null_profile
from keelson.plans import rates as R
from keelson.plans.storage import TableStore, refuse_nulls
from keelson.sources.tables import new_run_dir, read_input, read_stored, stage

# The series the single-series load defaults to: the rate re-downloaded in full.
DEFAULT_SERIES = "XBLVUSD"


@dataclass
class RateInputs:
    batches: DataFrame
    lines: DataFrame
    prior: DataFrame


def rate_inputs(spark: SparkSession, tables_dir: str) -> RateInputs:
    return RateInputs(
        read_input(spark, tables_dir, "feed_batches"),
        read_input(spark, tables_dir, "feed_lines"),
        read_input(spark, tables_dir, "rate_bronze_prior").select(*R.RATE_COLUMNS),
    )


RETRACTED_SCHEMA = StructType([StructField("batch_id", LongType(), True), StructField("series_code", StringType(), True)])


def record_retracted(store: TableStore, files: DataFrame) -> None:
    """Note files (batch_id, series_code) found to be wrong, so that no later load applies them."""
    files.select("batch_id", "series_code").write.mode("append").parquet(f"{store.state_dir}/retracted_files")


def without_retracted(store: TableStore, rows: DataFrame) -> DataFrame:
    """Files or lines, without those of files recorded as retracted."""
    retracted = read_stored(store.spark, f"{store.state_dir}/retracted_files", RETRACTED_SCHEMA)
    return rows if retracted is None else rows.join(retracted.select("batch_id").distinct(), "batch_id", "left_anti")


@dataclass
class LoadResult:
    """What a feed load leaves behind, each as a DataFrame."""

    table: DataFrame
    quarantine: DataFrame
    gate: DataFrame
    summary: DataFrame
    lines: DataFrame


def load_rate_feed(
    spark: SparkSession,
    inputs: RateInputs,
    store: TableStore,
    cfg: R.RateFeedConfig = R.RateFeedConfig(),
    series: str | None = None,
    reports: bool = True,
) -> LoadResult:
    """Apply every landed file, in landing order, to the stored daily rate table.

    Starts from the stored table (or ``inputs.prior`` when none exists yet).
    Classified lines are staged once, because the load, the quarantine, the gate
    replay and the summary all read them. NULLs in non-nullable columns are
    refused before writing; the seven-check gate runs after the load and only
    reports. With ``series`` the table holds that one series keyed by date. Without
    ``reports`` the gate and the summary are computed only if they are read.
    """
    store.recover()
    batches, lines, prior = without_retracted(store, inputs.batches), without_retracted(store, inputs.lines), inputs.prior
    if series is not None:
        batches = batches.where(F.col("series_code") == series)
        lines = lines.where(F.col("series_code") == series)
        prior = prior.where(F.col("series_code") == series)
    run_id = uuid.uuid4().hex
    # Only what the load, the quarantine and the summary read is staged; the
    # file's URL is joined back per stored row, not carried on every line.
    keep = ["batch_id", "line_no", "series_code", "data_referencia", "valor_cambio", "landed_at", "status"]
    classified = stage(R.classify_files(lines, batches).select(*keep), f"{store.state_dir}/lines/{run_id}")
    quarantined = stage(R.quarantine(classified), f"{store.state_dir}/quarantine/{run_id}")
    loaded = R.loaded_lines(classified)

    current = store.read()
    if current is None:
        target = prior
    elif series is not None:
        target = current.withColumn("series_code", F.lit(series))
    else:
        target = current
    source = stage(R.latest_rows(loaded, cfg, files=batches), f"{store.state_dir}/source/{run_id}")
    refuse_nulls(source, R.RATE_COLUMNS)
    # A first load lays down the whole prior state; later loads rewrite only the
    # partitions (groups of series) their files touch.
    base = target.select(*R.RATE_COLUMNS) if current is None else store.touched(target.select(*R.RATE_COLUMNS), source)
    result = R.upsert(base, source, R.RATE_KEYS)
    columns = store.schema.fieldNames()
    run_id, staged = store.stage(result.select(*columns), run_id)
    table = store.publish(run_id, staged)

    keys = R.RATE_KEYS if series is None else ["data_referencia"]
    # The idempotency check applies the landed files again, not what this load made of them.
    again = R.loaded_lines(R.classify_files(lines, batches))
    gate = R.bronze_gate(table, again, cfg, keys)
    if series is None:
        per_series = R.series_gate(table, cfg)
        summary = R.load_summary(batches, classified, prior, table, per_series)
    else:
        with_series = table.withColumn("series_code", F.lit(series))
        per_series = R.series_gate(with_series, cfg)
        summary = R.load_summary(batches, classified, prior, with_series, per_series)
    if reports:  # they run with the load and are kept with it
        gate = stage(gate, f"{store.state_dir}/gate/{run_id}")
        summary = stage(summary, f"{store.state_dir}/summary/{run_id}")
    return LoadResult(table, quarantined, gate, summary, classified)


SINGLE_SERIES_SCHEMA = StructType([f for f in R.RATE_SCHEMA.fields if f.name != "series_code"])


# The daily rate table is partitioned by groups of series, so a load rewrites only the
# groups its files touch, and the number of folders and files does not grow with the
# number of series; a group is spread over several files when it holds a large share
# of the rows.
RATE_PARTITIONS = ["series_code"]
RATE_GROUPS = 32


def rate_store(spark: SparkSession, run_dir: str, schema=R.RATE_SCHEMA) -> TableStore:
    partitions, groups = (RATE_PARTITIONS, RATE_GROUPS) if "series_code" in schema.fieldNames() else (None, None)
    return TableStore(spark, f"{run_dir}/rate_daily", f"{run_dir}/_state", schema, partitions, "rebalance", groups)


def _rate_store(spark: SparkSession, label: str, schema=R.RATE_SCHEMA) -> TableStore:
    return rate_store(spark, new_run_dir(spark, label), schema)


def ingest_rate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rate table after loading every landed file onto its stored state."""
    return load_rate_feed(spark, rate_inputs(spark, tables_dir), _rate_store(spark, "rates")).table


def loaded_rates(spark: SparkSession, tables_dir: str) -> LoadResult:
    """A full feed load for jobs that need its rows but not its gate and summary."""
    return load_rate_feed(spark, rate_inputs(spark, tables_dir), _rate_store(spark, "rates"), reports=False)


def rate_bronze_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven load checks over the table a full feed load leaves."""
    return load_rate_feed(spark, rate_inputs(spark, tables_dir), _rate_store(spark, "rates")).gate


def rate_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per series of a full feed load."""
    return load_rate_feed(spark, rate_inputs(spark, tables_dir), _rate_store(spark, "rates")).summary


def check_upsert_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaying every file onto the loaded table leaves its row count unchanged."""
    return rate_bronze_gate(spark, tables_dir).where(F.col("check_name") == "idempotent")


def rate_series_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five load checks for every series of the loaded table."""
    return R.series_gate(loaded_rates(spark, tables_dir).table)


def rate_series_freshness(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Days between each series' last stored date and its last landed file.

    ``has_stopped`` flags series more than ``max_days`` behind, and those whose files
    brought nothing to store.
    """
    stored = loaded_rates(spark, tables_dir).table.groupBy("series_code").agg(F.max("data_referencia").alias("last_date"))
    landed = read_input(spark, tables_dir, "feed_batches").groupBy("series_code").agg(F.max("landed_at").alias("last_landed_at"))
    both = stored.join(landed, "series_code", "full")
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("last_landed_at") / 86_400).cast("int"))  # in UTC
    behind = F.datediff(landed_day, "last_date")
    stopped = F.coalesce(behind > max_days, F.col("last_landed_at").isNotNull())
    stopped = F.when(F.col("last_landed_at").isNull(), False).otherwise(stopped)
    return both.select("series_code", "last_date", "last_landed_at", behind.alias("days_behind"), stopped.alias("has_stopped"))


def withdrawn_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rates whose date is a gap in the last file that mentions it.

    A load never deletes a rate because of a gap, so these values remain in the table.
    """
    load = loaded_rates(spark, tables_dir)
    dated = load.lines.where((F.col("status") != R.MISSING_SOURCE_URL) & F.col("data_referencia").isNotNull())
    per_file = dated.groupBy(*R.RATE_KEYS, "landed_at", "batch_id").agg(F.bool_and(F.col("status") == R.GAP).alias("gap"))
    last = per_file.groupBy(*R.RATE_KEYS).agg(F.max(F.struct("landed_at", "batch_id", "gap")).alias("last"))
    return load.table.join(last.where("last.gap"), R.RATE_KEYS).select(
        *R.RATE_KEYS,
        F.col("valor_cambio").alias("stored_value"),
        F.col("ingestion_timestamp").alias("stored_at"),
        F.col("last.batch_id").alias("withdrawn_by"),
        F.col("last.landed_at").alias("withdrawn_at"),
    )


def ingest_single_series(spark: SparkSession, tables_dir: str, series: str = DEFAULT_SERIES) -> DataFrame:
    """One series' files loaded into its own daily table keyed by date."""
    store = _rate_store(spark, "rate-series", SINGLE_SERIES_SCHEMA)
    return load_rate_feed(spark, rate_inputs(spark, tables_dir), store, series=series).table


def single_series_gate(spark: SparkSession, tables_dir: str, series: str = DEFAULT_SERIES) -> DataFrame:
    """The seven load checks over one series' own table."""
    store = _rate_store(spark, "rate-series", SINGLE_SERIES_SCHEMA)
    return load_rate_feed(spark, rate_inputs(spark, tables_dir), store, series=series).gate


APPLIED_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("run_id", StringType(), True),
    ]
)


def load_new_files(
    spark: SparkSession,
    inputs: RateInputs,
    store: TableStore,
    cfg: R.RateFeedConfig = R.RateFeedConfig(),
    until=None,
) -> DataFrame:
    """Apply only files not yet recorded as applied, then record them.

    A restartable load: the applied-file log and the table's publish log live in
    the store's state folder. Order of effects: stage the new table version, log
    it as staged, record its files as applied, publish. A stop at any point
    either leaves the files unrecorded (they apply again, with the same result)
    or leaves a staged version that the next run publishes before anything else.
    ``until`` (a timestamp) applies only files landed at or before it, which is
    how a load is stopped part way through.
    """
    store.recover()
    applied_path = f"{store.state_dir}/applied_files"
    applied = read_stored(spark, applied_path, APPLIED_SCHEMA)
    files = without_retracted(store, inputs.batches)
    if until is not None:
        files = files.where(F.col("landed_at") <= F.lit(until).cast("timestamp"))
    if applied is not None:
        files = files.join(applied.select("batch_id"), "batch_id", "left_anti")
    run_id = uuid.uuid4().hex
    pending = stage(files, f"{store.state_dir}/pending/{run_id}")
    if applied is not None and pending.isEmpty():
        return store.read()
    lines = inputs.lines.join(pending.select("batch_id"), "batch_id", "left_semi")
    classified = R.classify_files(lines, pending)
    current = store.read()
    source = stage(R.latest_rows(R.loaded_lines(classified), cfg, files=pending), f"{store.state_dir}/source/{run_id}")
    refuse_nulls(source, R.RATE_COLUMNS)
    base = inputs.prior if current is None else store.touched(current, source)
    run_id, staged = store.stage(R.upsert(base, source, R.RATE_KEYS), run_id)
    store.log.record(run_id, "staged", f"{store.state_dir}/staged/{run_id}")
    pending.select("batch_id", "landed_at", F.lit(run_id).alias("run_id")).write.mode("append").parquet(applied_path)
    store._copy(staged)
    store.log.record(run_id, "published", f"{store.state_dir}/staged/{run_id}")
    return store.read()


# Where the restart demonstration stops its first run: files landed up to here.
RESTART_STOP_AT = "2025-01-01 00:00:00"


def ingest_rate_feed_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped part way, resumed, then started again with nothing new.

    The final table equals one uninterrupted load, and the last run changes no
    stored row because every file is already recorded.
    """
    inputs = rate_inputs(spark, tables_dir)
    store = _rate_store(spark, "rates-restart")
    load_new_files(spark, inputs, store, until=RESTART_STOP_AT)
    load_new_files(spark, inputs, store)
    return load_new_files(spark, inputs, store)


def _parsed(spark, tables_dir):
    return R.parse_lines(read_input(spark, tables_dir, "feed_lines"))


def read_feed_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional date and value text of every data line of the landed files."""
    from keelson.sources.feeds import feed_fields

    return feed_fields(read_input(spark, tables_dir, "feed_lines"))


def coerce_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line's value as a finite double, NULL when unparseable."""
    return _parsed(spark, tables_dir).select("batch_id", "line_no", "valor_cambio")


def parse_feed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line's strict yyyy-MM-dd date and whether it parsed."""
    return _parsed(spark, tables_dir).select("batch_id", "line_no", "data_referencia", "date_ok")


def drop_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with a published value on a valid date."""
    return R.kept_lines(_parsed(spark, tables_dir))


def stamp_rate_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines with their file's provenance, in the stored column order."""
    return R.stamped_kept_lines(_parsed(spark, tables_dir), read_input(spark, tables_dir, "feed_batches"))


def feed_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, gap and valid line counts of every landed file."""
    return R.file_gap_profile(_parsed(spark, tables_dir), read_input(spark, tables_dir, "feed_batches"))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the load refuses, with the reason."""
    batches = read_input(spark, tables_dir, "feed_batches")
    return R.quarantine(R.classify_files(read_input(spark, tables_dir, "feed_lines"), batches))


def upsert_latest_rate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after upserting each series' most recently landed file."""
    inputs = rate_inputs(spark, tables_dir)
    latest = R.latest_per_key(
        inputs.batches, ["series_code"], order=["landed_at", "batch_id"], values=["batch_id"]
    ).select("batch_id")
    files = inputs.batches.join(latest, "batch_id", "left_semi")
    lines = inputs.lines.join(latest, "batch_id", "left_semi")
    classified = R.classify_files(lines, files)
    source = R.latest_rows(R.loaded_lines(classified))
    return R.upsert(inputs.prior, source, R.RATE_KEYS)


def rate_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rate a later file changed, with old and new value."""
    inputs = rate_inputs(spark, tables_dir)
    loaded = R.loaded_lines(R.classify_files(inputs.lines, inputs.batches))
    loaded = loaded.select(*R.RATE_KEYS, "batch_id", "landed_at", "valor_cambio")
    return R.revision_log(inputs.prior, stage(loaded, f"{new_run_dir(spark, 'rate-revisions')}/lines"))


def _prior_gate(spark, tables_dir, check: Q.Check) -> DataFrame:
    prior = read_input(spark, tables_dir, "rate_bronze_prior")
    return Q.run_gate(prior, [check])


def check_rate_metadata_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No NULL provenance cells in the stored rate table."""
    return _prior_gate(spark, tables_dir, R.load_checks(R.RateFeedConfig(), R.RATE_KEYS)[0])


def check_rate_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No (series, date) twice in the stored rate table."""
    return _prior_gate(spark, tables_dir, Q.check_unique_key(R.RATE_KEYS))


def check_history_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history starts on or before the required date."""
    return _prior_gate(spark, tables_dir, Q.check_history_start("data_referencia", R.RateFeedConfig().history_start))


def check_complete_rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No stored row lacks its date or its value."""
    return _prior_gate(spark, tables_dir, Q.check_complete_rows(["data_referencia", "valor_cambio"]))


def check_rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rates are positive and span less than a hundredfold."""
    return _prior_gate(spark, tables_dir, Q.check_spread("valor_cambio", R.RateFeedConfig().max_ratio))


def check_carry_forward_unset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No stored row is marked as carried forward."""
    return _prior_gate(spark, tables_dir, Q.check_flag_unset("is_carried_forward", "carry_forward_unset"))


def rate_coverage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and date range of every stored series."""
    prior = read_input(spark, tables_dir, "rate_bronze_prior")
    return coverage_profile(prior, "data_referencia", by=["series_code"], names=("row_count", "first_date", "last_date"))


def rate_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the stored rate table, in one pass."""
    return null_profile(read_input(spark, tables_dir, "rate_bronze_prior").select(*R.RATE_COLUMNS))


def feed_series_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each series' published dates repeat across landed files."""
    return R.series_duplicate_profile(R.kept_lines(_parsed(spark, tables_dir)), exact=True)


def approx_feed_series_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct published dates per series from fixed-size date bitmaps."""
    return R.series_duplicate_profile(R.kept_lines(_parsed(spark, tables_dir)), exact=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, over the input
# tables registered as views under their names. Tests compare each query with
# its statement.

# Data lines of every landed file, split by position (shared by the statements below).
FEED_FIELDS_SQL = r"""
feed_text AS (
  SELECT batch_id, line_no, series_code, regexp_replace(line, '\r$', '') AS t FROM feed_lines
),
feed_fields AS (
  SELECT batch_id, line_no, series_code,
         regexp_replace(regexp_extract(t, '^("[^"]*"|[^,]*)', 1), '^"(.*)"$', '\1') AS obs_date,
         CASE WHEN regexp_matches(t, '^("[^"]*"|[^,]*),')
              THEN regexp_replace(regexp_extract(t, '^(?:"[^"]*"|[^,]*),("[^"]*"|[^,]*)', 1), '^"(.*)"$', '\1')
         END AS obs_value
  FROM feed_text WHERE line_no <> 0 AND t <> ''
),
feed_parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(obs_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(obs_date AS DATE) END
           AS data_referencia,
         CASE WHEN regexp_matches(regexp_replace(obs_value, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(obs_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS valor_cambio
  FROM feed_fields
)"""

READ_FEED_BY_POSITION_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT batch_id, line_no, series_code, obs_date, obs_value FROM feed_fields"""

COERCE_FEED_VALUES_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT batch_id, line_no, valor_cambio FROM feed_parsed"""

PARSE_FEED_DATES_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT batch_id, line_no, data_referencia, data_referencia IS NOT NULL AS date_ok FROM feed_parsed"""

DROP_FEED_GAPS_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT batch_id, line_no, series_code, data_referencia, valor_cambio FROM feed_parsed
WHERE data_referencia IS NOT NULL AND valor_cambio IS NOT NULL"""

FEED_GAP_PROFILE_SQL = f"""WITH {FEED_FIELDS_SQL},
counts AS (SELECT batch_id, count(*) AS raw_rows, count(*) FILTER (WHERE valor_cambio IS NULL) AS gap_rows
           FROM feed_parsed GROUP BY batch_id)
SELECT b.batch_id, b.series_code,
       CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(gap_rows, 0) AS BIGINT) AS gap_rows,
       CAST(coalesce(raw_rows, 0) - coalesce(gap_rows, 0) AS BIGINT) AS valid_rows
FROM feed_batches b LEFT JOIN counts c USING (batch_id)"""

# Line outcomes: the quarantine reason, a gap, or loaded.
FEED_STATUS_SQL = FEED_FIELDS_SQL + r""",
feed_status AS (
  SELECT p.*, b.landed_at, b.source_url,
         CASE WHEN b.source_url IS NULL THEN 'missing_source_url'
              WHEN p.data_referencia IS NULL THEN 'bad_date'
              WHEN p.valor_cambio IS NULL THEN 'gap'
              WHEN (SELECT count(DISTINCT q.valor_cambio) FROM feed_parsed q
                    WHERE q.batch_id = p.batch_id AND q.series_code = p.series_code
                      AND q.data_referencia = p.data_referencia) > 1
                THEN 'conflicting_values'
              ELSE 'loaded' END AS status
  FROM feed_parsed p LEFT JOIN feed_batches b USING (batch_id)
)"""

QUARANTINE_FEED_LINES_SQL = f"""WITH {FEED_STATUS_SQL}
SELECT batch_id, line_no, series_code, status AS reason FROM feed_status WHERE status NOT IN ('loaded', 'gap')"""

# Every loaded line's (series, date) takes the value of the latest file; then the upsert.
RATE_TABLE_SQL = FEED_STATUS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_code, data_referencia
                               ORDER BY landed_at DESC, batch_id DESC) AS rn
  FROM feed_status WHERE status = 'loaded'
),
source AS (
  SELECT series_code, data_referencia, valor_cambio, 'fred' AS source_system,
         landed_at AS ingestion_timestamp, source_url, 'primario_oficial' AS trust_tier,
         false AS is_carried_forward
  FROM ranked WHERE rn = 1
),
rate_table AS (
  SELECT * FROM source
  UNION ALL
  SELECT p.series_code, p.data_referencia, p.valor_cambio, p.source_system, p.ingestion_timestamp,
         p.source_url, p.trust_tier, p.is_carried_forward
  FROM rate_bronze_prior p
  WHERE NOT EXISTS (SELECT 1 FROM source s
                    WHERE s.series_code = p.series_code AND s.data_referencia = p.data_referencia)
)"""

INGEST_RATE_FEED_SQL = f"WITH {RATE_TABLE_SQL} SELECT * FROM rate_table"

# The five per-series checks over the loaded table.
SERIES_GATE_SQL = RATE_TABLE_SQL + """,
per_series AS (
  SELECT series_code, min(data_referencia) AS first_date, count(*) AS n,
         count(DISTINCT data_referencia) AS dates,
         count(*) FILTER (WHERE data_referencia IS NULL OR valor_cambio IS NULL) AS bad,
         min(valor_cambio) AS lo, max(valor_cambio) AS hi,
         count(*) FILTER (WHERE is_carried_forward) AS carried
  FROM rate_table GROUP BY series_code
),
series_gate AS (
  SELECT series_code, 'history_start' AS check_name, coalesce(first_date <= DATE '2025-01-01', false) AS passed,
         CAST(first_date - DATE '1970-01-01' AS DOUBLE) AS observed,
         'earliest data_referencia on or before 2025-01-01' AS detail FROM per_series
  UNION ALL
  SELECT series_code, 'unique_key', n - dates = 0, CAST(n - dates AS DOUBLE),
         'rows minus distinct (data_referencia)' FROM per_series
  UNION ALL
  SELECT series_code, 'complete_rows', bad = 0, CAST(bad AS DOUBLE),
         'rows missing data_referencia, valor_cambio' FROM per_series
  UNION ALL
  SELECT series_code, 'value_spread', coalesce(lo > 0 AND hi / lo < 100, false),
         CASE WHEN lo > 0 THEN hi / lo END, 'max/min of valor_cambio below 100 with min above 0' FROM per_series
  UNION ALL
  SELECT series_code, 'carry_forward_unset', carried = 0, CAST(carried AS DOUBLE),
         'rows with is_carried_forward true' FROM per_series
)"""

RATE_SERIES_GATE_SQL = f"WITH {SERIES_GATE_SQL} SELECT * FROM series_gate"

RATE_LOAD_SUMMARY_SQL = f"""WITH {SERIES_GATE_SQL},
per_file AS (
  SELECT batch_id, count(*) AS raw, count(*) FILTER (WHERE valor_cambio IS NULL) AS gap
  FROM feed_parsed GROUP BY batch_id
),
files AS (
  SELECT b.series_code, count(*) AS files, sum(coalesce(raw, 0)) AS raw_rows, sum(coalesce(gap, 0)) AS gap_rows
  FROM feed_batches b LEFT JOIN per_file f USING (batch_id) GROUP BY b.series_code
),
stored AS (
  SELECT series_code, count(*) AS stored_rows, min(data_referencia) AS first_date, max(data_referencia) AS last_date
  FROM rate_table GROUP BY series_code
),
verdict AS (SELECT series_code, bool_and(passed) AS gate_passed FROM series_gate GROUP BY series_code),
series AS (SELECT series_code FROM feed_batches UNION SELECT series_code FROM rate_bronze_prior)
SELECT s.series_code,
       CAST(coalesce(files, 0) AS BIGINT) AS files,
       CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(gap_rows, 0) AS BIGINT) AS gap_rows,
       CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows,
       first_date, last_date,
       coalesce(gate_passed, false) AS gate_passed
FROM series s LEFT JOIN files USING (series_code) LEFT JOIN stored USING (series_code)
     LEFT JOIN verdict USING (series_code)"""

RATE_BRONZE_GATE_SQL = f"""WITH {RATE_TABLE_SQL},
t AS (
  SELECT count(*) AS n, count(DISTINCT (series_code, data_referencia)) AS keys,
         count(*) FILTER (WHERE source_system IS NULL) + count(*) FILTER (WHERE ingestion_timestamp IS NULL)
           + count(*) FILTER (WHERE trust_tier IS NULL) AS null_cells,
         min(data_referencia) AS first_date,
         count(*) FILTER (WHERE series_code IS NULL OR data_referencia IS NULL OR valor_cambio IS NULL) AS bad,
         min(valor_cambio) AS lo, max(valor_cambio) AS hi,
         count(*) FILTER (WHERE is_carried_forward) AS carried
  FROM rate_table
),
new_keys AS (
  SELECT count(*) AS added FROM source s
  WHERE NOT EXISTS (SELECT 1 FROM rate_table r WHERE r.series_code = s.series_code AND r.data_referencia = s.data_referencia)
)
SELECT 'idempotent' AS check_name, added = 0 AS passed, CAST(added AS DOUBLE) AS observed,
       'rows after replaying every file minus rows before' AS detail FROM new_keys
UNION ALL SELECT 'metadata_not_null', null_cells = 0, CAST(null_cells AS DOUBLE),
       'NULL cells in source_system, ingestion_timestamp, trust_tier' FROM t
UNION ALL SELECT 'unique_key', n - keys = 0, CAST(n - keys AS DOUBLE),
       'rows minus distinct (series_code, data_referencia)' FROM t
UNION ALL SELECT 'history_start', coalesce(first_date <= DATE '2025-01-01', false),
       CAST(first_date - DATE '1970-01-01' AS DOUBLE), 'earliest data_referencia on or before 2025-01-01' FROM t
UNION ALL SELECT 'complete_rows', bad = 0, CAST(bad AS DOUBLE),
       'rows missing series_code, data_referencia, valor_cambio' FROM t
UNION ALL SELECT 'value_spread', coalesce(lo > 0 AND hi / lo < 100, false), CASE WHEN lo > 0 THEN hi / lo END,
       'max/min of valor_cambio below 100 with min above 0' FROM t
UNION ALL SELECT 'carry_forward_unset', carried = 0, CAST(carried AS DOUBLE), 'rows with is_carried_forward true' FROM t"""

RATE_REVISION_LOG_SQL = f"""WITH {FEED_STATUS_SQL},
per_file AS (
  SELECT DISTINCT series_code, data_referencia, batch_id, landed_at, valor_cambio AS value, 1 AS seq
  FROM feed_status WHERE status = 'loaded'
),
steps AS (
  SELECT * FROM per_file
  UNION ALL
  SELECT series_code, data_referencia, NULL, NULL, valor_cambio, 0 FROM rate_bronze_prior
),
lagged AS (
  SELECT *, lag(value) OVER (PARTITION BY series_code, data_referencia ORDER BY seq, landed_at, batch_id) AS old_value
  FROM steps
)
SELECT series_code, data_referencia, batch_id, old_value, value AS new_value
FROM lagged WHERE seq = 1 AND old_value IS NOT NULL AND old_value <> value"""

RATE_COVERAGE_PROFILE_SQL = """
SELECT series_code, count(*) AS row_count, min(data_referencia) AS first_date, max(data_referencia) AS last_date
FROM rate_bronze_prior GROUP BY series_code"""

RATE_NULL_PROFILE_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'series_code' AS column_name, count(*) FILTER (WHERE series_code IS NULL) AS null_count FROM rate_bronze_prior
  UNION ALL SELECT 'data_referencia', count(*) FILTER (WHERE data_referencia IS NULL) FROM rate_bronze_prior
  UNION ALL SELECT 'valor_cambio', count(*) FILTER (WHERE valor_cambio IS NULL) FROM rate_bronze_prior
  UNION ALL SELECT 'source_system', count(*) FILTER (WHERE source_system IS NULL) FROM rate_bronze_prior
  UNION ALL SELECT 'ingestion_timestamp', count(*) FILTER (WHERE ingestion_timestamp IS NULL) FROM rate_bronze_prior
  UNION ALL SELECT 'source_url', count(*) FILTER (WHERE source_url IS NULL) FROM rate_bronze_prior
  UNION ALL SELECT 'trust_tier', count(*) FILTER (WHERE trust_tier IS NULL) FROM rate_bronze_prior
  UNION ALL SELECT 'is_carried_forward', count(*) FILTER (WHERE is_carried_forward IS NULL) FROM rate_bronze_prior
)"""

FEED_SERIES_DUPLICATE_PROFILE_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT series_code, count(*) AS row_count, count(DISTINCT data_referencia) AS distinct_dates,
       count(*) / count(DISTINCT data_referencia) AS dup_ratio
FROM feed_parsed WHERE data_referencia IS NOT NULL AND valor_cambio IS NOT NULL GROUP BY series_code"""

CHECK_RATE_UNIQUE_KEY_SQL = """
SELECT 'unique_key' AS check_name, (count(*) - count(DISTINCT (series_code, data_referencia))) = 0 AS passed,
       CAST(count(*) - count(DISTINCT (series_code, data_referencia)) AS DOUBLE) AS observed,
       'rows minus distinct (series_code, data_referencia)' AS detail
FROM rate_bronze_prior"""

CHECK_RATE_SPREAD_SQL = """
SELECT 'value_spread' AS check_name,
       coalesce(min(valor_cambio) > 0 AND max(valor_cambio) / min(valor_cambio) < 100, false) AS passed,
       CASE WHEN min(valor_cambio) > 0 THEN max(valor_cambio) / min(valor_cambio) END AS observed,
       'max/min of valor_cambio below 100 with min above 0' AS detail
FROM rate_bronze_prior"""


def ingest_carried_forward_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rate table as a carry-forward feed delivers it.

    Such a feed repeats the last value on unpublished days instead of marking
    them. The rows published by the landed files (the full load) are kept as
    they are; every day the files left unpublished and no file published gets
    the latest earlier published value of its series, flagged as carried
    forward, so consumers can tell repeated values from observed ones.
    """
    inputs = rate_inputs(spark, tables_dir)
    load = load_rate_feed(spark, inputs, _rate_store(spark, "rates-carried"), reports=False)
    return R.carry_forward_days(load.table, R.gap_days(load.lines, files=inputs.batches))

STAMP_RATE_PROVENANCE_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT p.series_code, p.data_referencia, p.valor_cambio, 'fred' AS source_system, b.landed_at AS ingestion_timestamp,
       b.source_url, 'primario_oficial' AS trust_tier, false AS is_carried_forward, p.batch_id, p.line_no
FROM feed_parsed p JOIN feed_batches b USING (batch_id)
WHERE p.data_referencia IS NOT NULL AND p.valor_cambio IS NOT NULL AND b.source_url IS NOT NULL"""

INGEST_SINGLE_SERIES_SQL = f"""WITH {RATE_TABLE_SQL}
SELECT data_referencia, valor_cambio, source_system, ingestion_timestamp, source_url, trust_tier, is_carried_forward
FROM rate_table WHERE series_code = 'XBLVUSD'"""

UPSERT_LATEST_RATE_FILES_SQL = f"""WITH {FEED_STATUS_SQL},
latest_file AS (
  SELECT batch_id FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY series_code ORDER BY landed_at DESC, batch_id DESC) AS rn
    FROM feed_batches) WHERE rn = 1
),
source AS (
  SELECT DISTINCT series_code, data_referencia, valor_cambio, 'fred' AS source_system,
         landed_at AS ingestion_timestamp, source_url, 'primario_oficial' AS trust_tier, false AS is_carried_forward
  FROM feed_status WHERE status = 'loaded' AND batch_id IN (SELECT batch_id FROM latest_file)
)
SELECT * FROM source
UNION ALL
SELECT * FROM rate_bronze_prior p
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.series_code = p.series_code AND s.data_referencia = p.data_referencia)"""

APPROX_FEED_SERIES_DUPLICATE_PROFILE_SQL = f"""WITH {FEED_FIELDS_SQL}
SELECT series_code, count(*) AS row_count, CAST(count(DISTINCT data_referencia) AS DOUBLE) AS distinct_dates_approx,
       count(*) / count(DISTINCT data_referencia) AS dup_ratio_approx
FROM feed_parsed WHERE data_referencia IS NOT NULL AND valor_cambio IS NOT NULL GROUP BY series_code"""

CHECK_RATE_METADATA_NOT_NULL_SQL = """
SELECT 'metadata_not_null' AS check_name,
       count(*) FILTER (WHERE source_system IS NULL) + count(*) FILTER (WHERE ingestion_timestamp IS NULL)
         + count(*) FILTER (WHERE trust_tier IS NULL) = 0 AS passed,
       CAST(count(*) FILTER (WHERE source_system IS NULL) + count(*) FILTER (WHERE ingestion_timestamp IS NULL)
         + count(*) FILTER (WHERE trust_tier IS NULL) AS DOUBLE) AS observed,
       'NULL cells in source_system, ingestion_timestamp, trust_tier' AS detail
FROM rate_bronze_prior"""

CHECK_HISTORY_START_SQL = """
SELECT 'history_start' AS check_name, coalesce(min(data_referencia) <= DATE '2025-01-01', false) AS passed,
       CAST(min(data_referencia) - DATE '1970-01-01' AS DOUBLE) AS observed,
       'earliest data_referencia on or before 2025-01-01' AS detail
FROM rate_bronze_prior"""

CHECK_COMPLETE_RATE_ROWS_SQL = """
SELECT 'complete_rows' AS check_name,
       count(*) FILTER (WHERE data_referencia IS NULL OR valor_cambio IS NULL) = 0 AS passed,
       CAST(count(*) FILTER (WHERE data_referencia IS NULL OR valor_cambio IS NULL) AS DOUBLE) AS observed,
       'rows missing data_referencia, valor_cambio' AS detail
FROM rate_bronze_prior"""

CHECK_CARRY_FORWARD_UNSET_SQL = """
SELECT 'carry_forward_unset' AS check_name, count(*) FILTER (WHERE is_carried_forward) = 0 AS passed,
       CAST(count(*) FILTER (WHERE is_carried_forward) AS DOUBLE) AS observed,
       'rows with is_carried_forward true' AS detail
FROM rate_bronze_prior"""

CHECK_UPSERT_IDEMPOTENT_SQL = f"""WITH {RATE_TABLE_SQL}
SELECT 'idempotent' AS check_name, count(*) = 0 AS passed, CAST(count(*) AS DOUBLE) AS observed,
       'rows after replaying every file minus rows before' AS detail
FROM source s
WHERE NOT EXISTS (SELECT 1 FROM rate_table r WHERE r.series_code = s.series_code AND r.data_referencia = s.data_referencia)"""

STREAM_FEED_GAP_PROFILE_SQL = f"""WITH {FEED_FIELDS_SQL},
counts AS (SELECT batch_id, count(*) AS raw_rows, count(*) FILTER (WHERE valor_cambio IS NULL) AS gap_rows
           FROM feed_parsed GROUP BY batch_id)
SELECT b.batch_id, b.series_code,
       CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(gap_rows, 0) AS BIGINT) AS gap_rows,
       CAST(coalesce(raw_rows, 0) - coalesce(gap_rows, 0) AS BIGINT) AS valid_rows
FROM feed_batches b LEFT JOIN counts c USING (batch_id)
WHERE b.batch_id IN (SELECT batch_id FROM feed_lines)"""

SINGLE_SERIES_GATE_SQL = f"""WITH {RATE_TABLE_SQL},
t AS (SELECT * FROM rate_table WHERE series_code = 'XBLVUSD'),
m AS (
  SELECT count(*) AS n, count(DISTINCT data_referencia) AS keys,
         count(*) FILTER (WHERE source_system IS NULL) + count(*) FILTER (WHERE ingestion_timestamp IS NULL)
           + count(*) FILTER (WHERE trust_tier IS NULL) AS null_cells,
         min(data_referencia) AS first_date,
         count(*) FILTER (WHERE data_referencia IS NULL OR valor_cambio IS NULL) AS bad,
         min(valor_cambio) AS lo, max(valor_cambio) AS hi,
         count(*) FILTER (WHERE is_carried_forward) AS carried
  FROM t
)
SELECT 'idempotent' AS check_name, count(*) = 0 AS passed, CAST(count(*) AS DOUBLE) AS observed,
       'rows after replaying every file minus rows before' AS detail
FROM source s
WHERE s.series_code = 'XBLVUSD' AND NOT EXISTS (SELECT 1 FROM t WHERE t.data_referencia = s.data_referencia)
UNION ALL SELECT 'metadata_not_null', null_cells = 0, CAST(null_cells AS DOUBLE),
       'NULL cells in source_system, ingestion_timestamp, trust_tier' FROM m
UNION ALL SELECT 'unique_key', n - keys = 0, CAST(n - keys AS DOUBLE), 'rows minus distinct (data_referencia)' FROM m
UNION ALL SELECT 'history_start', coalesce(first_date <= DATE '2025-01-01', false),
       CAST(first_date - DATE '1970-01-01' AS DOUBLE), 'earliest data_referencia on or before 2025-01-01' FROM m
UNION ALL SELECT 'complete_rows', bad = 0, CAST(bad AS DOUBLE), 'rows missing data_referencia, valor_cambio' FROM m
UNION ALL SELECT 'value_spread', coalesce(lo > 0 AND hi / lo < 100, false), CASE WHEN lo > 0 THEN hi / lo END,
       'max/min of valor_cambio below 100 with min above 0' FROM m
UNION ALL SELECT 'carry_forward_unset', carried = 0, CAST(carried AS DOUBLE), 'rows with is_carried_forward true' FROM m"""

INGEST_CARRIED_FORWARD_FEED_SQL = f"""WITH {RATE_TABLE_SQL},
last_line AS (
  SELECT *, row_number() OVER (PARTITION BY series_code, data_referencia ORDER BY landed_at DESC, batch_id DESC) AS rn
  FROM feed_status WHERE status IN ('loaded', 'gap')
),
unpublished AS (
  SELECT series_code, data_referencia, landed_at AS ingestion_timestamp, source_url
  FROM last_line l WHERE rn = 1 AND status = 'gap'
    AND NOT EXISTS (SELECT 1 FROM rate_table r WHERE r.series_code = l.series_code AND r.data_referencia = l.data_referencia)
),
carried AS (
  SELECT u.*, (SELECT r.valor_cambio FROM rate_table r
               WHERE r.series_code = u.series_code AND r.data_referencia < u.data_referencia
               ORDER BY r.data_referencia DESC LIMIT 1) AS valor_cambio
  FROM unpublished u
)
SELECT * FROM rate_table
UNION ALL
SELECT series_code, data_referencia, valor_cambio, 'fred', ingestion_timestamp, source_url, 'primario_oficial', true
FROM carried WHERE valor_cambio IS NOT NULL"""


# Last stored date against last landed file, per series.
RATE_SERIES_FRESHNESS_SQL = f"""
WITH t AS ({INGEST_RATE_FEED_SQL}),
s AS (SELECT series_code, max(data_referencia) AS last_date FROM t GROUP BY 1),
l AS (SELECT series_code, max(landed_at) AS last_landed_at FROM feed_batches GROUP BY 1)
SELECT coalesce(s.series_code, l.series_code) AS series_code, last_date, last_landed_at,
  CAST(date_diff('day', last_date, CAST(last_landed_at AS DATE)) AS INTEGER) AS days_behind,
  last_landed_at IS NOT NULL AND (last_date IS NULL OR date_diff('day', last_date, CAST(last_landed_at AS DATE)) > 7) AS has_stopped
FROM s FULL JOIN l ON s.series_code = l.series_code
"""
