"""Data-quality checks that return their verdicts as DataFrames.

A ``Check`` is a named set of aggregate expressions plus how to read a verdict
from them. ``run_gate`` evaluates any number of checks in a single aggregation
(one scan, one partial aggregate per task), then turns the one result row into
report rows ``(check_name, passed, observed, detail)`` with ``inline``. With
``by`` the same checks run per group in one grouped aggregation. All checks run;
a NULL metric is a failed check, never a crash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check_name", "passed", "observed", "detail"]


class GateFailure(ValueError):
    """Raised when a gate in 'raise' mode has failed checks; names them."""

    def __init__(self, failed: list[str], result: DataFrame | None = None):
        super().__init__("quality gate failed: " + ", ".join(failed))
        self.failed = failed
        self.result = result


@dataclass(frozen=True)
class Check:
    """One verdict: aggregates, the observed number and the pass rule.

    ``aggs`` maps local names to aggregate expressions. ``observed`` and
    ``passes`` receive a dict of those names to result columns.
    """

    name: str
    aggs: dict[str, Column]
    observed: Callable[[dict[str, Column]], Column]
    passes: Callable[[dict[str, Column]], Column]
    detail: str = ""


def _count_nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def check_not_null(cols: Sequence[str], name: str) -> Check:
    """NULL cells over all listed columns together; passes at 0."""
    aggs = {f"n{i}": _count_nulls(c) for i, c in enumerate(cols)}

    def observed(m):
        total = F.lit(0).cast("bigint")
        for k in aggs:
            total = total + m[k]
        return total

    return Check(name, aggs, observed, lambda m: observed(m) == 0, f"NULL cells in {', '.join(cols)}")


def check_column_not_null(col: str, prefix: str = "not_null_") -> Check:
    """One verdict for one column: its NULL count is 0."""
    return check_not_null([col], prefix + col)


def distinct_keys(keys: Sequence[str]) -> Column:
    """Distinct key count in which a NULL counts as a value (a struct is never NULL)."""
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def check_unique_key(keys: Sequence[str], name: str = "unique_key") -> Check:
    """Rows minus distinct keys; passes at 0."""
    aggs = {"rows": F.count(F.lit(1)), "keys": distinct_keys(keys)}
    obs = lambda m: m["rows"] - m["keys"]
    return Check(name, aggs, obs, lambda m: obs(m) == 0, f"rows minus distinct ({', '.join(keys)})")


def check_history_start(time: str, on_or_before: str, name: str = "history_start") -> Check:
    """Earliest date, as days since 1970-01-01, is on or before the bound."""
    aggs = {"first": F.min(time)}
    obs = lambda m: F.unix_date(m["first"])
    return Check(
        name,
        aggs,
        obs,
        lambda m: m["first"] <= F.to_date(F.lit(on_or_before)),
        f"earliest {time} on or before {on_or_before}",
    )


def check_complete_rows(cols: Sequence[str], name: str = "complete_rows") -> Check:
    """Rows with a NULL in any listed column (each row once); passes at 0."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    aggs = {"bad": F.count_if(cond)}
    return Check(name, aggs, lambda m: m["bad"], lambda m: m["bad"] == 0, f"rows missing {', '.join(cols)}")


def check_spread(value: str, max_ratio: float = 100.0, name: str = "value_spread") -> Check:
    """max / min, when min > 0; passes when that ratio is strictly below ``max_ratio``."""
    aggs = {"lo": F.min(value), "hi": F.max(value)}
    obs = lambda m: F.when(m["lo"] > 0, m["hi"] / m["lo"])
    return Check(
        name,
        aggs,
        obs,
        lambda m: (m["lo"] > 0) & (obs(m) < max_ratio),
        f"max/min of {value} below {max_ratio:g} with min above 0",
    )


def check_flag_unset(flag: str, name: str) -> Check:
    """Rows whose flag is true (NULL is not true); passes at 0."""
    aggs = {"set": F.count_if(F.col(flag) == F.lit(True))}
    return Check(name, aggs, lambda m: m["set"], lambda m: m["set"] == 0, f"rows with {flag} true")


def check_row_count(min_rows: int, name: str = "min_rows") -> Check:
    """Row count is at least ``min_rows``."""
    aggs = {"rows": F.count(F.lit(1))}
    return Check(name, aggs, lambda m: m["rows"], lambda m: m["rows"] >= min_rows, f"at least {min_rows} rows")


def check_non_empty(name: str = "input_not_empty") -> Check:
    aggs = {"rows": F.count(F.lit(1))}
    return Check(name, aggs, lambda m: m["rows"], lambda m: m["rows"] > 0, "input has rows")


def check_value_present(col: str, value: str, name: str) -> Check:
    """Rows whose column equals ``value`` exactly; passes above 0."""
    aggs = {"hits": F.count_if(F.col(col) == F.lit(value))}
    return Check(name, aggs, lambda m: m["hits"], lambda m: m["hits"] > 0, f"rows with {col} = {value}")


def check_min_at_least(value: str, lo: float, name: str) -> Check:
    """Minimum of non-NULL values is at least ``lo`` (inclusive)."""
    aggs = {"lo": F.min(value)}
    return Check(name, aggs, lambda m: m["lo"], lambda m: m["lo"] >= lo, f"min {value} >= {lo:g}")


def check_max_at_most(value: str, hi: float, name: str) -> Check:
    """Maximum of non-NULL values is at most ``hi`` (inclusive)."""
    aggs = {"hi": F.max(value)}
    return Check(name, aggs, lambda m: m["hi"], lambda m: m["hi"] <= hi, f"max {value} <= {hi:g}")


def check_fill_rate(col: str, min_share: float, name: str) -> Check:
    """Share of rows with a non-NULL value; passes at ``min_share`` or above."""
    aggs = {"filled": F.count(col), "rows": F.count(F.lit(1))}
    obs = lambda m: F.try_divide(m["filled"].cast("double"), m["rows"])
    return Check(name, aggs, obs, lambda m: obs(m) >= min_share, f"non-NULL share of {col} >= {min_share:g}")


def check_expected_labels(label: str, time: str, regimes, name: str = "expected_regimes") -> Check:
    """Expected labels missing from the distinct labels present; passes at 0."""
    # One boolean per known label instead of a collected set: the aggregate
    # state stays a handful of flags whatever the table size.
    labels = regimes.labels
    aggs = {f"has{i}": F.max(F.col(label) == F.lit(x)) for i, x in enumerate(labels)}
    aggs["last"] = F.max(time)

    def obs(m):
        missing = F.lit(0)
        for i, x in enumerate(labels):
            expected = F.lit(True) if i < 2 else (m["last"] >= F.lit(regimes.break_months[i - 1]))
            absent = ~F.coalesce(m[f"has{i}"], F.lit(False))
            missing = missing + F.when(expected & absent, 1).otherwise(0)
        return missing

    return Check(name, aggs, obs, lambda m: obs(m) == 0, "expected regime labels present")


def run_gate(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate every check in one aggregation; one report row per check (and group)."""
    by = list(by)
    aggs = []
    for i, chk in enumerate(checks):
        for k, expr in chk.aggs.items():
            aggs.append(expr.alias(f"c{i}_{k}"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = []
    for i, chk in enumerate(checks):
        m = {k: F.col(f"c{i}_{k}") for k in chk.aggs}
        rows.append(
            F.struct(
                F.lit(chk.name).alias("check_name"),
                F.coalesce(chk.passes(m), F.lit(False)).alias("passed"),
                chk.observed(m).cast("double").alias("observed"),
                F.lit(chk.detail).alias("detail"),
            )
        )
    return grouped.select(*by, F.inline(F.array(*rows)))


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failed checks: a small collect of at most one row per check."""
    return [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]


def enforce(report: DataFrame, on_fail: str = "report", result: DataFrame | None = None) -> DataFrame:
    """In 'raise' mode, raise ``GateFailure`` naming the failed checks."""
    if on_fail == "raise":
        failed = failed_checks(report)
        if failed:
            raise GateFailure(failed, result)
    elif on_fail != "report":
        raise ValueError(f"on_fail must be 'report' or 'raise', not {on_fail!r}")
    return report
