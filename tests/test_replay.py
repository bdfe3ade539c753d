"""Applying files at once equals applying them one by one, checked against a plain replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.plans import rates as R

DAYS = [dt.date(2025, 1, d) for d in range(1, 6)]
VALUES = [".", "", "1.0", "2.0", "2.5", "3"]

# A made-up file: landing slot of twelve hours over three days (ties allowed), whether it has a URL, lines of (series, day, value text).
files = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=5),
        st.booleans(),
        st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(DAYS), st.sampled_from(VALUES)), max_size=6),
    ),
    min_size=1,
    max_size=5,
)
prior_rows = st.dictionaries(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(DAYS)), st.sampled_from([1.0, 2.0, 9.0]), max_size=4)


def _replay(files_, prior):
    """Apply files one at a time in (landing, id) order, by the load's rules."""
    table = dict(prior)
    revisions = []
    order = sorted(range(len(files_)), key=lambda i: (files_[i][0], i + 1))
    for i in order:
        hour, has_url, lines = files_[i]
        if not has_url:
            continue
        values = {}
        for series, day, text in lines:
            v = text.strip()
            try:
                number = float(v) if v not in (".", "") else None
            except ValueError:
                number = None
            if number is not None:
                values.setdefault((series, day), set()).add(number)
        for key, vs in values.items():
            if len(vs) != 1:
                continue
            new = next(iter(vs))
            if key in table and table[key] != new:
                revisions.append((key[0], key[1], i + 1, table[key], new))
            table[key] = new
    return table, sorted(revisions)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files_=files, prior=prior_rows)
def test_batch_load_equals_sequential_replay(spark, files_, prior):
    lines, batches = [], []
    for i, (hour, has_url, body) in enumerate(files_):
        batch_id = i + 1
        batches.append((batch_id, "A", f"f{batch_id}", f"u{batch_id}" if has_url else None,
                        dt.datetime(2025, 2, 1) + dt.timedelta(hours=12 * hour), "schedule"))
        lines.append((batch_id, "A", 0, "date,value"))
        for n, (series, day, text) in enumerate(body, start=1):
            lines.append((batch_id, series, n, f"{day.isoformat()},{text}"))
    line_df = spark.createDataFrame(lines, "batch_id bigint, series_code string, line_no int, line string")
    batch_df = spark.createDataFrame(
        batches, "batch_id bigint, series_code string, file_name string, source_url string, landed_at timestamp, delivery_kind string"
    )
    prior_df = spark.createDataFrame(
        [(s, d, v, "fred", dt.datetime(2024, 1, 1), "u0", "primario_oficial", False) for (s, d), v in prior.items()],
        R.RATE_SCHEMA,
    )
    loaded = R.loaded_lines(R.classify_lines(R.parse_lines(line_df), batch_df))
    table = {(r["series_code"], r["data_referencia"]): r["valor_cambio"] for r in R.apply_files(prior_df, loaded).collect()}
    revisions = sorted(
        (r["series_code"], r["data_referencia"], r["batch_id"], r["old_value"], r["new_value"])
        for r in R.revision_log(prior_df, loaded).collect()
    )
    want_table, want_revisions = _replay(files_, prior)
    assert table == want_table
    assert revisions == want_revisions
