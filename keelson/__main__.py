"""Run one keelson job from the command line and write its result as Parquet.

    python -m keelson ingest_rate_feed --tables /data/landing --out /data/out/rates

Jobs are the functions of ``keelson.plans.rate_jobs`` and
``keelson.plans.panel_jobs`` that take (spark, tables_dir).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.quality import GateFailure
from keelson.plans import panel_jobs, rate_jobs


def jobs() -> dict:
    found = {}
    for module in (rate_jobs, panel_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="keelson", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="where to write the result (Parquet); printed when omitted")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    try:
        result = available[args.job](spark, args.tables)
    except GateFailure as failure:
        raise SystemExit(f"{args.job}: {failure}")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
