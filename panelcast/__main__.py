"""Run one job from the command line and store its result.

    python -m panelcast JOB TABLES_DIR OUTPUT [--format parquet|csv|json]
                        [--param name=value ...]

``JOB`` is any job of :mod:`panelcast.plans` (``python -m panelcast --list``
prints them); ``--param`` passes keyword parameters (integers and floats are
converted).  Spark settings come from ``spark-submit`` or the environment;
stored intermediate results go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import autoregression, dashboard, evaluation, features, forecasts, maps, models, readings

MODULES = [readings, maps, evaluation, features, forecasts, models, autoregression, dashboard]


def jobs() -> dict[str, object]:
    """Public plan functions taking (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if params[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m panelcast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in registry:
        parser.print_usage()
        return 2
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"panelcast-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir,
                                **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
