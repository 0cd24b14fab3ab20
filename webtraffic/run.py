"""Run one job over a folder of tables and write its result.

    spark-submit webtraffic/run.py totals_by_domain /data/tables /out/totals --format parquet
    python -m webtraffic.run top_paths /data/tables --format show --set limit=10
    python -m webtraffic.run ingest_request_log /data/tables /out/hits --set store_path=/stores/hits

``--format show`` prints the rows instead of writing them.  ``--set`` passes a
parameter of the job; ``--help`` lists the jobs with theirs.  Salt, report date
and domain may also come from session settings (see ``webtraffic.plans.settings``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from webtraffic.plans import jobs


def available_jobs() -> dict:
    """Job name to function: every public function of ``plans.jobs`` whose first arguments are (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def parse_settings(job, pairs: list[str]) -> dict:
    """``name=value`` pairs as arguments of ``job``; whole numbers where it expects them."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values = {}
    for pair in pairs:
        name, found, value = pair.partition("=")
        if not found or name not in known:
            raise ValueError(f"{pair!r} is not one of: {', '.join(f'{n}=...' for n in known) or 'no parameters'}")
        values[name] = int(value) if known[name].annotation == "int" else value
    return values


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    listed = "\n".join(f"  {n} {' '.join(list(inspect.signature(f).parameters)[2:])}" for n, f in sorted(registry.items()))
    parser = argparse.ArgumentParser(
        prog="webtraffic.run",
        description=__doc__.splitlines()[0],
        epilog=f"jobs and their parameters:\n{listed}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv", "show"], default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    try:
        given = parse_settings(registry[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    if args.format != "show" and not args.output:
        parser.error("an output path is needed unless --format show")
    spark = SparkSession.builder.appName(f"webtraffic-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **given)
    if args.format == "show":
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.option("header", True).csv(args.output)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
