"""Command line: run any zonelytics job over a folder of input tables.

    python -m zonelytics list
    python -m zonelytics run classify_zones --data /data/castrena --out /data/out/classes
    python -m zonelytics run zone_pollution_reports --data /data/castrena --option out_dir=/data/reports

``run`` writes the job's result as Parquet to ``--out`` (replacing it), or
prints ``--show`` rows when no output is given. ``--option key=value`` passes
keyword arguments such as ``tz``, ``month``, ``k`` or ``out_dir``.
"""

from __future__ import annotations

import argparse
import inspect

from zonelytics import queries


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="zonelytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--option", action="append", default=[], help="keyword argument key=value")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"zonelytics-{args.job}").getOrCreate()
    options = dict(o.split("=", 1) for o in args.option)
    df = jobs()[args.job](spark, args.data, **{k: _value(v) for k, v in options.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
