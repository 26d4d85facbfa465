"""Command line: run one job over a landing folder.

    python -m loanstar list
    python -m loanstar default_rate_by_credit_band --landed /data/landed
    python -m loanstar search_loans --landed /data/landed --param state=CA --param vintage=2019
    python -m loanstar build_marts --landed /data/landed --param database=marts
    python -m loanstar merge_servicing_corrections --landed /data/landed --out /data/merged
    python -m loanstar default_rate_by_vintage --landed /data/landed --marts marts

A job's result is shown (first rows) or, with --out, written as Parquet to
a new folder. Spark settings come from spark-submit or --conf key=value.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from loanstar.plans import build, endings, explorer, history, landing, lifecycle, quality, refresh, reports, servicing, updates, withdrawals
from loanstar.plans.star import Star
from loanstar.session import build_session

MODULES = (reports, explorer, build, quality, servicing, lifecycle, endings, history, landing, refresh, updates, withdrawals)


def jobs() -> dict:
    """Every job of the plan modules that takes (spark, folder, ...) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = str(signature.return_annotation)
            if list(signature.parameters)[:2] == ["spark", "folder"] and returns.endswith("DataFrame"):
                found[name] = fn
    return found


def _value(text: str):
    """A parameter value: integer, date, UTC timestamp, comma list of those, or text."""
    if "," in text:
        return [_value(part) for part in text.split(",")]
    for parse in (int, dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            value = parse(text)
        except ValueError:
            continue
        if isinstance(value, dt.datetime) and value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value
    return text


def parameters(job, items) -> dict:
    """Values of name=value items; a parameter that the job declares as text, or as a list of texts, stays as it is written."""
    declared = inspect.signature(job).parameters
    read = {"str": str, "list": lambda text: text.split(",")}
    pairs = [item.split("=", 1) for item in items]
    return {name: read.get(declared[name].annotation if name in declared else None, _value)(text) for name, text in pairs}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loanstar", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--landed", help="folder holding the landed tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--marts", help="read the marts stored by a build run in this database")
    parser.add_argument("--merged", help="with --marts, read the merged payments table kept in this folder")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting as key=value")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --out")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.landed:
        parser.error(f"unknown job {args.job!r} or missing --landed; try 'list'")

    conf = dict(item.split("=", 1) for item in args.conf)
    master = conf.pop("spark.master", None)
    spark = build_session(
        master=master,
        shuffle_partitions=None,
        **{key.replace(".", "__"): value for key, value in conf.items()},
    )
    params = parameters(available[args.job], args.param)
    source = Star.from_marts(spark, args.landed, args.marts, merged=args.merged) if args.marts else args.landed
    result = available[args.job](spark, source, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
