"""Command line: run one job over a tables folder and show or save its result.

    python -m changefeed list
    python -m changefeed run kpi_overview /data/tables [--as-of "2026-02-18 12:00:00"] [--out /data/out]
"""

from __future__ import annotations

import argparse
import inspect

from changefeed.plans import activity, chain, dashboard, feed, lake, loads, topic

_MODULES = (feed, topic, loads, lake, dashboard, activity, chain)


def jobs() -> dict:
    """Every public job ``(spark, tables_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changefeed")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--master")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    from changefeed.session import build_session

    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session(master=args.master)
    df = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
