"""Run one job from the command line.

    python -m vitrine <job> <data folder> [--out PATH] [--show N] [--master URL]
        [--brand NAME]... [--cluster ID]... [--price-min X] [--price-max X] [--min-score X] [--in-stock]

The data folder holds one ``<table>.parquet`` per table. Without ``--out`` the
first rows are printed; with it the result is written as Parquet. The second line
narrows the dashboard reports to some brands, clusters, prices or scores.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitrine.plans import analysis, enrichment, ingest, reporting, runs, streams
from vitrine.session import build_session

MODULES = [reporting, analysis, enrichment, ingest, runs, streams]


def _is_job(fn) -> bool:
    """A job takes (session, data folder) and has defaults for the rest."""
    params = list(inspect.signature(fn).parameters.values())
    if [p.name for p in params[:2]] != ["spark", "root"]:
        return False
    return all(p.default is not inspect.Parameter.empty or p.kind is p.VAR_KEYWORD for p in params[2:])


def jobs() -> dict:
    """Every job function of (session, data folder), by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and _is_job(fn)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    facets = parser.add_argument_group("facets of the dashboard reports")
    names = {
        facets.add_argument("--brand", action="append", dest="brands").dest,
        facets.add_argument("--cluster", action="append", type=int, dest="clusters").dest,
        facets.add_argument("--price-min", type=float).dest,
        facets.add_argument("--price-max", type=float).dest,
        facets.add_argument("--min-score", type=float).dest,
        facets.add_argument("--in-stock", action="store_true", default=None, dest="in_stock_only").dest,
    }
    args = parser.parse_args(argv)
    chosen = {name: value for name, value in vars(args).items() if name in names and value is not None}
    options = inspect.signature(known[args.job]).parameters
    if chosen and "facets" not in options:
        parser.error(f"{args.job} takes no facets")
    if chosen and options["facets"].kind is not inspect.Parameter.VAR_KEYWORD:
        chosen = {"facets": chosen}
    spark = build_session(args.master)
    result = known[args.job](spark, args.root, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
