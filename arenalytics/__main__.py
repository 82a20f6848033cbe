"""Command line: ``python -m arenalytics list`` or
``python -m arenalytics run JOB --lake PATH [--save PATH] [--show N]``.

``run`` executes one job over the lake folder.  With ``--save`` its result
is written as Parquet (replacing that folder); otherwise ``--show`` rows are
printed.  Spark settings come from ``spark-submit`` / ``spark-defaults.conf``
as usual; ``--master`` is only a convenience for local runs.
"""

from __future__ import annotations

import argparse
import sys

from arenalytics.plans.catalog import jobs
from arenalytics.session import build_session
from arenalytics.sources.sinks import write_dataset


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arenalytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--lake", required=True, help="folder holding the landed tables")
    run.add_argument("--save", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(jobs().items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = build_session(args.master, app_name=f"arenalytics-{args.job}")
    result = jobs()[args.job](spark, args.lake)
    if args.save:
        rows = write_dataset(result, args.save)
        print(f"{args.job}: {rows} rows written to {args.save}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
