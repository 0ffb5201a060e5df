"""Command line: run one job over a folder of raw feeds.

    python -m basketry list
    python -m basketry run JOB FOLDER [--out PATH] [--format parquet|csv|json]
        [--show N] [--master local[8]] [--work-dir SHARED_FOLDER]
        [--raw-format parquet|csv]

``run`` writes the job's result to ``--out`` (replacing it) or, without
``--out``, prints the first ``--show`` rows. Jobs that keep their own
output (curation, exports, streams) write under ``--work-dir``, by default the
session's ``spark.checkpoint.dir``. ``--raw-format`` is the form of the feeds, for
the jobs that take CSV.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from basketry.plans.registry import JOBS
from basketry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding one Parquet file per raw feed")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    run.add_argument("--work-dir", help="folder that all machines share, for intermediate tables")
    run.add_argument("--raw-format", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    job = JOBS[args.job]
    options = {"raw_format": args.raw_format} if args.raw_format else {}
    if options and "raw_format" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} reads Parquet feeds only")
    spark = build_session(args.master, conf={"spark.checkpoint.dir": args.work_dir} if args.work_dir else None)
    df = job(spark, args.folder, **options)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
