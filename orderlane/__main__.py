"""Run one job from the command line.

    python -m orderlane <job> <tables-folder> [--out FOLDER] [--show N] [--master local[8]]

``<job>`` is the name of a job in ``orderlane.plans`` (for example
``daily_kpi`` or ``build_event_log_job``). With ``--out`` the result is
written as Parquet into a new folder; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from orderlane.plans import exports, messages, publishing, streams
from orderlane.session import build_session

MODULES = (messages, exports, publishing, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="orderlane", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"orderlane-{args.job}")
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
