"""Command line: run one job over a folder of landed tables.

    spark-submit --py-files ledgerloom.zip ledgerloom/__main__.py posting_run /data/landed --output /shared/ledger
    python -m ledgerloom posting_history /data/landed --show 20

Jobs that store tables write below ``--output`` (or the session's shared folder); the job's
result is printed (``--show``) or written as Parquet (``--write``).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerloom.plans import audits, exports, history, incremental, intake, monthly
from ledgerloom.session import OUTPUT_SETTING, build_session
from ledgerloom.streaming import postings as streaming

MODULES = (monthly, history, incremental, audits, exports, intake, streaming)
# Helpers with the same first parameters that are not batch jobs.
NOT_JOBS = {"arrived_files"}


def jobs() -> dict:
    """Every public job function taking ``(spark, tables_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame and name not in NOT_JOBS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Run a posting or audit job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding one Parquet table per landed table")
    parser.add_argument("--output", help="shared folder for stored tables and checkpoints")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--write", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerloom {args.job}")
    if args.output:
        spark.conf.set(OUTPUT_SETTING, args.output)
    result = available[args.job](spark, args.tables_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
