"""Run one job over a folder of tables: ``python -m logsieve JOB TABLES_DIR [--out PATH]``.

``python -m logsieve live`` runs the live split; see :mod:`logsieve.streaming.live`.

With ``--out`` the result is written as Parquet (split rows one folder per
topic); without it a sample of the result is printed.  Under spark-submit the
session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logsieve.plans import jobs
from logsieve.session import build_session
from logsieve.streaming import live


def job_names() -> list[str]:
    """Public functions of the jobs module that map (spark, tables_dir) to a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live.main(argv[1:])
    parser = argparse.ArgumentParser(prog="logsieve", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"logsieve-{args.job}")
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.explain:
        df.explain(mode="formatted")
    elif args.out:
        writer = df.write.mode("overwrite")
        if "topic" in df.columns and "value" in df.columns:
            writer = writer.partitionBy("topic")
        writer.parquet(args.out)
    else:
        df.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
