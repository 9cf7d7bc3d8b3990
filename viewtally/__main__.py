"""Run one job over a folder of tables: ``python -m viewtally JOB FOLDER [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to a new folder.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from viewtally.plans import jobs, streams
from viewtally.session import build_session


def available() -> dict:
    """Jobs that take (spark, folder) and return a DataFrame."""
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith(("_", "read_"))
                    and list(sig.parameters)[:2] == ["spark", "folder"]
                    and sig.return_annotation == "DataFrame"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m viewtally")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(args.master)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
