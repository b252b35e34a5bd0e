"""Run one job from the command line.

    python -m delaylens <group>.<job> <data_dir> [--show N] [--save FOLDER] [--master URL]

``<group>.<job>`` names a job function in ``delaylens.plans`` (for example
``rates.base_rates``) or in ``delaylens.streaming`` (``jobs.stream_monthly_intake``).
The result is printed (``--show`` rows) and, with ``--save``, written as a new
Parquet version below FOLDER.
"""

from __future__ import annotations

import argparse
import importlib

from delaylens.session import build_session
from delaylens.sources import sinks


def resolve(name: str):
    group, _, job = name.rpartition(".")
    if not group or not job:
        raise SystemExit(f"expected <group>.<job>, got {name!r}")
    package = "delaylens.streaming" if group == "jobs" else "delaylens.plans"
    module = importlib.import_module(f"{package}.{group}")
    fn = getattr(module, job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {job!r} in {package}.{group}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m delaylens", description="Run one delaylens job.")
    parser.add_argument("job", help="job as <group>.<job>, e.g. rates.base_rates")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--save", help="folder to write the result to, as a new version")
    parser.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    result = resolve(args.job)(spark, args.data_dir)
    if args.save:
        print(sinks.write_table(result, args.save))
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
