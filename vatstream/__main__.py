"""Run one batch job over a table folder and write its result as Parquet.

    spark-submit --py-files vatstream.zip -m vatstream JOB BASE OUT

JOB is a function name from `vatstream.plans` (for example `process_prediction_mean`
or `decode_process_messages`); BASE is the folder that holds the tables; OUT is
where the result is written; it must not exist yet. `--list` prints the available
jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vatstream.plans import batches, dashboard, history, messages, scoring, training, upkeep


def available_jobs() -> dict:
    jobs = {}
    for module in (batches, dashboard, messages, history, scoring, training, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vatstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.base or not args.out:
        parser.error("give a known JOB, BASE and OUT (see --list)")
    from vatstream.session import build_session

    spark = build_session(f"vatstream-{args.job}")
    jobs[args.job](spark, args.base).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
