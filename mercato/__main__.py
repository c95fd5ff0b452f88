"""Command line: run one job over a data folder and print its rows.

    python -m mercato revenue_by_category /data/warehouse [--rows 50] [--cores 8]
    python -m mercato --list
"""

from __future__ import annotations

import argparse
import inspect


def main(argv: list[str] | None = None) -> None:
    from mercato.plans import jobs
    from mercato.session import local_session

    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and f.__module__ == jobs.__name__
                   and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="mercato", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=names)
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--cores", default="*")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(names))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = local_session(cores=args.cores)
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
