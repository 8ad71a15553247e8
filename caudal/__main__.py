"""Run one job from the command line.

    python -m caudal JOB SOURCE_DIR [--output PATH] [--format parquet] [--show N]

JOB is a function name in ``caudal.jobs``; SOURCE_DIR holds the tables.
With ``--output`` the result is saved there (replacing earlier contents);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse

from caudal import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m caudal", description=__doc__.splitlines()[0])
    names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)
    parser.add_argument("job", choices=names)
    parser.add_argument("source_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"caudal {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.format(args.format).mode("overwrite").save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
