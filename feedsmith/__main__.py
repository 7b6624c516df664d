"""Run one job from the command line:

    python -m feedsmith <job> <data_dir> [rows_to_show]

``data_dir`` holds the input tables as Parquet (``view_feed.parquet``,
``feed_lines.parquet``, ``view_fact.parquet``, ``load_log.parquet``).
Written tables go under ``feedsmith.output.dir`` (or the session's
checkpoint folder)."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from feedsmith import jobs


def main(argv: list[str]) -> int:
    if len(argv) < 2 or not hasattr(jobs, argv[0]) or argv[0].startswith("_"):
        names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                       and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
        print(__doc__)
        print("jobs:", ", ".join(names))
        return 2
    spark = SparkSession.builder.appName(f"feedsmith-{argv[0]}").getOrCreate()
    result = getattr(jobs, argv[0])(spark, argv[1])
    result.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
