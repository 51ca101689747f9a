"""Command line: run the warehouse refresh or one job with spark-submit or `python -m starhouse`.

    python -m starhouse refresh --feeds /landing/feeds --root /shared/warehouse [--format csv]
    python -m starhouse job report_customers --feeds /landing/feeds [--out /shared/out/report_customers]
    python -m starhouse jobs
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starhouse.plans import jobs, warehouse


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="reload bronze, silver and gold from the raw feeds")
    refresh.add_argument("--feeds", required=True, help="folder holding the six raw feeds")
    refresh.add_argument("--root", required=True, help="warehouse folder (bronze/, silver/, gold/, audit/)")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    job = sub.add_parser("job", help="run one job over a folder of raw feeds")
    job.add_argument("name", choices=job_names())
    job.add_argument("--feeds", required=True)
    job.add_argument("--out", help="write the result here as Parquet instead of showing it")
    sub.add_parser("jobs", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"starhouse-{args.command}").getOrCreate()
    if args.command == "refresh":
        warehouse.refresh_warehouse(spark, args.feeds, args.root, fmt=args.format).show(truncate=False)
        warehouse.load_audit(spark, args.root).show(truncate=False)
    else:
        df = getattr(jobs, args.name)(spark, args.feeds)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
