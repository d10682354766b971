"""Command line: run a job or the nightly pipeline.

    python -m starmart job sales_sum_by_day --tables /data/tables [--show 20]
    python -m starmart elt --tables /data/tables --warehouse /wh --drops /drops \
        --load-time "2027-01-10 01:00:00"

``job`` runs one of :mod:`starmart.plans.jobs` over a folder of input
tables and writes its rows to ``--out`` (Parquet) or shows them. ``elt``
runs ingest, warehouse load and mart refresh against a long-lived
warehouse folder; on its first run the warehouse is seeded from the stored
tables of earlier runs found in ``--tables``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from starmart.plans import jobs
from starmart.plans import pipeline as P
from starmart.sources.drops import list_drop_folder
from starmart.sources.tables import MART_SALES, MART_PRIORITY, TableStore, conform, read_input


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True)
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    elt = sub.add_parser("elt", help="run the nightly pipeline")
    elt.add_argument("--tables", required=True, help="folder of staging and earlier stored tables")
    elt.add_argument("--warehouse", required=True)
    elt.add_argument("--drops", required=True)
    elt.add_argument("--load-time", required=True, help="yyyy-MM-dd HH:mm:ss")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("starmart").getOrCreate()
    if args.command == "job":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return

    store = TableStore(spark, args.warehouse)
    store.seed("customer_addresses", read_input(spark, args.tables, "customer_addresses"))
    store.seed("dim_customer", read_input(spark, args.tables, "dim_customer_prior"))
    store.seed("mart_sales_monthly", conform(read_input(spark, args.tables, "mart_sales_prior"), MART_SALES), versioned=True)
    store.seed(
        "mart_customer_priority", conform(read_input(spark, args.tables, "mart_priority_prior"), MART_PRIORITY),
        versioned=True,
    )
    staging = P.Staging(
        read_input(spark, args.tables, "customers_raw"),
        read_input(spark, args.tables, "sales_raw"),
        read_input(spark, args.tables, "after_sales_raw"),
    )
    load_time = dt.datetime.strptime(args.load_time, "%Y-%m-%d %H:%M:%S")
    counts = P.run_elt(store, list_drop_folder(spark, args.drops, recursive=True), staging, load_time)
    for name, rows in counts.items():
        print(f"{name}\t{rows}")


if __name__ == "__main__":
    main()
