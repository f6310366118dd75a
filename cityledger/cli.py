"""Command line for the batch and streaming jobs.

    python -m cityledger impact TRIPS_PARQUET ZONES_CSV OUTPUT_DIR
    python -m cityledger taxi-app TRIPS_PARQUET ZONES_CSV
    python -m cityledger ingest-rentals SOURCE OUTPUT_DIR QUARANTINE_DIR [--format csv]
    python -m cityledger ingest-census SOURCE OUTPUT_DIR [--format csv]
    python -m cityledger import-payroll JDBC_URL WAREHOUSE_DIR [--partitions N] [--property KEY=VALUE ...]
    python -m cityledger live-ride-groups TRIPS_SOURCE ZONES_CSV CHECKPOINT_DIR OUTPUT_DIR [--once]

Connection properties (user, password, driver) are passed by the caller with
``--property``, or with ``--property-from-env KEY=VARIABLE`` to keep a secret
out of the process list; nothing is read from fixed places.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _zones_csv(spark: SparkSession, path: str):
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def build_parser() -> argparse.ArgumentParser:
    """Argument parser with one sub-command per job."""
    p = argparse.ArgumentParser(prog="cityledger", description="Run a cityledger job.")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("impact", help="ride-sharing total impact to a one-row CSV")
    a.add_argument("trips"), a.add_argument("zones_csv"), a.add_argument("output")
    a = sub.add_parser("taxi-app", help="print the taxi questions and answers")
    a.add_argument("trips"), a.add_argument("zones_csv")
    a = sub.add_parser("ingest-rentals", help="typed rentals plus quarantined rows")
    a.add_argument("source"), a.add_argument("output"), a.add_argument("quarantine")
    a.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    a = sub.add_parser("ingest-census", help="cleaned census table")
    a.add_argument("source"), a.add_argument("output")
    a.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    a = sub.add_parser("import-payroll", help="copy the payroll database into the warehouse")
    a.add_argument("url"), a.add_argument("warehouse")
    a.add_argument("--partitions", type=int, default=8)
    a.add_argument("--property", action="append", default=[], metavar="KEY=VALUE")
    a.add_argument("--property-from-env", action="append", default=[], metavar="KEY=VARIABLE",
                   help="take the value of KEY (e.g. password) from the environment variable VARIABLE")
    a = sub.add_parser("live-ride-groups", help="keep five-minute ride groups current as trip files arrive")
    a.add_argument("trips_source"), a.add_argument("zones_csv"), a.add_argument("checkpoint"), a.add_argument("output")
    a.add_argument("--once", action="store_true", help="consume what is there, then stop")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    """Run the job named by ``args.job`` in ``spark``."""
    from cityledger.plans import cohorts, payroll, rentals, taxi
    from cityledger.streaming import ride_groups

    if args.job == "impact":
        taxi.impact_job(spark, args.trips, args.zones_csv, args.output).show(truncate=False)
    elif args.job == "taxi-app":
        trips = taxi.to_current_layout(spark.read.parquet(args.trips))
        for row in taxi.taxi_app_report(trips, _zones_csv(spark, args.zones_csv)).collect():
            print(f"{row['question']}: {row['answer']}")
    elif args.job == "ingest-rentals":
        rentals.ingest_rentals(spark, args.source, args.output, args.quarantine, args.format)
    elif args.job == "ingest-census":
        cohorts.ingest_census(spark, args.source, args.output, args.format)
    elif args.job == "import-payroll":
        import os
        props = dict(kv.split("=", 1) for kv in args.property)
        for kv in args.property_from_env:
            key, variable = kv.split("=", 1)
            if variable not in os.environ:
                raise SystemExit(f"environment variable {variable} for {key} is not set")
            props[key] = os.environ[variable]
        payroll.import_payroll(spark, args.url, args.warehouse, args.partitions, props)
    elif args.job == "live-ride-groups":
        zones = _zones_csv(spark, args.zones_csv)
        query = ride_groups.start_live_ride_groups(spark, args.trips_source, zones, args.checkpoint, args.output,
                                                   available_now=args.once)
        query.awaitTermination()


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse ``argv`` and run the job; returns the process exit code."""
    args = build_parser().parse_args(sys.argv[1:] if argv is None else argv)
    if spark is None:
        from cityledger.session import build_session
        spark = build_session(app_name=f"cityledger-{args.job}")
    run(args, spark)
    return 0
