"""Command line for the loader jobs.

    python -m ingestkit.cli ingest --path s3://bucket/users/f.json --table Users --warehouse s3://warehouse
    python -m ingestkit.cli stream --landing s3://bucket/users --table Users --warehouse s3://warehouse \\
        --checkpoint s3://warehouse/_checkpoints/users [--files-per-batch 100] [--every "1 minute"]

``ingest`` loads one landed file and prints the number of records read;
``stream`` loads files as they land, one micro-batch per ``--files-per-batch``
files, and runs until stopped (or until the backlog is done with ``--once``).
"""

from __future__ import annotations

import argparse
import sys
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ingestkit.operators.keyed import KeyedTable
from ingestkit.plans.ingest import ingest_json_file
from ingestkit.schema import RECORD_SCHEMA
from ingestkit.session import use_utc
from ingestkit.streaming.ingest import stream_ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ingestkit")
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("ingest", help="load one landed JSON file")
    one.add_argument("--path", required=True, help="object path; percent-escapes are decoded once")
    one.add_argument("--table", required=True)
    one.add_argument("--warehouse", required=True, help="folder holding the keyed tables")
    many = sub.add_parser("stream", help="load landed files as they arrive")
    many.add_argument("--landing", required=True)
    many.add_argument("--table", required=True)
    many.add_argument("--warehouse", required=True)
    many.add_argument("--checkpoint", required=True)
    many.add_argument("--files-per-batch", type=int, default=1)
    many.add_argument("--every", default=None, help="processing-time trigger, e.g. '1 minute'")
    many.add_argument("--once", action="store_true", help="process the current backlog and stop")
    many.add_argument("--format", default="json", choices=["json", "parquet"],
                      help="landed file format: JSON user records in any layout, or Parquet records with provenance")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ingestkit-{args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "ingest":
        print(ingest_json_file(spark, unquote(args.path), args.table, args.warehouse))
        return 0
    table = KeyedTable(spark, f"{args.warehouse.rstrip('/')}/{args.table}")
    query = stream_ingest(
        spark, args.landing, table, args.checkpoint, schema=RECORD_SCHEMA, fmt=args.format,
        max_files_per_trigger=args.files_per_batch, available_now=args.once, processing_time=args.every,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
