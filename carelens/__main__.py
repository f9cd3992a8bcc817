"""Command line: run the layers, publishing, quality checks, streams or one named job.

    python -m carelens refresh  --landing L --warehouse W [--layers bronze,silver,gold]
    python -m carelens publish  --warehouse W --store S [--format parquet]
    python -m carelens quality  --warehouse W
    python -m carelens ingest   --arrivals 'L/arrivals/*' --bronze B --progress P
    python -m carelens weekly   --arrivals 'L/arrivals/*' --updates U --progress P
    python -m carelens job NAME --tables T [--out PATH]

Spark settings come from the usual places (spark-submit, spark-defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="carelens")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild bronze, silver and gold tables")
    r.add_argument("--landing", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--layers", default="bronze,silver,gold")
    pub = sub.add_parser("publish", help="copy the warehouse tables to a serving store")
    pub.add_argument("--warehouse", required=True)
    pub.add_argument("--store", required=True)
    pub.add_argument("--format", default="parquet")
    q = sub.add_parser("quality", help="evaluate the declared rules on the stored tables")
    q.add_argument("--warehouse", required=True)
    i = sub.add_parser("ingest", help="stream landed reading files into the bronze table")
    i.add_argument("--arrivals", required=True)
    i.add_argument("--bronze", required=True)
    i.add_argument("--progress", required=True)
    i.add_argument("--files-per-batch", type=int, default=None)
    w = sub.add_parser("weekly", help="keep the weekly rollup current from landed reading files")
    w.add_argument("--arrivals", required=True)
    w.add_argument("--updates", required=True)
    w.add_argument("--progress", required=True)
    w.add_argument("--files-per-batch", type=int, default=None)
    j = sub.add_parser("job", help="run one named job over a folder of raw tables")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", default=None, help="write the result here as Parquet instead of showing it")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"carelens-{args.command}").getOrCreate()
    from carelens import jobs
    from carelens.operators.quality import quality_report
    from carelens.plans import layers
    from carelens.sources.tables import Warehouse
    from carelens.streaming import ingest_readings, weekly_rollup_stream
    from carelens.streaming.ingest import landed_readings

    if args.command == "refresh":
        wanted = tuple(x for x in args.layers.split(",") if x)
        out = layers.refresh_layers(spark, layers.Landing(args.landing), Warehouse(spark, args.warehouse), wanted)
    elif args.command == "publish":
        out = layers.publish_tables(Warehouse(spark, args.warehouse), Warehouse(spark, args.store, args.format))
    elif args.command == "quality":
        wh = Warehouse(spark, args.warehouse)
        out = quality_report({t: wh.scan_table(t) for t in (*layers.SILVER, *layers.GOLD)})
    elif args.command == "ingest":
        ingest_readings(spark, args.arrivals, args.bronze, args.progress, args.files_per_batch).awaitTermination()
        return 0
    elif args.command == "weekly":
        stream = landed_readings(spark, args.arrivals, args.files_per_batch)
        weekly_rollup_stream(stream, args.updates, args.progress).awaitTermination()
        return 0
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        out = fn(spark, args.tables)
        if args.out:
            out.write.mode("overwrite").parquet(args.out)
            return 0
    out.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
