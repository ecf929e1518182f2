"""Command line: run a job against a folder of tables and write its result.

    spark-submit -m revlens ...        (or: python -m revlens ...)

    python -m revlens prepare  --exports /landing/exports --out /lake/reviews --target-rows 20000000
    python -m revlens global   --dataset /lake/reviews --stop-words /lake/stop_words.parquet \\
                               --report /reports/global --run-log /reports/run_log
    python -m revlens per-app  --dataset /lake/reviews --stop-words /lake/stop_words.parquet \\
                               --report /reports/per_app --run-log /reports/run_log --own-words game,best
    python -m revlens load     --exports /landing/other --out /lake/other --separator ';' --type at=timestamp
    python -m revlens job app_bigram_top10 --tables /lake/tables --out /reports/per_app

``job`` runs any job of the ``plans`` and ``streaming`` modules by name and writes its result
as Parquet (or as one CSV with ``--csv``). The session comes from ``spark-submit``; when run
with plain ``python`` a local session is started.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from revlens.plans import (
    app_job,
    changes,
    complaints,
    documents,
    estimates,
    global_job,
    graphs,
    ingest,
    learning,
    quality,
    reports,
    steps,
    storage,
)
from revlens.session import ensure_checkpoint_dir
from revlens.sources.csv_exports import read_export_files
from revlens.sources.csv_tables import load_csv_tables
from revlens.sources.reports import write_report
from revlens.sources.tables import write_dataset
from revlens.streaming import jobs as streaming

MODULES = (global_job, app_job, complaints, changes, steps, quality, reports, storage, ingest, estimates, learning, graphs, documents, streaming)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("revlens")
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    prep = sub.add_parser("prepare", help="ingest CSV exports, replicate and store as Parquet")
    prep.add_argument("--exports", required=True)
    prep.add_argument("--out", required=True)
    prep.add_argument("--target-rows", type=int, default=ingest.DEFAULT_TARGET_ROWS)

    load = sub.add_parser("load", help="store CSV files with all columns that their headers name")
    load.add_argument("--exports", required=True)
    load.add_argument("--out", required=True)
    load.add_argument("--separator", default=",")
    load.add_argument("--type", action="append", default=[], metavar="COLUMN=TYPE", help="type of a column; others stay text")

    glob = sub.add_parser("global", help="logged whole-corpus run over a stored dataset")
    per_app = sub.add_parser("per-app", help="logged per-app run over a stored dataset")
    for run, top in ((glob, 1000), (per_app, 10)):
        run.add_argument("--dataset", required=True)
        run.add_argument("--stop-words", required=True)
        run.add_argument("--report", required=True)
        run.add_argument("--run-log", required=True)
        run.add_argument("--top", type=int, default=top)
        run.add_argument("--nodes", type=int)
        run.add_argument("--own-words", type=lambda words: words.split(","), default=[], help="further stop words, comma-separated")
    glob.add_argument("--collapse-repeats", action="store_true")
    glob.add_argument("--count-reviews", action="store_true", help="also count the reviews with text (one more scan)")

    job = sub.add_parser("job", help="run one job by name over a folder of tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--csv", action="store_true", help="write one CSV file with a header")

    args = parser.parse_args(argv)
    spark = session()
    if args.command == "prepare":
        _, summary = ingest.prepare_reviews(read_export_files(spark, args.exports), args.out, args.target_rows)
        print(json.dumps({"records": summary.records, "factor": summary.factor, "apps": summary.apps_preview}))
    elif args.command == "global":
        stop_words = spark.read.parquet(args.stop_words)
        run = global_job.run_global_job(
            spark, args.dataset, stop_words, args.report, args.run_log, args.top,
            nodes=args.nodes, collapse_repeats=args.collapse_repeats, count_reviews=args.count_reviews, own_words=args.own_words,
        )
        print(json.dumps({"reviews": run.reviews, "groups": run.groups, "seconds": run.seconds, "report": run.report}))
    elif args.command == "per-app":
        stop_words = spark.read.parquet(args.stop_words)
        run = app_job.run_app_job(spark, args.dataset, stop_words, args.report, args.run_log, args.top, args.nodes, args.own_words)
        print(json.dumps({"seconds": run.seconds, "report": run.report}))
    elif args.command == "load":
        stored = load_csv_tables(spark, args.exports, args.out, args.separator, dict(t.split("=", 1) for t in args.type))
        print(json.dumps({"columns": dict(stored.dtypes)}))
    else:
        result = find_job(args.name)(spark, args.tables)
        if args.csv:
            write_report(result, args.out)
        else:
            write_dataset(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
