"""Command line: run a month job or a report over a folder of line tables.

    python -m clickweave list
    python -m clickweave run enrich_keep_missing --tables /data/tables [--show 20]
    python -m clickweave job-files --path-file dirFile --schema-file schemaFile \\
        --tables /data/tables --output-root /data/out
    python -m clickweave enrich --clicks s3a://logs/clicks --glob '2014/06/*.gz' \\
        --campaigns s3a://logs/campaigns.gz --publishers ... --sub-publishers ... \\
        --sub-sites ... --sub-campaigns ... --countries ... \\
        --policy keep_missing --output s3a://logs/enriched/2014/06

``run`` executes one function of ``clickweave.plans.warehouse`` (jobs write
their output under the shared checkpoint folder) and prints its row count;
``job-files`` runs the relational enrichment two job files describe;
``enrich`` runs a month enrichment straight from compressed text files and
writes TSV (row text for the relational policy).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from clickweave.layout import LOOKUPS, MONTH, TimeRange
from clickweave.operators.enrich import (
    KEEP_MISSING,
    KEEP_MISSING_ALL_MATCHES,
    KEEP_MISSING_LENIENT,
    RELATIONAL,
    VALID_ONLY,
)
from clickweave.plans.jobs import enrich_month, write_row_text, write_tsv_and_reload
from clickweave.session import delete_stored
from clickweave.sources.lines import scan_export_files, scan_text_files


def _jobs() -> dict:
    from clickweave.plans import warehouse

    return {
        name: fn
        for name, fn in inspect.getmembers(warehouse, inspect.isfunction)
        if fn.__module__ == warehouse.__name__ and not name.startswith("_")
    }


POLICIES = {
    "keep_missing": KEEP_MISSING,
    "valid_only": VALID_ONLY,
    "relational": RELATIONAL,
    "keep_missing_all_matches": KEEP_MISSING_ALL_MATCHES,
    "keep_missing_lenient": KEEP_MISSING_LENIENT,
}


def enrich_text_files(spark: SparkSession, args: argparse.Namespace):
    """The month enrichment over text click files and text exports, written to ``args.output``."""
    clicks = scan_text_files(spark, args.clicks, args.glob)
    exports = {lk.export: scan_export_files(spark, getattr(args, lk.lookup)) for lk in LOOKUPS}
    df = enrich_month(clicks, exports, POLICIES[args.policy], TimeRange(args.start, args.end))
    if args.policy == "relational":
        return write_row_text(df, args.output)
    return write_tsv_and_reload(df, args.output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and reports")
    run = sub.add_parser("run", help="run one job or report")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the parquet line tables")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    files = sub.add_parser("job-files", help="run the job two plain-text job files describe")
    files.add_argument("--path-file", required=True)
    files.add_argument("--schema-file", required=True)
    files.add_argument("--tables", required=True)
    files.add_argument("--output-root", required=True)
    files.add_argument("--text", action="store_true", help="sources are text files under --tables")
    enrich_cmd = sub.add_parser("enrich", help="enrich a month of click files from text lookup exports")
    enrich_cmd.add_argument("--clicks", required=True, help="root folder of the click files")
    enrich_cmd.add_argument("--glob", required=True, help="file glob under the root, e.g. 2014/06/*.gz")
    for lk in LOOKUPS:
        enrich_cmd.add_argument(f"--{lk.lookup.replace('_', '-')}", required=True, help=f"{lk.lookup} export file(s)")
    enrich_cmd.add_argument("--policy", choices=sorted(POLICIES), default="keep_missing")
    enrich_cmd.add_argument(
        "--start", type=dt.datetime.fromisoformat, default=MONTH.start, help="first event time kept, e.g. 2014-07-01"
    )
    enrich_cmd.add_argument(
        "--end", type=dt.datetime.fromisoformat, default=MONTH.end, help="event time from which clicks are left out"
    )
    enrich_cmd.add_argument("--output", required=True, help="output folder; must not exist")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName(f"clickweave {args.command}").getOrCreate()
    if args.command == "enrich":
        df = enrich_text_files(spark, args)
    elif args.command == "run":
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        df = jobs[args.name](spark, args.tables)
    else:
        from clickweave.plans.manifest_job import run_job_files

        df = run_job_files(
            spark, args.path_file, args.schema_file, args.tables, args.output_root, sources_as_text=args.text
        )
    print(f"rows: {df.count()}")
    if getattr(args, "show", 0):
        df.show(args.show, truncate=False)
    delete_stored(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
