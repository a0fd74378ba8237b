"""The relational enrichment driven by job files.

The path and schema files name the six lookup sources, the click source and
its file glob, the declared column names and types, and the output folder.
Sources are opened by name through a table resolver, typed by their
declared schemas, joined as in the relational job and written as row text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.layout import CLICK_COLUMNS, LOOKUPS, MONTH, TimeRange
from clickweave.operators.clicks import accepted_click_fields
from clickweave.operators.enrich import RELATIONAL, EnrichOptions, enrich
from clickweave.sources.dimensions import load_lookup
from clickweave.plans.jobs import write_row_text
from clickweave.plans.tables import CLICK_SCHEMA, LineTables
from clickweave.session import path_exists
from clickweave.sources.lines import glob_prefix, scan_export_files, scan_line_table, scan_text_files
from clickweave.sources.manifest import (
    PATH_FILE,
    ROLE_CLICKS,
    SCHEMA_FILE,
    apply_schema,
    read_job_file,
    scan_manifest,
)


@dataclass(frozen=True)
class JobPlan:
    """A resolved job: sources by role, the declared schema of each entry and the path file's lines."""

    lines: tuple[str, ...]
    lookups: tuple[str, ...]
    click_source: str
    click_glob: str
    output: str
    schemas: dict[int, tuple[tuple[str, str], ...]]


def resolve_job(manifest: DataFrame) -> JobPlan:
    """Read the (few) resolved job-file entries and check that every one is present."""
    entries = {r["entry"]: r for r in scan_manifest(manifest).collect()}
    lines = {r["line_no"]: r["line"] for r in manifest.where(F.col("file_name") == PATH_FILE).collect()}
    for entry in range(1, 9):
        if not lines.get(entry):
            raise ValueError(f"job file {PATH_FILE} has no usable line {entry}")
    for entry in range(1, 8):
        if entries[entry]["schema_spec"] is None:
            raise ValueError(f"job file {SCHEMA_FILE} has no line {entry}")
    clicks = entries[7]
    if clicks["role"] != ROLE_CLICKS or not clicks["file_glob"]:
        raise ValueError(f"job file {PATH_FILE} line 7 must be a table and a file glob, got {clicks['source']!r}")
    schemas: dict[int, list[tuple[str, str]]] = {}
    for r in apply_schema(manifest).orderBy("entry", "position").collect():
        schemas.setdefault(r["entry"], []).append((r["column_name"], r["data_type"]))
    return JobPlan(
        lines=tuple(lines[k] for k in range(1, 9)),
        lookups=tuple(entries[k]["source"] for k in range(1, 7)),
        click_source=clicks["source"],
        click_glob=clicks["file_glob"],
        output=entries[8]["source"],
        schemas={k: tuple(v) for k, v in schemas.items()},
    )


def _declare(df: DataFrame, columns: tuple[str, ...], declared: tuple[tuple[str, str], ...], what: str) -> DataFrame:
    if len(declared) != len(columns):
        raise ValueError(f"{what}: {len(declared)} declared columns for {len(columns)} fields")
    return df.select(
        *[F.col(c).cast(t).alias(n) for c, (n, t) in zip(columns, declared)],
        *[c for c in df.columns if c not in columns],
    )


def declared_sources(
    spark: SparkSession,
    plan: JobPlan,
    open_lines: Callable[[str, str | None], DataFrame],
    time_range: TimeRange = MONTH,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The lookups and accepted clicks under their declared names and types.

    ``open_lines(source, glob)`` returns the raw lines of a named source:
    ``line_no, line`` for a lookup, ``file_name, line`` for clicks.
    """
    lookups = {}
    for k, (layout, source) in enumerate(zip(LOOKUPS, plan.lookups), start=1):
        loaded = load_lookup(open_lines(source, None), layout)
        lookups[layout.lookup] = _declare(loaded, ("id", "name"), plan.schemas.get(k, ()), f"{SCHEMA_FILE} line {k}")
    clicks = accepted_click_fields(open_lines(plan.click_source, plan.click_glob), time_range).select(*CLICK_COLUMNS)
    # Keys and payload stay as written under any declared type: the joins read the keys themselves.
    as_text = tuple((name, "string") for name, _ in plan.schemas.get(7, ()))
    clicks = _declare(clicks, CLICK_COLUMNS, as_text, f"{SCHEMA_FILE} line 7")
    return lookups, clicks


def enrich_declared(
    spark: SparkSession,
    plan: JobPlan,
    open_lines: Callable[[str, str | None], DataFrame],
    options: EnrichOptions = RELATIONAL,
    time_range: TimeRange = MONTH,
) -> DataFrame:
    """The relational enrichment over the declared sources, 18 columns.

    Declared names label the columns; the join reads them by position, so
    the rows do not depend on the names chosen.
    """
    lookups, clicks = declared_sources(spark, plan, open_lines, time_range)
    positional = {}
    for name, df in lookups.items():
        id_col, name_col = df.columns[0], df.columns[1]
        positional[name] = df.select(
            F.col(id_col).cast("int").alias("id"), F.col(name_col).cast("string").alias("name"), "line_no"
        )
    facts = clicks.select(*[F.col(c).cast("string").alias(n) for c, n in zip(clicks.columns, CLICK_COLUMNS)])
    return enrich(facts, positional, options)


def run_job_files(
    spark: SparkSession,
    path_file: str,
    schema_file: str,
    tables_root: str,
    output_root: str,
    options: EnrichOptions = RELATIONAL,
    *,
    sources_as_text: bool = False,
    time_range: TimeRange = MONTH,
) -> DataFrame:
    """Run the job two plain-text job files describe; return the rows written.

    Sources named in the path file are parquet line tables under
    ``tables_root``, or with ``sources_as_text`` text files there: each
    line a file, folder or glob.  Lines that are absolute paths or URIs
    (``s3a://logs/clicks/2014/06/*.gz``) always name text files, where they
    are.  The output folder (path-file line 8) is taken relative to
    ``output_root`` unless it is absolute, and must not exist yet.
    """
    for path in (path_file, schema_file):
        if not path_exists(spark, path):
            raise FileNotFoundError(f"job file {path} is missing")
    manifest = read_job_file(spark, path_file, PATH_FILE).unionByName(read_job_file(spark, schema_file, SCHEMA_FILE))
    plan = resolve_job(manifest)
    tables = LineTables(tables_root)

    def open_lines(line: str, glob: str | None) -> DataFrame:
        if sources_as_text or _is_absolute(line):
            path = _located(tables_root, line)
            if glob is None:
                return scan_export_files(spark, path)
            folder = glob_prefix(path).rpartition("/")[0]
            return scan_text_files(spark, folder, path[len(folder) + 1 :])
        source = line.partition("/")[0]
        if glob is None:
            return tables.export(spark, source)
        return scan_line_table(spark, tables.path(source), glob, schema=CLICK_SCHEMA)

    plan = replace(plan, lookups=plan.lines[:6], click_source=plan.lines[6])
    df = enrich_declared(spark, plan, open_lines, options, time_range)
    return write_row_text(df, _located(output_root, plan.output))


def _is_absolute(line: str) -> bool:
    return re.match(r"/|[A-Za-z][A-Za-z0-9+.-]*:/", line) is not None


def _located(root: str, line: str) -> str:
    return line if _is_absolute(line) else f"{root.rstrip('/')}/{line}"
