"""End-to-end enrichment jobs over DataFrames of raw lines.

Each job is one lazy plan: scan, split once, filter, look up, render.  The
runners add the write, which is the only action, and fail when the output
folder exists.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.cleaning import int_status
from clickweave.layout import CLICK_COLUMNS, ENRICHED_COLUMNS, LOOKUP_BY_NAME, LOOKUPS, MONTH, TimeRange
from clickweave.operators.clicks import accepted_click_fields
from clickweave.operators.devices import erase_devices
from clickweave.operators.enrich import (
    KEEP_MISSING,
    KEEP_MISSING_LENIENT,
    EnrichOptions,
    broadcast_limit,
    enrich,
    measure_lookups,
)
from clickweave.operators.lookups import dedup_dimension
from clickweave.session import matching_paths, path_exists, store
from clickweave.sinks.text import (
    read_lines_if_any,
    read_tsv,
    row_text_lines,
    tsv_line,
    tsv_lines,
    write_click_files,
    write_lines,
)
from clickweave.sources.dimensions import load_dimension, load_lookup, load_lookups
from clickweave.sources.lines import scan_export_files, scan_text_files


def enrich_month(
    click_lines: DataFrame,
    exports: Mapping[str, DataFrame],
    options: EnrichOptions = KEEP_MISSING,
    time_range: TimeRange = MONTH,
) -> DataFrame:
    """Accepted clicks of ``click_lines`` with the six lookup names, 18 columns.

    ``click_lines`` is ``file_name, line`` (already restricted to the month
    folder); ``exports`` maps export table names to ``line_no, line``.
    """
    clicks = accepted_click_fields(click_lines, time_range).select(*CLICK_COLUMNS)
    return enrich(clicks, load_lookups(exports), options)


def load_export_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``lookup, id, name``: the current name of every lookup ID, from export text files.

    ``paths`` maps each export's name to its file, folder or glob.  Of several
    lines with one ID the last in the file counts.
    """
    exports = {lk.export: scan_export_files(spark, paths[lk.export]) for lk in LOOKUPS}
    return dedup_dimension(load_dimension(exports)).select("lookup", "id", "name")


def erase_from_log(lines: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Write the log without the requested devices to ``output``, as gzip files of the same names, and read it.

    ``output`` must not exist yet.  See :func:`clickweave.operators.devices.erase_devices`.
    """
    spark = lines.sparkSession
    if path_exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    write_click_files(erase_devices(lines, requests), output)
    if not matching_paths(spark, f"{output}/*/*/*"):
        return spark.createDataFrame([], "file_name string, line string")
    return scan_text_files(spark, output, "*/*/*", line_end="\n")


def write_tsv_and_reload(df: DataFrame, output: str, columns: tuple[str, ...] = ENRICHED_COLUMNS) -> DataFrame:
    """Write ``df`` as TSV to ``output`` and return the rows read back from it.

    Values never hold tabs or line feeds (they come from tab-split lines), so
    the round trip is exact: the marker stands for NULL, empty stays empty.
    """
    write_lines(tsv_lines(df, columns), output)
    return read_tsv(df.sparkSession, output, columns)


def write_row_text(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as bracketed row text to ``output``; return its rows.

    Row text cannot be parsed back (values may hold commas), so the rows are
    stored as parquet in the shared folder first and both the text and the
    result come from that one computation.
    """
    if path_exists(df.sparkSession, output):
        raise FileExistsError(f"{output} exists already")
    stored = store(df, "row-text-rows")
    write_lines(row_text_lines(stored), output)
    return stored


def malformed_key(columns: list[str]) -> Column:
    """True when any listed key column is neither the marker nor a strict integer."""
    bad = F.lit(False)
    for c in columns:
        bad = bad | (int_status(F.col(c)) == F.lit("malformed"))
    return bad


def enrich_month_with_quarantine(
    click_lines: DataFrame,
    exports: Mapping[str, DataFrame],
    output: str,
    time_range: TimeRange = MONTH,
) -> tuple[DataFrame, DataFrame]:
    """Enrich the month, routing clicks with a malformed key to a quarantine, in one pass.

    Such clicks go through the joins with the bad key unmatched, carrying
    their raw line (only they carry it), and one partitioned text write puts
    the enriched TSV under ``output/kind=enriched`` and the quarantined raw
    lines, reusable as input once fixed, under ``output/kind=quarantine``.
    Returns the enriched rows and the quarantined lines as stored.
    """
    fields = accepted_click_fields(click_lines, time_range, keep_line=True)
    bad = malformed_key([lk.key_column for lk in LOOKUPS])
    facts = fields.select(*CLICK_COLUMNS, F.when(bad, F.col("line")).alias("quarantine_line"))
    options = replace(KEEP_MISSING_LENIENT, malformed="unmatched")
    columns = ENRICHED_COLUMNS + ("quarantine_line",)
    enriched = enrich(facts, load_lookups(exports), options, output_columns=columns)
    held = F.col("quarantine_line").isNotNull()
    out = enriched.select(
        F.when(held, F.lit("quarantine")).otherwise(F.lit("enriched")).alias("kind"),
        F.when(held, F.col("quarantine_line")).otherwise(tsv_line(ENRICHED_COLUMNS)).alias("line"),
    )
    out.write.mode("errorifexists").partitionBy("kind").option("lineSep", "\n").text(output)
    spark = click_lines.sparkSession
    enriched_dir = f"{output}/kind=enriched"
    if path_exists(spark, enriched_dir):
        rows = read_tsv(spark, enriched_dir, ENRICHED_COLUMNS)
    else:
        rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in ENRICHED_COLUMNS))
    return rows, read_lines_if_any(spark, f"{output}/kind=quarantine")


def pair_join(
    publisher_export: DataFrame, campaign_export: DataFrame, strategy: str = "auto", limit: int | None = None
) -> DataFrame:
    """Every publisher line left-joined to campaign lines with the same numeric ID.

    The two IDs are separate numbering schemes matched by value only; repeated
    IDs on either side multiply rows.  Names stay raw (the marker as text) in
    ``*_raw`` columns for rendering as pair text.
    """
    pubs = _with_raw_name(load_lookup(publisher_export, LOOKUP_BY_NAME["publishers"]), "publisher")
    camps = _with_raw_name(load_lookup(campaign_export, LOOKUP_BY_NAME["campaigns"]), "campaign")
    if strategy == "auto":
        size = measure_lookups({"campaigns": camps.select(F.col("campaign_name_raw").alias("name"))})["campaigns"]
        lim = limit if limit is not None else broadcast_limit(pubs.sparkSession, EnrichOptions())
        strategy = "broadcast" if size <= lim else "merge"
    camps = F.broadcast(camps) if strategy == "broadcast" else camps.hint(strategy)
    return pubs.join(camps, pubs["publisher_id"] == camps["campaign_id"], "left").select(
        "publisher_id", "publisher_name", "campaign_id", "campaign_name", "publisher_name_raw", "campaign_name_raw"
    )


def _with_raw_name(lookup: DataFrame, prefix: str) -> DataFrame:
    return lookup.select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("name").alias(f"{prefix}_name"),
        F.coalesce(F.col("name"), F.lit("\\N")).alias(f"{prefix}_name_raw"),
    )
