"""The month jobs and reports over a folder of raw line tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(see ``LineTables``) and returns a DataFrame.  Jobs whose purpose is a
written output write it to a fresh folder under the shared checkpoint
folder and return the rows as stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.cleaning import int_status, int_value, lenient_timestamp, null_marker, unwrap
from clickweave.functions.legacy_dates import legacy_lenient_timestamp
from clickweave.layout import (
    CLICK_COLUMNS,
    CLICK_FIELDS,
    CLICK_WIDTH,
    EVENT_TIME_POS,
    LOOKUP_BY_NAME,
    LOOKUPS,
    MONTH_GLOB,
    TimeRange,
)
from clickweave.operators import devices, quality, reports
from clickweave.operators.bucketed import bucketed_left_join
from clickweave.operators.clicks import (
    accepted_click_fields,
    click_times,
    filter_time_range as _filter_time_range,
    filter_valid_keys as _filter_valid_keys,
    parse_click_lines as _parse_click_lines,
    reject_click_lines as _reject_click_lines,
    valid_keys,
)
from clickweave.operators.enrich import (
    KEEP_MISSING,
    KEEP_MISSING_ALL_MATCHES,
    KEEP_MISSING_LENIENT,
    RELATIONAL,
    VALID_ONLY,
    EnrichOptions,
    enrich,
)
from clickweave.operators.lookups import dedup_dimension as _dedup_dimension
from clickweave.operators.lookups import duplicate_lookup_ids as _duplicate_lookup_ids
from clickweave.operators.upsert import apply_batch
from clickweave.plans.jobs import (
    enrich_month,
    enrich_month_with_quarantine,
    pair_join,
    write_row_text,
    write_tsv_and_reload,
)
from clickweave.plans.manifest_job import enrich_declared, resolve_job
from clickweave.plans.tables import CLICK_SCHEMA, LineTables
from clickweave.session import fresh_dir, store
from clickweave.sinks.text import pair_text_lines, read_lines, row_text_lines, tsv_lines, write_lines
from clickweave.sources import dimensions
from clickweave.sources.fields import field, scan_delimited as _scan_delimited, with_fields
from clickweave.sources.lines import matches_glob, scan_glob as _scan_glob, scan_line_table, scan_text as _scan_text
from clickweave.sources.manifest import apply_schema as _apply_schema, scan_manifest as _scan_manifest

# The file read by the single-file scan.
DEFAULT_CLICK_FILE = "2014/06/clk-000-0000.gz"


def _month(spark: SparkSession, tables_dir: str) -> tuple[LineTables, DataFrame]:
    t = LineTables(tables_dir)
    return t, t.clicks(spark, MONTH_GLOB)


def _dimension(spark: SparkSession, t: LineTables) -> DataFrame:
    return dimensions.load_dimension(t.exports(spark))


# -- enrichment jobs ---------------------------------------------------------


def enrich_keep_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every June 2014 click of the month folder, keeping missing keys.

    One output row per accepted click; a missing or unmatched key gives a
    NULL name; a key that is neither the marker nor an integer fails the
    job.  Lookups are broadcast when their measured size allows.  Written as
    TSV, then returned as stored.
    """
    t, lines = _month(spark, tables_dir)
    df = enrich_month(lines, t.exports(spark), KEEP_MISSING)
    return write_tsv_and_reload(df, fresh_dir(spark, "enrich_keep_missing"))


def enrich_valid_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the June 2014 clicks whose six keys are all strict integers, one name per ID."""
    t, lines = _month(spark, tables_dir)
    df = enrich_month(lines, t.exports(spark), VALID_ONLY)
    return write_tsv_and_reload(df, fresh_dir(spark, "enrich_valid_only"))


def enrich_relational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-key June 2014 clicks joined to every matching lookup line; repeats multiply rows.

    Six left joins, each broadcast when the lookup's measured size allows
    and sort-merge otherwise; the output is written as bracketed row text.
    """
    t, lines = _month(spark, tables_dir)
    df = enrich_month(lines, t.exports(spark), RELATIONAL)
    return write_row_text(df, fresh_dir(spark, "enrich_relational"))


def enrich_keep_missing_all_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June 2014 clicks with missing keys kept, joined to every matching lookup line."""
    t, lines = _month(spark, tables_dir)
    df = enrich_month(lines, t.exports(spark), KEEP_MISSING_ALL_MATCHES)
    return write_tsv_and_reload(df, fresh_dir(spark, "enrich_keep_missing_all_matches"))


def enrich_keep_missing_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the flagship, but clicks with a malformed key are quarantined instead of failing the job.

    One pass writes the enriched TSV and the quarantined raw lines side by
    side (see ``enrich_month_with_quarantine``); the enriched rows are
    returned as stored.
    """
    t, lines = _month(spark, tables_dir)
    rows, _ = enrich_month_with_quarantine(lines, t.exports(spark), fresh_dir(spark, "enrich_keep_missing_lenient"))
    return rows


def enrich_month_range(
    spark: SparkSession,
    tables_dir: str,
    file_glob: str = "2014/07/*.gz",
    time_range: TimeRange = TimeRange(dt.datetime(2014, 7, 1), dt.datetime(2014, 8, 1)),
    drop_malformed: bool = False,
) -> DataFrame:
    """The flagship enrichment for any month folder and time range, July 2014 by default.

    A click whose key is neither the marker nor an integer fails the job, or
    is left out with ``drop_malformed``.  Written as TSV, then returned as stored.
    """
    t = LineTables(tables_dir)
    options = KEEP_MISSING_LENIENT if drop_malformed else KEEP_MISSING
    df = enrich_month(t.clicks(spark, file_glob), t.exports(spark), options, time_range)
    return write_tsv_and_reload(df, fresh_dir(spark, "enrich_month_range"))


def compare_enrichments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the flagship and the relational enrichment hold a different number of times.

    The month's clicks are parsed and stored once for both.
    """
    t, lines = _month(spark, tables_dir)
    clicks = store(accepted_click_fields(lines).select(*CLICK_COLUMNS), "accepted-clicks")
    lookups = dimensions.load_lookups(t.exports(spark))
    flagship, relational = (enrich(clicks, lookups, options) for options in (KEEP_MISSING, RELATIONAL))
    return reports.compare_rows(flagship, relational, "keep_missing_copies", "relational_copies")


def enrich_from_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the relational enrichment as declared by the job files in ``job_manifest``.

    Sources are the tables the path file names, typed by the schema file;
    the row text goes to the path file's output folder, taken relative to a
    fresh run folder.
    """
    t = LineTables(tables_dir)
    plan = resolve_job(t.manifest(spark))

    def open_lines(source: str, glob: str | None) -> DataFrame:
        if glob is None:
            return t.export(spark, source)
        return scan_line_table(spark, t.path(source), glob, schema=CLICK_SCHEMA)

    df = enrich_declared(spark, plan, open_lines)
    return write_row_text(df, f"{fresh_dir(spark, 'enrich_from_manifest')}/{plan.output}")


def join_dimension_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every publisher line left-joined to campaign lines with the same numeric ID, also written as text."""
    ex = LineTables(tables_dir).exports(spark)
    return _write_pairs(pair_join(ex["publisher_export"], ex["campaign_export"]), fresh_dir(spark, "dimension_pairs"))


def _write_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Write one line of tuple text per pair to ``path`` and return the pairs' four columns."""
    write_lines(pair_text_lines(pairs, "publisher_id", "publisher_name_raw", "campaign_id", "campaign_name_raw"), path)
    return pairs.select("publisher_id", "publisher_name", "campaign_id", "campaign_name")


def join_broadcast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign name of every accepted June 2014 click, one name per campaign ID.

    The campaign lookup is broadcast when its measured size allows, else
    shuffled; either way each click yields exactly one row.
    """
    t, lines = _month(spark, tables_dir)
    clicks = accepted_click_fields(lines).select(*CLICK_COLUMNS)
    campaigns = LOOKUP_BY_NAME["campaigns"]
    lookups = {"campaigns": dimensions.load_lookup(t.exports(spark)["campaign_export"], campaigns)}
    return enrich(clicks, lookups, KEEP_MISSING, (campaigns,), ("site_id", "campaign_id", "campaign_name"))


def join_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign names of valid-key June 2014 clicks over tables bucketed on the campaign key.

    Both sides are stored bucketed and sorted on the integer campaign key
    with equal bucket counts, then merged bucket by bucket without a shuffle.
    """
    t, lines = _month(spark, tables_dir)
    clicks = accepted_click_fields(lines)
    clicks = clicks.where(valid_keys([lk.key_column for lk in LOOKUPS])).select(
        "site_id", "campaign_id", int_value(F.col("campaign_id")).alias("campaign_key")
    )
    campaigns = dimensions.load_lookup(t.exports(spark)["campaign_export"], LOOKUP_BY_NAME["campaigns"]).select(
        F.col("id").alias("campaign_key"), F.col("name").alias("campaign_name")
    )
    joined = bucketed_left_join(spark, clicks, campaigns, "campaign_key", fresh_dir(spark, "join_bucketed"))
    return joined.select(
        F.nullif("site_id", F.lit("\\N")).alias("site_id"), "campaign_id", "campaign_name"
    )


# -- lookups -----------------------------------------------------------------


def load_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lookup, line_no, id, name`` of every export line that passes its guards."""
    return _dimension(spark, LineTables(tables_dir))


def dedup_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lookup ID: the name from its last export line."""
    return _dedup_dimension(_dimension(spark, LineTables(tables_dir)))


def duplicate_lookup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup IDs on two or more loaded lines, with counts and first and last names."""
    return _duplicate_lookup_ids(_dimension(spark, LineTables(tables_dir)))


def lookup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that fail their lookup's row guards, with the reason."""
    return dimensions.lookup_rejects(LineTables(tables_dir).exports(spark))


def clean_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 0 of every export line with its wrapping characters removed blindly."""
    return dimensions.unwrapped_ids(LineTables(tables_dir).exports(spark))


def upsert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ID-to-name tables, kept by merging the guarded export lines range by range.

    The second range arrives twice, as it does when a delivery is repeated.
    """
    lines = _dimension(spark, LineTables(tables_dir))
    table = fresh_dir(spark, "upsert_dimension")
    middle = (lines.agg(F.max("line_no")).first()[0] or 0) // 2
    earlier, later = lines.where(F.col("line_no") <= middle), lines.where(F.col("line_no") > middle)
    for version, batch in enumerate([earlier, later, later], start=1):
        current = apply_batch(spark, table, version, batch)
    return current


# -- click lines -------------------------------------------------------------


def scan_text(spark: SparkSession, tables_dir: str, file_name: str = DEFAULT_CLICK_FILE) -> DataFrame:
    """The raw lines of one click file, as read."""
    return _scan_text(LineTables(tables_dir).clicks(spark), file_name)


def scan_glob(spark: SparkSession, tables_dir: str, file_glob: str = MONTH_GLOB) -> DataFrame:
    """Every line of the click files matching a glob (the June 2014 folder by default)."""
    return _scan_glob(LineTables(tables_dir).clicks(spark), file_glob)


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click line split into its tab-separated fields."""
    return _scan_delimited(LineTables(tables_dir).clicks(spark))


def parse_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks of every folder, written as a parquet table and returned as stored."""
    df = _parse_click_lines(LineTables(tables_dir).clicks(spark))
    out = fresh_dir(spark, "parse_click_lines")
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reject_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-folder lines the enrichment does not accept, quarantined with the reason."""
    _, lines = _month(spark, tables_dir)
    out = fresh_dir(spark, "reject_click_lines")
    _reject_click_lines(lines).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-folder click lines whose event time falls in June 2014."""
    _, lines = _month(spark, tables_dir)
    return _filter_time_range(lines)


def filter_valid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June 2014 click lines whose six join keys are all strict integers."""
    _, lines = _month(spark, tables_dir)
    return _filter_valid_keys(lines)


def _distinct_fields(spark: SparkSession, tables_dir: str, positions: list[int]) -> DataFrame:
    lines = LineTables(tables_dir).clicks(spark)
    df = with_fields(lines.select("line")).where(F.size("fields") == CLICK_WIDTH)
    raws = F.array(*[field("fields", p) for p in positions])
    return df.select(F.explode(raws).alias("raw")).distinct()


def clean_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text of the click log with its lenient timestamp."""
    raws = _distinct_fields(spark, tables_dir, [EVENT_TIME_POS])
    return raws.select("raw", lenient_timestamp(unwrap(F.col("raw"))).alias("event_time"))


def clean_timestamps_jvm_compatible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text read by the rules of the legacy lenient date parser.

    Besides the standard layout this accepts blanks before a number, signed
    numbers and digits of any script, as that parser did.
    """
    raws = _distinct_fields(spark, tables_dir, [EVENT_TIME_POS])
    return raws.select("raw", legacy_lenient_timestamp(unwrap(F.col("raw"))).alias("event_time"))


def clean_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct key text of the click log, classified and converted by strict integer rules."""
    raws = _distinct_fields(spark, tables_dir, [lk.key_pos for lk in LOOKUPS])
    return raws.select("raw", int_status("raw").alias("status"), int_value("raw").alias("value"))


def month_folder_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month folder, readable clicks before, inside and after June 2014."""
    return quality.month_folder_profile(click_times(LineTables(tables_dir).clicks(spark)))


def repeated_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines that occur more than once in the log."""
    return quality.repeated_click_lines(LineTables(tables_dir).clicks(spark))


# -- campaign and device reports ----------------------------------------------


def campaign_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, unique clicks and devices per campaign and publisher, with campaign and day totals."""
    t = LineTables(tables_dir)
    lookups = dimensions.load_lookups(t.exports(spark))
    return reports.campaign_daily_report(t.clicks(spark), lookups["campaigns"], lookups["publishers"])


def device_last_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's last click with its campaign and publisher, to credit an install to an ad."""
    t = LineTables(tables_dir)
    layouts = LOOKUP_BY_NAME["campaigns"], LOOKUP_BY_NAME["publishers"]
    return reports.device_last_click(t.clicks(spark), dimensions.load_lookups(t.exports(spark)), layouts)


def publisher_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices each two publishers share, over the clicks of all folders."""
    t = LineTables(tables_dir)
    layout = LOOKUP_BY_NAME["publishers"]
    publishers = dimensions.load_lookup(t.export(spark, layout.export), layout)
    return devices.publisher_audience_overlap(t.clicks(spark), publishers)


# -- match reports -----------------------------------------------------------


def _accepted_raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t, lines = _month(spark, tables_dir)
    return accepted_click_fields(lines).select(*CLICK_COLUMNS), _dimension(spark, t)


def match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup, accepted June 2014 clicks whose key is missing, matched or unmatched."""
    return quality.match_rate(*_accepted_raw(spark, tables_dir))


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup, integer key values of accepted clicks that no lookup row carries."""
    return quality.unmatched_keys(*_accepted_raw(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup, key values carried by at least 1% of accepted June 2014 clicks."""
    clicks, _ = _accepted_raw(spark, tables_dir)
    return quality.hot_keys(clicks)


def approx_distinct_unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup, a sketch estimate of the distinct unmatched key values."""
    return quality.approx_distinct_unmatched_keys(*_accepted_raw(spark, tables_dir))


def estimate_match_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup, the matched share estimated from a random sample of accepted clicks."""
    t, lines = _month(spark, tables_dir)
    return quality.estimate_match_share(
        lines, _dimension(spark, t), parse=lambda drawn: accepted_click_fields(drawn).select(*CLICK_COLUMNS)
    )


# -- job files ---------------------------------------------------------------


def scan_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job files resolved to one entry per source."""
    return _scan_manifest(LineTables(tables_dir).manifest(spark))


def apply_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared NAME:TYPE tokens as column names and Spark types."""
    return _apply_schema(LineTables(tables_dir).manifest(spark))


# -- sinks -------------------------------------------------------------------


def sink_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship enrichment written as TSV text; returns the written lines."""
    t, lines = _month(spark, tables_dir)
    out = fresh_dir(spark, "sink_tsv")
    write_lines(tsv_lines(enrich_month(lines, t.exports(spark), KEEP_MISSING)), out)
    return read_lines(spark, out)


def sink_row_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational enrichment written as bracketed row text; returns the written lines."""
    t, lines = _month(spark, tables_dir)
    out = fresh_dir(spark, "sink_row_text")
    write_lines(row_text_lines(enrich_month(lines, t.exports(spark), RELATIONAL)), out)
    return read_lines(spark, out)


def sink_pair_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publisher-campaign pair join written as nested tuple text; returns the written lines."""
    ex = LineTables(tables_dir).exports(spark)
    out = fresh_dir(spark, "sink_pair_text")
    pairs = pair_join(ex["publisher_export"], ex["campaign_export"])
    write_lines(
        pair_text_lines(pairs, "publisher_id", "publisher_name_raw", "campaign_id", "campaign_name_raw"), out
    )
    return read_lines(spark, out)



# -- single operators ---------------------------------------------------------


def filter_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click lines of every folder with exactly 155 fields, trailing empty fields not counted."""
    lines = LineTables(tables_dir).clicks(spark)
    df = with_fields(lines).where(F.size("fields") == CLICK_WIDTH)
    return df.select("file_name", "line")


def filter_id_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign export lines whose ID field has two or more characters, at any width."""
    export = LineTables(tables_dir).export(spark, LOOKUP_BY_NAME["campaigns"].export)
    raw_id = F.substring_index(F.rtrim(F.col("line"), F.lit("\t")), "\t", 1)
    return export.where(F.char_length(raw_id) >= 2).select("line_no", "line")


def project_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen job fields of accepted June 2014 clicks by position, exactly as written."""
    _, lines = _month(spark, tables_dir)
    df = accepted_click_fields(lines)
    return df.select(*[F.col(name).alias(f"f{pos}") for name, pos, _ in CLICK_FIELDS])


def project_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same fields bound to the export's column names, the missing marker as NULL."""
    _, lines = _month(spark, tables_dir)
    df = accepted_click_fields(lines)
    return df.select(*[null_marker(name).alias(export_name) for name, _, export_name in CLICK_FIELDS])


def project_qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-key June 2014 clicks with campaign and publisher names picked by qualified column.

    Both lookups name their columns ``id`` and ``name``; their aliases tell them
    apart after the joins.  Every matching line joins, so repeated IDs multiply
    rows.  The joins are those of the enrichment: broadcast when the measured
    size allows, else shuffled with hot keys split.
    """
    t, lines = _month(spark, tables_dir)
    clicks = accepted_click_fields(lines).where(valid_keys([lk.key_column for lk in LOOKUPS])).select(*CLICK_COLUMNS)
    layouts = LOOKUP_BY_NAME["campaigns"], LOOKUP_BY_NAME["publishers"]
    lookups = {lk.lookup: dimensions.load_lookup(t.export(spark, lk.export), lk) for lk in layouts}
    columns = ("site_id", "campaign_id", "campaign_name", "publisher_id", "publisher_name")
    return enrich(clicks, lookups, RELATIONAL, layouts, columns)


def _campaign_join(spark: SparkSession, tables_dir: str, options: EnrichOptions) -> DataFrame:
    t, lines = _month(spark, tables_dir)
    clicks = accepted_click_fields(lines).select(*CLICK_COLUMNS)
    campaigns = LOOKUP_BY_NAME["campaigns"]
    lookups = {"campaigns": dimensions.load_lookup(t.export(spark, campaigns.export), campaigns)}
    return enrich(clicks, lookups, options, (campaigns,), ("site_id", "campaign_id", "campaign_name"))


def join_shuffle_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted June 2014 clicks left-joined to every campaign line by a sort-merge join.

    Both sides shuffle on the key (hot keys salted); a repeated campaign ID
    multiplies rows and a click without a match keeps one row.
    """
    return _campaign_join(spark, tables_dir, replace(KEEP_MISSING, strategy="merge", duplicates="all"))


def join_text_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted June 2014 clicks matched to campaign IDs by the integer value of the key text.

    ``campaign_id`` stays as written (``001005``), ``campaign_key`` is its value.
    """
    df = _campaign_join(spark, tables_dir, KEEP_MISSING)
    return df.select("site_id", "campaign_id", int_value("campaign_id").alias("campaign_key"), "campaign_name")


def join_star_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship rows from six broadcast lookups in one pass, the clicks never shuffled.

    Each lookup is measured first; one that outgrows the broadcast limit is
    shuffled instead, with the same rows.
    """
    t, lines = _month(spark, tables_dir)
    return enrich_month(lines, t.exports(spark), KEEP_MISSING)


def join_star_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship rows from six chained sort-merge joins, hot keys salted."""
    t, lines = _month(spark, tables_dir)
    return enrich_month(lines, t.exports(spark), replace(KEEP_MISSING, strategy="merge"))


def clean_null_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each named click field of 155-field lines: how many hold the marker, nothing or a value."""
    lines = LineTables(tables_dir).clicks(spark)
    df = with_fields(lines).where(F.size("fields") == CLICK_WIDTH)
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), field("fields", pos).alias("v")) for name, pos, _ in CLICK_FIELDS])
    v = F.col("v")
    return (
        df.select(F.inline(pairs))
        .groupBy("field")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(v == F.lit("\\N")).alias("missing"),
            F.count_if(v == F.lit("")).alias("empty"),
            F.count_if((v != F.lit("\\N")) & (v != F.lit(""))).alias("present"),
        )
    )


# -- late-filed clicks ---------------------------------------------------------


def _late_filed(spark: SparkSession, tables_dir: str) -> tuple[LineTables, DataFrame]:
    t = LineTables(tables_dir)
    lines = t.clicks(spark).where(~matches_glob(F.col("file_name"), MONTH_GLOB))
    return t, accepted_click_fields(lines, keep_line=True, strict_time=False)


def late_filed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June 2014 clicks filed under another month folder, which the month job never reads.

    Lines of every other folder with 155 fields and a readable event time in
    the month; an unreadable time there drops the line instead of failing.
    """
    _, df = _late_filed(spark, tables_dir)
    return df.select("file_name", "line", "event_time")


def enrich_late_filed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-filed June 2014 clicks enriched as the flagship enriches, ready for a backfill."""
    t, df = _late_filed(spark, tables_dir)
    return enrich(df.select(*CLICK_COLUMNS), dimensions.load_lookups(t.exports(spark)), KEEP_MISSING)
