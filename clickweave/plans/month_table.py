"""A stored month of enriched clicks that follows renamed lookups and files that arrive late.

Rows are stored by day.  A refresh adds the clicks of files that the table does not
hold yet, gives every stored click its current names, and rewrites only the days on
which either changed something.  Names are compared once per ID that the stored clicks
use, so only renamed IDs are joined with whole clicks again.  A version lists the folder of each day, so days left
alone are shared with earlier versions, which stay readable::

    version-000002-<attempt>/rows/day=2014-06-05/part-*.parquet
    version-000002-<attempt>/days/part-*.parquet

The list is written last.  A version without a finished list doesn't exist, so a run
that broke off is repeated from the version before it, in a folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.cleaning import NULL_MARKER, int_value, null_marker
from clickweave.layout import CLICK_COLUMNS, ENRICHED_COLUMNS, LOOKUPS, MONTH, TimeRange
from clickweave.operators.clicks import accepted_click_fields
from clickweave.operators.enrich import KEEP_MISSING, EnrichOptions, enrich, size_checked
from clickweave.operators.lookups import dedup_dimension
from clickweave.session import matching_paths, store
from clickweave.sources.dimensions import load_dimension, load_lookups

# An enriched click, with the key that its own columns lack, its file and its day.
ROW_COLUMNS = (*ENRICHED_COLUMNS, "country_id", "file_name", "click_date")
_ROW_SCHEMA = ", ".join(f"{c} {'date' if c == 'click_date' else 'string'}" for c in ROW_COLUMNS)
_DAY_SCHEMA = "click_date date, clicks long, added long, renamed long, folder string"

# Bytes of a file name assumed when sizing a broadcast.
_NAME_BYTES = 256


def _days(spark: SparkSession, table_dir: str, version: int) -> DataFrame | None:
    """The day list of a finished version, one row per day."""
    found = matching_paths(spark, f"{table_dir}/version-{version:06d}-*/days/_SUCCESS")
    if not found:
        return None
    return spark.read.schema(_DAY_SCHEMA).parquet(f"{table_dir}/{min(found).split('/')[-3]}/days")


def read_month(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """The enriched clicks as of ``version``, with the file and day of each."""
    days = _days(spark, table_dir, version)
    if days is None:
        raise FileNotFoundError(f"{table_dir} has no finished version {version}")
    folders = [f"{table_dir}/{r.folder}" for r in days.collect()]
    if not folders:
        return spark.createDataFrame([], _ROW_SCHEMA)
    return spark.read.schema(_ROW_SCHEMA).parquet(*folders)


def renamed_ids(stored: DataFrame, exports: Mapping[str, DataFrame]) -> DataFrame:
    """``lookup, id, name`` of the IDs in stored clicks whose current name is another than the stored one.

    ``name`` is the missing-value marker where an ID has no name any more.
    """
    used = F.array(*[
        F.struct(F.lit(lk.lookup).alias("lookup"), int_value(lk.key_column).alias("id"), F.col(lk.name_column).alias("before"))
        for lk in LOOKUPS
    ])
    used = stored.select(F.inline(used)).where("id is not null").distinct()
    found = used.join(dedup_dimension(load_dimension(exports)), ["lookup", "id"], "left")
    found = found.where(~F.col("name").eqNullSafe(F.col("before")))
    return found.select("lookup", "id", F.coalesce("name", F.lit(NULL_MARKER)).alias("name")).distinct()


def refresh_month(
    spark: SparkSession,
    table_dir: str,
    version: int,
    lines: DataFrame,
    exports: Mapping[str, DataFrame],
    options: EnrichOptions = KEEP_MISSING,
    time_range: TimeRange = MONTH,
) -> DataFrame:
    """Store version ``version`` of the month; the first one is built from nothing.

    ``lines`` (``file_name, line``) may hold old files as well as new ones, each with
    all its lines; ``exports`` are the lookups' current exports.  Returns for each day
    in the table ``click_date``, ``clicks``, ``added`` (clicks of new files) and
    ``renamed`` (clicks already stored of which a name changed).  A version that is
    finished stays as it is, so a job can be run again.  A stored click has one name per
    ID, so ``options`` can't ask for all matches.
    """
    if options.duplicates != "last":
        raise ValueError("a stored month keeps one name per ID")
    report = ("click_date", "clicks", "added", "renamed")
    done = _days(spark, table_dir, version)
    if done is not None:
        return done.select(*report)
    lookups = load_lookups(exports)
    stored = read_month(spark, table_dir, version - 1) if version > 1 else spark.createDataFrame([], _ROW_SCHEMA)
    folders = {r.click_date: r.folder for r in _days(spark, table_dir, version - 1).collect()} if version > 1 else {}

    known = stored.select("file_name").distinct()
    clicks = accepted_click_fields(lines.join(size_checked(known, _NAME_BYTES), "file_name", "left_anti"), time_range)
    clicks = clicks.select(*CLICK_COLUMNS, "file_name", F.col("event_time").cast("date").alias("click_date"))
    added = store(enrich(clicks, lookups, options, output_columns=ROW_COLUMNS), "added-clicks")

    renamed = store(renamed_ids(stored, exports), "renamed-ids")
    renames = {lk.lookup: renamed.where(F.col("lookup") == lk.lookup).withColumn("line_no", F.lit(0)) for lk in LOOKUPS}
    before = {lk.name_column: f"before_{lk.name_column}" for lk in LOOKUPS}
    current = enrich(
        stored.withColumnsRenamed(before), renames, options, output_columns=(*ROW_COLUMNS, *before.values())
    )
    changed = reduce(lambda a, b: a | b, (F.col(new).isNotNull() for new in before))
    current = current.withColumn("renamed", changed).withColumns(
        {new: F.when(F.col(new).isNull(), F.col(old)).otherwise(null_marker(new)) for new, old in before.items()}
    )
    counts = current.groupBy("click_date").agg(F.count("*").alias("stored"), F.count_if("renamed").alias("renamed"))
    counts = counts.join(added.groupBy("click_date").agg(F.count("*").alias("added")), "click_date", "full").na.fill(0)
    days = counts.collect()  # one row per day of the month

    attempt = f"version-{version:06d}-{uuid.uuid4().hex}"
    touched = [r.click_date for r in days if r.added or r.renamed]
    if touched:
        rows = current.where(F.col("click_date").isin(touched)).select(*ROW_COLUMNS).unionByName(added)
        # Rebalancing gives each day few files, and large days several.
        rows = rows.withColumn("day", F.col("click_date").cast("string")).hint("rebalance", "day")
        rows.write.partitionBy("day").parquet(f"{table_dir}/{attempt}/rows")
        folders |= {day: f"{attempt}/rows/day={day}" for day in touched}
    listed = [(r.click_date, r.stored + r.added, r.added, r.renamed, folders[r.click_date]) for r in days]
    spark.createDataFrame(listed, _DAY_SCHEMA).coalesce(1).write.parquet(f"{table_dir}/{attempt}/days")
    return _days(spark, table_dir, version).select(*report)
