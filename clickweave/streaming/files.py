"""Streaming jobs over click files as they land in a folder.

Click files arrive whole in a watched folder (a glob such as
``/landing/2014/06/*``).  Each micro-batch handles its new files exactly as
the batch jobs handle lines.  Progress - which files were read and, for
aggregations, the running state - lives in the checkpoint folder, so a
stopped job resumes without losing or repeating a file.  The lookups are
static: they are loaded once and stored as parquet in the shared folder, so
each micro-batch reads the stored copy instead of re-reading and
re-splitting the exports.  Unless a number of files is given, a micro-batch
takes files of ``BATCH_BYTES`` and of several times the lookups' size, so its
files are read side by side and reading the lookups stays a small part.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.layout import CLICK_COLUMNS, LOOKUPS, MONTH, TimeRange
from clickweave.operators import quality
from clickweave.operators.clicks import accepted_click_fields
from clickweave.operators.enrich import KEEP_MISSING, EnrichOptions, enrich, measure_lookups, size_checked
from clickweave.session import path_exists, store
from clickweave.sinks.text import tsv_lines
from clickweave.sources.dimensions import load_dimension, load_lookups


# Bytes per stored (lookup, id) row assumed when sizing a broadcast.
_ID_ROW_BYTES = 64

# Bytes of files in a micro-batch, and how many times the lookups' bytes it holds at least.
BATCH_BYTES, BATCH_LOOKUPS = 1 << 30, 4


def stream_click_lines(
    spark: SparkSession, watched: str, *, max_files_per_trigger: int | None = None, lookup_bytes: int = 0
) -> DataFrame:
    """A streaming ``file_name, line`` table of the text files landing under ``watched``.

    A micro-batch takes ``max_files_per_trigger`` files, or else files by size (see the module docstring).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max(BATCH_BYTES, BATCH_LOOKUPS * lookup_bytes)))
    return reader.load(watched).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    return store(df, "stream-lookup")


def static_lookups(exports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Loaded lookups, stored once for use by every micro-batch."""
    return {name: _stored(df) for name, df in load_lookups(exports).items()}


def start_enrich_stream(
    spark: SparkSession,
    watched: str,
    exports: Mapping[str, DataFrame],
    output: str,
    checkpoint: str,
    *,
    options: EnrichOptions = KEEP_MISSING,
    time_range: TimeRange = MONTH,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Enrich clicks of files landing under ``watched``; append TSV lines to ``output``.

    The text file sink commits each batch's files in its own log, so with
    the checkpoint a restarted query neither loses nor repeats a file.  With
    ``available_now`` the query processes what has landed and stops;
    otherwise it keeps watching.
    """
    lookups = static_lookups(exports)
    size = sum(measure_lookups(lookups).values())
    lines = stream_click_lines(spark, watched, max_files_per_trigger=max_files_per_trigger, lookup_bytes=size)
    clicks = accepted_click_fields(lines, time_range).select(*CLICK_COLUMNS)
    enriched = enrich(clicks, lookups, options)
    writer = (
        tsv_lines(enriched)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .option("lineSep", "\n")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def _counts_to_rates(counts: DataFrame) -> DataFrame:
    clicks_n = F.coalesce(F.col("clicks"), F.lit(0)).cast("long")
    missing = F.coalesce(F.col("missing"), F.lit(0)).cast("long")
    matched = F.coalesce(F.col("matched"), F.lit(0)).cast("long")
    return counts.select(
        "lookup",
        clicks_n.alias("clicks"),
        missing.alias("missing"),
        matched.alias("matched"),
        (clicks_n - missing - matched).alias("unmatched"),
        F.try_divide(matched.cast("double"), F.nullif(clicks_n, F.lit(0)).cast("double")).alias("match_share"),
    )


def start_match_rate_stream(
    spark: SparkSession,
    watched: str,
    exports: Mapping[str, DataFrame],
    result: str,
    checkpoint: str,
    *,
    time_range: TimeRange = MONTH,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-lookup match counts of clicks in files landing under ``watched``.

    Each micro-batch counts its clicks per distinct key text first (partial
    in every task, so a hot key is one row per task), joins those few rows
    with the stored lookup IDs, and adds the per-lookup counts to the
    running totals of the previous batch.  The totals are kept under
    ``checkpoint/running`` in a folder named for the batch, so a batch that
    is run again after a failure starts from the same previous totals and
    counts no file twice; the file source's log in ``checkpoint`` makes sure
    no file is lost.  After every batch the table of counts and shares is
    written to ``result`` and ``result/_latest`` names the newest one.
    """
    ids = _stored(load_dimension(exports).select("lookup", F.col("id").alias("value")).distinct())
    # The IDs are broadcast only when their counted size fits the limit.
    hits = size_checked(ids.select("lookup", "value", F.lit(True).alias("hit")), _ID_ROW_BYTES)
    size = ids.count() * _ID_ROW_BYTES
    lines = stream_click_lines(spark, watched, max_files_per_trigger=max_files_per_trigger, lookup_bytes=size)
    clicks = accepted_click_fields(lines, time_range).select(*[lk.key_column for lk in LOOKUPS])
    running = f"{checkpoint.rstrip('/')}/running"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counted = quality.unpivot_keys(batch).groupBy("lookup", "raw").agg(F.count("*").alias("n"))
        status, value = quality._classify(F.col("raw"))
        keyed = counted.select("lookup", "n", status.alias("status"), value.alias("value"))
        per_lookup = (
            keyed.join(hits, ["lookup", "value"], "left")
            .groupBy("lookup")
            .agg(
                F.sum("n").alias("clicks"),
                F.sum(F.when(F.col("status") == "missing", F.col("n")).otherwise(0)).alias("missing"),
                F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("matched"),
            )
            .collect()
        )
        totals = {lk.lookup: [0, 0, 0] for lk in LOOKUPS}
        previous = f"{running}/batch={batch_id - 1:09d}"
        if batch_id > 0:
            if not path_exists(session, previous):
                raise RuntimeError(f"running totals of batch {batch_id - 1} are missing under {running}")
            for r in session.read.parquet(previous).collect():
                totals[r["lookup"]] = [r["clicks"], r["missing"], r["matched"]]
        for r in per_lookup:
            t = totals[r["lookup"]]
            totals[r["lookup"]] = [t[0] + r["clicks"], t[1] + r["missing"], t[2] + r["matched"]]
        current = session.createDataFrame(
            [(k, *v) for k, v in totals.items()], "lookup string, clicks long, missing long, matched long"
        )
        current.coalesce(1).write.mode("overwrite").parquet(f"{running}/batch={batch_id:09d}")
        folder = f"{result}/batch={batch_id:09d}"
        _counts_to_rates(current).coalesce(1).write.mode("overwrite").parquet(folder)
        session.createDataFrame([(folder,)], "path string").coalesce(1).write.mode("overwrite").json(
            f"{result}/_latest"
        )

    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_match_rates(spark: SparkSession, result: str) -> DataFrame:
    """The newest table of match counts written by :func:`start_match_rate_stream`."""
    latest = spark.read.json(f"{result}/_latest").first()
    return spark.read.parquet(latest["path"])
