"""Keeping current ID-to-name tables by merging batches of export lines.

The table holds one row per ``(lookup, id)`` with the name and the ``line_no``
of the line that set it.  Merging keeps, per key, the row with the highest
``line_no`` among the table and the batch, so batches can arrive in any
grouping and a repeated batch changes nothing.

Rows are stored in buckets by a hash of the ID.  A batch rewrites only the
buckets it touches; a version lists the folder of every bucket, so the
buckets left alone are shared with earlier versions, which stay readable::

    version-000002-<attempt>/rows/bucket=campaigns-17/part-*.parquet
    version-000002-<attempt>/buckets/part-*.parquet

The list is written last.  A version without a finished list doesn't exist, so
a run that broke off is repeated from the version before it, in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.lookups import latest_per_id
from clickweave.session import matching_paths

ROW_SCHEMA = "lookup string, id int, name string, line_no long"
_LIST_SCHEMA = "bucket string, folder string, buckets int"


def merge_upserts(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after applying ``batch`` (``lookup, line_no, id, name``) to ``current``."""
    rows = batch.select("lookup", "id", "name", "line_no")
    if current is not None:
        rows = current.select("lookup", "id", "name", "line_no").unionByName(rows)
    return latest_per_id(rows, ("lookup", "id")).select("lookup", "id", "name", "line_no")


def _finished(spark: SparkSession, table_dir: str, version: int) -> str | None:
    """The folder of a version's finished attempt, relative to the table's."""
    found = matching_paths(spark, f"{table_dir}/version-{version:06d}-*/buckets/_SUCCESS")
    return min(p.split("/")[-3] for p in found) if found else None


def _bucket_list(spark: SparkSession, table_dir: str, version: int) -> list[tuple[str, str, int]] | None:
    """``bucket, folder, buckets`` of a version, at most one row per lookup and bucket."""
    attempt = _finished(spark, table_dir, version)
    if attempt is None:
        return None
    rows = spark.read.schema(_LIST_SCHEMA).parquet(f"{table_dir}/{attempt}/buckets")
    return [tuple(r) for r in rows.collect()]


def _rows(spark: SparkSession, table_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).parquet(*[f"{table_dir}/{f}" for f in folders])


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """The table as of ``version``: ``lookup, id, name, line_no``."""
    listed = _bucket_list(spark, table_dir, version)
    if listed is None:
        raise FileNotFoundError(f"{table_dir} has no finished version {version}")
    return _rows(spark, table_dir, [folder for _, folder, _ in listed])


def apply_batch(spark: SparkSession, table_dir: str, version: int, batch: DataFrame, buckets: int = 8) -> DataFrame:
    """Merge ``batch`` into version ``version - 1`` and store the result as ``version``.

    A version that is finished stays as it is, so a job can be run again.
    ``buckets`` per lookup, a file each, is set by the first version and kept by
    later ones; lookups of many million IDs want more than the default.
    """
    if _finished(spark, table_dir, version) is not None:
        return read_version(spark, table_dir, version)
    before = _bucket_list(spark, table_dir, version - 1) if version > 1 else []
    if before is None:
        raise FileNotFoundError(f"{table_dir} has no finished version {version - 1}")
    if before:
        buckets = before[0][2]

    bucket = F.concat_ws("-", "lookup", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    touched = {r[0] for r in batch.select(bucket.alias("bucket")).distinct().collect()}
    current = _rows(spark, table_dir, [folder for name, folder, _ in before if name in touched])
    merged = merge_upserts(current, batch).withColumn("bucket", bucket)

    attempt = f"version-{version:06d}-{uuid.uuid4().hex}"
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table_dir}/{attempt}/rows")
    listed = [row for row in before if row[0] not in touched]
    listed += [(name, f"{attempt}/rows/bucket={name}", buckets) for name in sorted(touched)]
    spark.createDataFrame(listed, _LIST_SCHEMA).coalesce(1).write.parquet(f"{table_dir}/{attempt}/buckets")
    return read_version(spark, table_dir, version)
