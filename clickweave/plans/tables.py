"""Locating the raw line tables of one log folder.

The jobs read the click log and the six lookup exports as tables of raw
lines.  ``LineTables`` names a folder that holds them as parquet
(``click_log.parquet``, ``campaign_export.parquet``, ...) and opens them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickweave.layout import LOOKUPS
from clickweave.sources.lines import scan_line_table

CLICK_TABLE = "click_log"
MANIFEST_TABLE = "job_manifest"

# The fixed layouts of the line tables; declaring them skips schema inference.
CLICK_SCHEMA = "file_name string, line string"
EXPORT_SCHEMA = "line_no bigint, line string"
MANIFEST_SCHEMA = "file_name string, line_no bigint, line string"


@dataclass(frozen=True)
class LineTables:
    """A folder of raw line tables stored as parquet."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def table(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(self.path(table))

    def clicks(self, spark: SparkSession, file_glob: str | None = None) -> DataFrame:
        """``file_name, line`` of the click log, optionally one glob of files."""
        return scan_line_table(spark, self.path(CLICK_TABLE), file_glob, schema=CLICK_SCHEMA)

    def export(self, spark: SparkSession, table: str) -> DataFrame:
        """One lookup export as ``line_no, line``."""
        return self.table(spark, table, EXPORT_SCHEMA).select("line_no", "line")

    def exports(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The six lookup exports as ``line_no, line``, keyed by table name."""
        return {lk.export: self.export(spark, lk.export) for lk in LOOKUPS}

    def manifest(self, spark: SparkSession) -> DataFrame:
        return self.table(spark, MANIFEST_TABLE, MANIFEST_SCHEMA).select("file_name", "line_no", "line")
