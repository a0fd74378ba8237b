"""Sources of raw click lines.

A click source is a DataFrame of ``file_name string, line string``: one row
per raw line, with the path of the file it came from relative to the log's
root folder (``2014/06/clk-000-0000.gz``).  It can come from the compressed
text files themselves or from a table that already holds the lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_GLOB_SPECIALS = "*?[{"


def glob_to_regex(glob: str) -> str:
    """Translate a file glob into an anchored Java regular expression.

    ``*`` and ``?`` never cross a ``/``, so ``2014/06/*.gz`` matches the files
    of that folder but not those of its subfolders.  ``[abc]`` and ``{a,b}``
    work as in Hadoop globs.
    """
    out = []
    i = 0
    depth = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(ch))
        i += 1
    return r"\A" + "".join(out) + r"\z"


def glob_prefix(glob: str) -> str:
    """The literal text before the first glob special character."""
    cut = min((glob.index(c) for c in _GLOB_SPECIALS if c in glob), default=len(glob))
    return glob[:cut]


def matches_glob(file_name: Column, glob: str) -> Column:
    """A predicate on a file name column; the literal prefix reaches the scan."""
    prefix = glob_prefix(glob)
    exact = file_name.rlike(glob_to_regex(glob))
    if prefix:
        return file_name.startswith(prefix) & exact
    return exact


def scan_line_table(
    spark: SparkSession, path: str, file_glob: str | None = None, *, schema: str | None = None
) -> DataFrame:
    """Read a parquet table of ``file_name, line`` rows, optionally one glob of files.

    The glob's literal prefix is pushed to the parquet scan as a
    ``StringStartsWith`` filter, so row groups of other folders are skipped.
    A known ``schema`` spares the footer-reading job of schema inference.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path).select("file_name", "line")
    if file_glob is not None:
        df = df.where(matches_glob(F.col("file_name"), file_glob))
    return df


def scan_text_files(
    spark: SparkSession, root: str, file_glob: str, *, repartition_to: int | None = None, line_end: str | None = None
) -> DataFrame:
    """Read compressed or plain text files under ``root`` matching ``file_glob``.

    Lines are split as Hadoop's line reader does.  ``file_name`` is the file's
    path relative to ``root``.  Gzip files cannot be split, so one task reads
    each file; ``repartition_to`` spreads the lines over more tasks before the
    costly field split when the files are few and large.  ``line_end`` is for
    files whose lines all end alike and may hold other line ends.
    """
    base = root.rstrip("/")
    options = {"lineSep": line_end} if line_end else {}
    df = spark.read.options(**options).text(f"{base}/{file_glob}").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    rel = F.regexp_extract(F.col("file_path"), "(?:.*/)?(" + _glob_depth_regex(file_glob) + r")\z", 1)
    df = df.select(rel.alias("file_name"), "line")
    if repartition_to:
        df = df.repartition(repartition_to)
    return df


def _glob_depth_regex(file_glob: str) -> str:
    """A regex capturing as many trailing path parts as the glob has."""
    depth = file_glob.strip("/").count("/") + 1
    return "/".join(["[^/]+"] * depth)


def spread_narrow_scan(lines: DataFrame) -> DataFrame:
    """Spread an input over all cores when its scan yields fewer partitions than cores.

    A large gzip file or a single parquet row group is read by one task,
    which would then split every line alone.  When the scan has fewer
    partitions than the default parallelism, the raw lines are spread
    round-robin first, whatever their size; with many input splits, the
    usual case at scale, the scan is parallel already.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def scan_text(lines: DataFrame, file_name: str) -> DataFrame:
    """The raw lines of one named file, as read: nothing dropped or trimmed."""
    return lines.where(F.col("file_name") == F.lit(file_name)).select("line")


def scan_glob(lines: DataFrame, file_glob: str) -> DataFrame:
    """Every line of the files whose name matches ``file_glob``, as one table."""
    return lines.where(matches_glob(F.col("file_name"), file_glob)).select("file_name", "line")


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup export stored as text (a file, folder or glob) as ``line_no, line``.

    A line ends at a line feed, a carriage return or both together, whatever
    system wrote the file; the line end belongs to no field.

    Text files carry no line numbers, so ``line_no`` is an order key: the
    file's path, the start of the split within it and a per-task row id,
    taken at the scan before anything can reorder rows.  Comparing two keys
    gives export order (later lines compare greater; an export split over
    several files is ordered by file path), which is all the "last line
    wins" rule needs; no global sort or single task is involved.
    """
    df = spark.read.text(path)
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.select(order.alias("line_no"), F.col("value").alias("line"))
