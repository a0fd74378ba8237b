"""Rendering result rows as text lines, and writing and reading line folders.

Values are written exactly as they are: no header, quoting, escaping or
trimming.  Lines end with a single line feed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.layout import NULL_MARKER
from clickweave.session import matching_paths, path_exists


def _join(columns: list[Column], sep: str, null_as: str) -> Column:
    # concat_ws skips NULLs and would shift columns, so every NULL is replaced first.
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_as)) for c in columns])


def tsv_line(columns: tuple[str, ...]) -> Column:
    """The columns joined by tabs, NULL as the missing marker."""
    return _join([F.col(c) for c in columns], "\t", NULL_MARKER)


def tsv_lines(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One ``line`` per row: the columns joined by tabs, NULL as the missing marker."""
    return df.select(tsv_line(columns or tuple(df.columns)).alias("line"))


def row_text_lines(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One ``line`` per row: ``[v1,...,vn]``, NULL as ``null``, no spaces or escaping."""
    cols = [F.col(c) for c in (columns or tuple(df.columns))]
    return df.select(F.concat(F.lit("["), _join(cols, ",", "null"), F.lit("]")).alias("line"))


def pair_text_lines(
    pairs: DataFrame, key: str = "publisher_id", left: str = "publisher_name", right_key: str = "campaign_id",
    right: str = "campaign_name",
) -> DataFrame:
    """Render a keyed left join as ``(k,((k,L),Some((k,R))))`` or ``(k,((k,L),None))``.

    ``left`` and ``right`` are rendered as written; a row whose ``right_key``
    is NULL had no match.
    """
    k = F.col(key).cast("string")
    head = F.concat(F.lit("("), k, F.lit(",(("), k, F.lit(","), F.col(left), F.lit("),"))
    matched = F.concat(head, F.lit("Some(("), k, F.lit(","), F.col(right), F.lit("))))"))
    unmatched = F.concat(head, F.lit("None))"))
    return pairs.select(F.when(F.col(right_key).isNull(), unmatched).otherwise(matched).alias("line"))


def write_lines(lines: DataFrame, path: str, *, compression: str | None = None) -> None:
    """Write a ``line`` column as a text folder; an existing folder is an error."""
    writer = lines.select("line").write.mode("errorifexists").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_click_files(lines: DataFrame, root: str) -> None:
    """Write ``file_name, line`` as gzip text under ``root``, each file's lines to one file of its name."""
    spark = lines.sparkSession
    by_name = f"{root}-by-name"
    parts = lines.select("file_name", "line").repartition("file_name").write.partitionBy("file_name")
    parts.options(lineSep="\n", compression="gzip").text(by_name)
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = make(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(make(root))
    for part in matching_paths(spark, f"{by_name}/file_name=*/part-*"):
        target = make(f"{root}/{unquote(part.rpartition('/file_name=')[2].partition('/')[0])}")
        fs.mkdirs(target.getParent())
        if not fs.rename(make(part), target):
            raise OSError(f"could not move {part} to {target}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder; only line feeds end a line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_lines_if_any(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_lines`, or no rows when the folder was never written."""
    if path_exists(spark, path):
        return read_lines(spark, path)
    return spark.createDataFrame([], "line string")


def read_tsv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Parse a folder written by :func:`tsv_lines` back into string columns."""
    fields = F.split(F.col("line"), "\t", -1)
    df = read_lines(spark, path).select(F.explode(F.array(fields)).alias("f"))
    return df.select(
        *[F.nullif(F.get(F.col("f"), i), F.lit(NULL_MARKER)).alias(c) for i, c in enumerate(columns)]
    )
