"""Job files that declare a job's sources, schemas and output folder.

Two plain-text files, matched line by line:

- the path file: lines 1-6 name the six lookup sources (campaigns,
  publishers, sub-publishers, sub-sites, sub-campaigns, countries), line 7
  the click source as a table then a file glob (``click_log/2014/06/*.gz``),
  line 8 the output folder;
- the schema file: line k holds space-separated ``NAME:TYPE`` tokens for
  source k.  ``INT`` gives int, ``DECIMAL`` double, ``VARCHAR``, ``DATETIME``
  and any other token (case matters) string.

Both arrive as DataFrames of ``file_name, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PATH_FILE = "dirFile"
SCHEMA_FILE = "schemaFile"

# Declared type names and the Spark types they give; any other name gives string.
DECLARED_TYPES = {"INT": "int", "DECIMAL": "double", "VARCHAR": "string", "DATETIME": "string"}

ROLE_LOOKUP = "lookup"
ROLE_CLICKS = "clicks"
ROLE_OUTPUT = "output"


def read_job_file(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """Read a plain-text job file as ``file_name, line_no, line`` with 1-based line numbers.

    Job files are a few lines long and are read as one partition, so the
    numbering follows file order.
    """
    name = file_name or path.rstrip("/").rsplit("/", 1)[-1]
    df = spark.read.option("lineSep", "\n").text(path).coalesce(1)
    df = df.select(F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"))
    return df.select(
        F.lit(name).alias("file_name"), F.row_number().over(Window.orderBy("pos")).cast("long").alias("line_no"), "line"
    )


def require_job_files(manifest: DataFrame, files: tuple[str, ...] = (PATH_FILE, SCHEMA_FILE)) -> None:
    """Fail, naming the file, unless every job file has lines in ``manifest``."""
    present = {r["file_name"] for r in manifest.select("file_name").distinct().collect()}
    for f in files:
        if f not in present:
            raise FileNotFoundError(f"job file {f} is missing or empty")


def scan_manifest(manifest: DataFrame) -> DataFrame:
    """One row per path-file line: ``entry, role, source, file_glob, schema_spec``.

    ``source`` is the line up to its first ``/`` (the whole line for the
    output); ``file_glob`` the rest, for the click source only;
    ``schema_spec`` the schema-file line with the same number.
    """
    require_job_files(manifest)
    paths = manifest.where(F.col("file_name") == PATH_FILE).select(F.col("line_no").alias("entry"), "line")
    schemas = manifest.where(F.col("file_name") == SCHEMA_FILE).select(
        F.col("line_no").alias("entry"), F.col("line").alias("schema_spec")
    )
    e = F.col("entry")
    role = (
        F.when(e.between(1, 6), F.lit(ROLE_LOOKUP))
        .when(e == 7, F.lit(ROLE_CLICKS))
        .when(e == 8, F.lit(ROLE_OUTPUT))
    )
    has_slash = F.instr(F.col("line"), "/") > 0
    head = F.substring_index(F.col("line"), "/", 1)
    rest = F.when(has_slash, F.expr("substring(line, instr(line, '/') + 1)"))
    return paths.join(schemas, "entry", "left").select(
        "entry",
        role.alias("role"),
        F.when(role == ROLE_OUTPUT, F.col("line")).otherwise(head).alias("source"),
        F.when(role == ROLE_CLICKS, rest).alias("file_glob"),
        "schema_spec",
    )


def apply_schema(manifest: DataFrame) -> DataFrame:
    """One row per declared token: ``entry, position, column_name, declared_type, data_type``.

    Lines split on single spaces; a token splits at its first colon.  A
    token without a colon fails the job, naming the token.
    """
    schemas = manifest.where(F.col("file_name") == SCHEMA_FILE)
    tokens = schemas.select(
        F.col("line_no").alias("entry"), F.posexplode(F.split(F.col("line"), " ", -1)).alias("pos", "token")
    )
    tok = F.col("token")
    colon = F.instr(tok, ":")
    checked = F.when(colon > 0, tok).otherwise(
        F.raise_error(F.concat(F.lit("schema token has no NAME:TYPE colon: '"), tok, F.lit("'")))
    )
    tokens = tokens.select("entry", "pos", checked.cast("string").alias("token"))
    name = F.substring_index(F.col("token"), ":", 1)
    declared = F.expr("substring(token, instr(token, ':') + 1)")
    mapping = F.lit("string")
    for decl, spark_type in DECLARED_TYPES.items():
        mapping = F.when(declared == F.lit(decl), F.lit(spark_type)).otherwise(mapping)
    return tokens.select(
        "entry",
        (F.col("pos") + 1).cast("int").alias("position"),
        name.alias("column_name"),
        declared.alias("declared_type"),
        mapping.alias("data_type"),
    )
