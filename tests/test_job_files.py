"""Job files: declared types, resolution by line number, failures naming the cause."""

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from clickweave.plans import warehouse
from clickweave.plans.manifest_job import resolve_job
from clickweave.sources.manifest import apply_schema, read_job_file, scan_manifest

FAILURES = (PySparkException, Py4JJavaError)


def manifest(spark, path_lines, schema_lines):
    rows = [("dirFile", i + 1, line) for i, line in enumerate(path_lines)]
    rows += [("schemaFile", i + 1, line) for i, line in enumerate(schema_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Job files made up for the test, in the layout the jobs expect.
PATHS = ["campaign_export", "publisher_export", "sub_publisher_export", "sub_site_export",
         "sub_campaign_export", "country_export", "click_log/2014/06/*.gz", "out/enriched/2014/06"]
SCHEMAS = ["ID:INT NAME:VARCHAR"] * 6 + [" ".join(f"C{i}:VARCHAR" for i in range(13))]


def test_declared_types(spark):
    df = apply_schema(manifest(spark, PATHS, ["a:INT b:VARCHAR c:DECIMAL d:DATETIME e:BLOB f:int"]))
    got = [(r["column_name"], r["declared_type"], r["data_type"]) for r in df.orderBy("position").collect()]
    assert got == [("a", "INT", "int"), ("b", "VARCHAR", "string"), ("c", "DECIMAL", "double"),
                   ("d", "DATETIME", "string"), ("e", "BLOB", "string"), ("f", "int", "string")]


def test_token_without_colon_fails_naming_it(spark):
    with pytest.raises(FAILURES, match="NOCOLON"):
        apply_schema(manifest(spark, PATHS, ["ID:INT NOCOLON"])).collect()


def test_scan_manifest_roles(spark):
    rows = {r["entry"]: r for r in scan_manifest(manifest(spark, PATHS, SCHEMAS)).collect()}
    assert rows[1]["role"] == "lookup" and rows[1]["source"] == "campaign_export" and rows[1]["file_glob"] is None
    assert rows[7]["role"] == "clicks" and rows[7]["source"] == "click_log" and rows[7]["file_glob"] == "2014/06/*.gz"
    assert rows[8]["role"] == "output" and rows[8]["source"] == "out/enriched/2014/06"
    assert rows[8]["schema_spec"] is None and rows[7]["schema_spec"] == SCHEMAS[6]


def test_missing_job_file_fails_naming_it(spark):
    only_paths = spark.createDataFrame([("dirFile", 1, "x")], "file_name string, line_no long, line string")
    with pytest.raises(FileNotFoundError, match="schemaFile"):
        scan_manifest(only_paths)


def test_missing_line_fails(spark):
    with pytest.raises(ValueError, match="line 8"):
        resolve_job(manifest(spark, PATHS[:7], SCHEMAS))


def test_read_job_files_from_text(spark, scratch):
    path = os.path.join(scratch, "dirFile")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(PATHS) + "\n")
    df = read_job_file(spark, path)
    assert [(r["line_no"], r["line"]) for r in df.orderBy("line_no").collect()] == list(enumerate(PATHS, 1))


def test_declared_names_do_not_change_rows(spark, sf0001):
    base = sorted(map(tuple, warehouse.enrich_from_manifest(spark, sf0001).collect()), key=repr)
    rel = sorted(map(tuple, warehouse.enrich_relational(spark, sf0001).collect()), key=repr)
    assert base == rel


def test_run_job_files_equals_relational(spark, sf0001, scratch):
    from clickweave.plans.manifest_job import run_job_files

    dir_file, schema_file = os.path.join(scratch, "dirFile"), os.path.join(scratch, "schemaFile")
    with open(dir_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(PATHS) + "\n")
    with open(schema_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(SCHEMAS) + "\n")
    rows = run_job_files(spark, dir_file, schema_file, sf0001, os.path.join(scratch, "out"))
    rel = sorted(map(tuple, warehouse.enrich_relational(spark, sf0001).collect()), key=repr)
    assert sorted(map(tuple, rows.collect()), key=repr) == rel
    assert os.path.isdir(os.path.join(scratch, "out", "out/enriched/2014/06"))
    with pytest.raises(FileNotFoundError, match="nofile"):
        run_job_files(spark, os.path.join(scratch, "nofile"), schema_file, sf0001, os.path.join(scratch, "o2"))


def test_job_files_over_text_sources(spark, sf0001, scratch):
    """The job files name text exports and a click folder; rows equal the table run."""
    import gzip

    import pyarrow.parquet as pq

    from clickweave.plans.manifest_job import run_job_files

    root = os.path.join(scratch, "text")
    clicks = pq.read_table(os.path.join(sf0001, "click_log.parquet")).to_pydict()
    by_file = {}
    for name, line in zip(clicks["file_name"], clicks["line"]):
        by_file.setdefault(name, []).append(line)
    for name, lines in by_file.items():
        path = os.path.join(root, "click_log", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("".join(x + "\n" for x in lines))
    for export in PATHS[:6]:
        table = pq.read_table(os.path.join(sf0001, f"{export}.parquet")).to_pydict()
        lines = [line for _, line in sorted(zip(table["line_no"], table["line"]))]
        os.makedirs(os.path.join(root, export))
        with gzip.open(os.path.join(root, export, "part-0.gz"), "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("".join(x + "\n" for x in lines))
    dir_file, schema_file = os.path.join(scratch, "dirFile"), os.path.join(scratch, "schemaFile")
    with open(dir_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(PATHS) + "\n")
    with open(schema_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(SCHEMAS) + "\n")
    rows = run_job_files(spark, dir_file, schema_file, root, os.path.join(scratch, "out"), sources_as_text=True)
    rel = sorted(map(tuple, warehouse.enrich_relational(spark, sf0001).collect()), key=repr)
    assert sorted(map(tuple, rows.collect()), key=repr) == rel

    # The same sources by absolute path and URI; declared key types leave keys as written.
    located = [f"{root}/{export}/part-0.gz" for export in PATHS[:6]]
    located += [f"file://{root}/click_log/2014/06/*.gz", os.path.join(scratch, "located")]
    with open(dir_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(located) + "\n")
    with open(schema_file, "w", encoding="utf-8") as fh:
        fh.write("\n".join(SCHEMAS[:6] + [" ".join(f"C{i}:INT" for i in range(13))]) + "\n")
    rows = run_job_files(spark, dir_file, schema_file, "unused", "unused")
    assert sorted(map(tuple, rows.collect()), key=repr) == rel
    assert os.path.isdir(os.path.join(scratch, "located"))
