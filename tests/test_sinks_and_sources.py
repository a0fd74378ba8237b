"""Writing and reading text: exact round trips, existing folders, gzip files."""

import gzip
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from clickweave.layout import ENRICHED_COLUMNS, LOOKUPS
from clickweave.plans.jobs import load_export_files, pair_join, write_row_text, write_tsv_and_reload
from clickweave.sinks.text import pair_text_lines, read_lines, row_text_lines, tsv_lines, write_lines
from clickweave.sources.lines import scan_glob, scan_text, scan_text_files
from tests.edge_rows import export_frame, wide

FAILURES = (PySparkException, Py4JJavaError, FileExistsError)

# Made-up values for the test: quotes, commas, backslashes, non-ASCII, blanks.
ROWS = [
    ('"a, b"', None, "", "x\\y", "é漢", ' "q" ') + tuple(f"v{i}" for i in range(12)),
    tuple(None for _ in range(18)),
    tuple("" for _ in range(18)),
]


def frame(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in ENRICHED_COLUMNS))


def test_tsv_round_trip_is_exact(spark, scratch):
    df = frame(spark)
    back = write_tsv_and_reload(df, os.path.join(scratch, "out"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_tsv_lines_render_marker_and_keep_quotes(spark):
    lines = [r["line"] for r in tsv_lines(frame(spark)).collect()]
    assert lines[0].split("\t")[:6] == ['"a, b"', "\\N", "", "x\\y", "é漢", ' "q" ']
    assert lines[1] == "\t".join(["\\N"] * 18)
    assert lines[2] == "\t" * 17


def test_row_text_lines(spark):
    lines = [r["line"] for r in row_text_lines(frame(spark)).collect()]
    assert lines[0].startswith('["a, b",null,,x\\y,')
    assert lines[1] == "[" + ",".join(["null"] * 18) + "]"


def test_existing_output_folder_fails(spark, scratch):
    out = os.path.join(scratch, "out")
    write_lines(tsv_lines(frame(spark)), out)
    with pytest.raises(FAILURES):
        write_lines(tsv_lines(frame(spark)), out)


def test_row_text_job_writes_and_returns_rows(spark, scratch):
    out = os.path.join(scratch, "rows")
    back = write_row_text(frame(spark), out)
    assert back.count() == 3
    assert sorted(r["line"] for r in read_lines(spark, out).collect()) == sorted(
        r["line"] for r in row_text_lines(frame(spark)).collect()
    )


def test_pair_text(spark):
    pubs = export_frame(spark, [wide({0: '"1"', 6: '"P1"'}, 7), wide({0: '"2"', 6: "\\N"}, 8)])
    camps = export_frame(
        spark,
        [wide({0: '"1"', 5: '"C1"'}, 47), wide({0: '"1"', 5: '"C1b"'}, 47), wide({0: '"3"', 5: '"C3"'}, 47)],
    )
    pairs = pair_join(pubs, camps, strategy="broadcast")
    lines = sorted(
        r["line"]
        for r in pair_text_lines(pairs, "publisher_id", "publisher_name_raw", "campaign_id", "campaign_name_raw").collect()
    )
    assert lines == ['(1,((1,"P1"),Some((1,"C1"))))', '(1,((1,"P1"),Some((1,"C1b"))))', "(2,((2,\\N),None))"]


def test_scan_gzip_text_files(spark, scratch):
    root = os.path.join(scratch, "clicks")
    for folder, name, lines in [
        ("2014/06", "clk-000-0000.gz", ["a\tb", "", "a\tb"]),
        ("2014/06", "clk-001-0000.gz", ["c"]),
        ("2014/07", "clk-000-0000.gz", ["d"]),
    ]:
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with gzip.open(os.path.join(root, folder, name), "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    month = scan_text_files(spark, root, "2014/06/*.gz")
    got = sorted((r["file_name"], r["line"]) for r in month.collect())
    assert got == [
        ("2014/06/clk-000-0000.gz", ""),
        ("2014/06/clk-000-0000.gz", "a\tb"),
        ("2014/06/clk-000-0000.gz", "a\tb"),
        ("2014/06/clk-001-0000.gz", "c"),
    ]
    assert [r["line"] for r in scan_text(month, "2014/06/clk-001-0000.gz").collect()] == ["c"]
    assert scan_text(month, "2014/06/CLK-001-0000.gz").count() == 0
    everything = scan_text_files(spark, root, "*/*/*.gz")
    assert scan_glob(everything, "2014/07/*.gz").count() == 1


def test_flagship_from_gzip_files_equals_line_table(spark, sf0001, scratch):
    """The month job over real compressed click files gives the rows of the line table."""
    from collections import Counter

    import pyarrow.parquet as pq

    from clickweave.layout import MONTH_GLOB
    from clickweave.operators.enrich import KEEP_MISSING
    from clickweave.plans.jobs import enrich_month
    from clickweave.plans.tables import LineTables

    table = pq.read_table(os.path.join(sf0001, "click_log.parquet")).to_pydict()
    by_file: dict[str, list[str]] = {}
    for name, line in zip(table["file_name"], table["line"]):
        by_file.setdefault(name, []).append(line)
    root = os.path.join(scratch, "clicks")
    for name, lines in by_file.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with gzip.open(os.path.join(root, name), "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    t = LineTables(sf0001)
    from_files = enrich_month(scan_text_files(spark, root, MONTH_GLOB), t.exports(spark), KEEP_MISSING)
    from_table = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), KEEP_MISSING)
    assert Counter(map(tuple, from_files.collect())) == Counter(map(tuple, from_table.collect()))


def test_command_line_enrich_from_text_files(spark, sf0001, scratch):
    """Clicks and all six exports as gzip text; the result equals the line-table job."""
    from collections import Counter

    import pyarrow.parquet as pq

    from clickweave.__main__ import main
    from clickweave.layout import LOOKUPS, MONTH_GLOB
    from clickweave.operators.enrich import KEEP_MISSING
    from clickweave.plans.jobs import enrich_month
    from clickweave.plans.tables import LineTables
    from clickweave.sinks.text import read_tsv
    from clickweave.layout import ENRICHED_COLUMNS

    clicks = pq.read_table(os.path.join(sf0001, "click_log.parquet")).to_pydict()
    root = os.path.join(scratch, "clicks")
    by_file: dict[str, list[str]] = {}
    for name, line in zip(clicks["file_name"], clicks["line"]):
        by_file.setdefault(name, []).append(line)
    for name, lines in by_file.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with gzip.open(os.path.join(root, name), "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    args = ["enrich", "--clicks", root, "--glob", MONTH_GLOB, "--output", os.path.join(scratch, "out")]
    for lk in LOOKUPS:
        export = pq.read_table(os.path.join(sf0001, f"{lk.export}.parquet")).to_pydict()
        lines = [line for _, line in sorted(zip(export["line_no"], export["line"]))]
        folder = os.path.join(scratch, lk.export)
        os.makedirs(folder)
        half = len(lines) // 2
        # Two files: the export's order is their path order.
        for part, chunk in (("part-0", lines[:half]), ("part-1", lines[half:])):
            with gzip.open(os.path.join(folder, f"{part}.gz"), "wt", encoding="utf-8", newline="\n") as fh:
                fh.write("".join(x + "\n" for x in chunk))
        args += [f"--{lk.lookup.replace('_', '-')}", folder]
    assert main(args) == 0
    got = Counter(map(tuple, read_tsv(spark, os.path.join(scratch, "out"), ENRICHED_COLUMNS).collect()))
    t = LineTables(sf0001)
    want = Counter(map(tuple, enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), KEEP_MISSING).collect()))
    assert got == want


@pytest.mark.parametrize("ends", [["\n"], ["\r\n"], ["\r"], ["\r\n", "\n"]])
def test_exports_load_alike_whatever_ends_their_lines(spark, scratch, ends):
    """The last field of a line keeps no part of the line end, and an empty one is dropped."""
    # Made-up exports: the second campaign lacks its last field, the last publisher renames the first.
    full = ['"7"'] + ["x"] * 4 + ['"seven"'] + ["x"] * 41
    rows = {lk.export: [['"1"', *['"a"'] * ((lk.width or 8) - 1)]] for lk in LOOKUPS}
    rows["campaign_export"] = [full, ['"8"', *full[1:46], ""]]
    rows["publisher_export"] = [['"5"', *["x"] * 5, '"five"'], ['"6"', *["x"] * 5, "\\N"], ['"5"', *["x"] * 5, '"new five"']]
    for name, lines in rows.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/lines.txt", "w", newline="", encoding="utf-8") as file:
            file.writelines("\t".join(x) + ends[k % len(ends)] for k, x in enumerate(lines))
    got = load_export_files(spark, {name: f"{scratch}/{name}" for name in rows})
    found = {(r.lookup, r.id): r.name for r in got.collect()}
    assert found == {
        ("campaigns", 7): '"seven"', ("publishers", 5): '"new five"', ("publishers", 6): None,
        **{(lk.lookup, 1): '"a"' for lk in LOOKUPS[2:]},
    }
