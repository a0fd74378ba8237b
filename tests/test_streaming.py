"""Streaming jobs over files landing in rounds, stopped and resumed between rounds."""

import gzip
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from clickweave.layout import ENRICHED_COLUMNS
from clickweave.operators import quality
from clickweave.operators.clicks import accepted_click_fields
from clickweave.operators.enrich import KEEP_MISSING
from clickweave.plans.jobs import enrich_month
from clickweave.sinks.text import read_tsv
from clickweave.sources.dimensions import load_dimension
from clickweave.streaming.files import read_match_rates, start_enrich_stream, start_match_rate_stream
from tests.edge_rows import CASES, N, case, click_frame, exports

FAILURES = (PySparkException, Py4JJavaError, StreamingQueryException)

ROUND_1 = [line for _, line in CASES[:9]]
ROUND_2 = [line for _, line in CASES[9:]] + [case("c01")]


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_enrich_stream_resumes_without_loss_or_repeats(spark, scratch):
    ex = exports(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(f"{landing}/a", "clk-1.gz", ROUND_1[:4])
    land(f"{landing}/a", "clk-2.gz", ROUND_1[4:])
    start_enrich_stream(spark, f"{landing}/*/", ex, out, ckpt, max_files_per_trigger=1).awaitTermination()
    land(f"{landing}/b", "clk-3.gz", ROUND_2)
    start_enrich_stream(spark, f"{landing}/*/", ex, out, ckpt, max_files_per_trigger=1).awaitTermination()
    start_enrich_stream(spark, f"{landing}/*/", ex, out, ckpt).awaitTermination()
    got = Counter(map(tuple, read_tsv(spark, out, ENRICHED_COLUMNS).collect()))
    want = Counter(map(tuple, enrich_month(click_frame(spark, ROUND_1 + ROUND_2), ex, KEEP_MISSING).collect()))
    assert got == want
    assert sum(got.values()) == 14


def test_small_files_share_a_batch(spark, scratch):
    """A batch per file would read the lookups anew for each and its clicks in a single task."""
    for i, line in enumerate(ROUND_1):
        land(f"{scratch}/landing", f"clk-{i}.gz", [line])
    ex = exports(spark)
    for start in (start_enrich_stream, start_match_rate_stream):
        out, ckpt = f"{scratch}/{start.__name__}", f"{scratch}/{start.__name__}-ckpt"
        start(spark, f"{scratch}/landing", ex, out, ckpt).awaitTermination()
        assert [n for n in os.listdir(f"{ckpt}/commits") if n.isdigit()] == ["0"]


def test_enrich_stream_fails_on_malformed_key(spark, scratch):
    land(f"{scratch}/landing/a", "clk.gz", [case("bad", f20="abc")])
    q = start_enrich_stream(spark, f"{scratch}/landing/*/", exports(spark), f"{scratch}/out", f"{scratch}/ckpt")
    with pytest.raises(FAILURES):
        q.awaitTermination()


def test_match_rate_stream_equals_batch(spark, scratch):
    ex = exports(spark)
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    land(f"{landing}/a", "clk-1.gz", ROUND_1)
    start_match_rate_stream(spark, f"{landing}/*/", ex, result, ckpt, max_files_per_trigger=1).awaitTermination()
    land(f"{landing}/b", "clk-2.gz", ROUND_2 + [case("m", f37=N)])
    start_match_rate_stream(spark, f"{landing}/*/", ex, result, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["lookup"]: tuple(r) for r in read_match_rates(spark, result).collect()}
    lines = click_frame(spark, ROUND_1 + ROUND_2 + [case("m", f37=N)])
    clicks = accepted_click_fields(lines)
    want = {r["lookup"]: tuple(r) for r in quality.match_rate(clicks, load_dimension(ex)).collect()}
    assert got == want
    assert got["campaigns"][1] == 15
