"""Bad keys and times fail the jobs whatever the plan, and hot keys are split."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickweave.operators.bucketed import bucketed_left_join
from clickweave.operators.clicks import filter_valid_keys
from clickweave.operators.enrich import KEEP_MISSING, RELATIONAL, VALID_ONLY
from clickweave.plans.jobs import enrich_month
from tests.edge_rows import N
from tests.test_edge_cases import FAILURES, case, click_frame, exports


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "merge"])
def test_malformed_key_fails_with_an_empty_lookup_and_when_counting(spark, strategy):
    df = click_frame(spark, [case("bad", f20="abc"), case("good")])
    options = replace(KEEP_MISSING, strategy=strategy)
    empty = {name: rows.limit(0) for name, rows in exports(spark).items()}
    for lookups in (empty, exports(spark)):
        with pytest.raises(FAILURES):
            enrich_month(df, lookups, options).collect()
        with pytest.raises(FAILURES):
            enrich_month(df, lookups, options).count()


def test_missing_key_does_not_hide_an_unreadable_time(spark):
    df = click_frame(spark, [case("t", f20=N, f123='"soon"')])
    for options in (VALID_ONLY, RELATIONAL):
        with pytest.raises(FAILURES):
            enrich_month(df, exports(spark), options).collect()
    with pytest.raises(FAILURES):
        filter_valid_keys(df).collect()


def test_equal_rows_of_a_hot_key_are_spread(spark, scratch):
    facts = spark.range(5000).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    lookup = spark.createDataFrame([(7, "seven")], "k int, name string")
    joined = bucketed_left_join(spark, facts, lookup, "k", f"{scratch}/b", buckets=16)
    assert joined.where("name = 'seven'").count() == 5000
    stored = spark.read.parquet(f"{scratch}/b/facts")
    files = stored.select(F.input_file_name().alias("f")).groupBy("f").count().collect()
    assert len(files) > 4 and max(r["count"] for r in files) < 2500
