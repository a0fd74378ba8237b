"""Upserts converge whatever the batching; bucketed joins read without a shuffle."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickweave.operators.bucketed import bucketed_left_join
from clickweave.operators.lookups import dedup_dimension
from clickweave.operators.upsert import apply_batch, read_version
from clickweave.plans.tables import LineTables
from clickweave.sources.dimensions import load_dimension


def bag(df):
    return Counter(tuple(r) for r in df.select("lookup", "id", "name", "line_no").collect())


def test_upserts_in_ranges_or_twice_give_the_same_table(spark, sf0001, scratch):
    dim = load_dimension(LineTables(sf0001).exports(spark))
    want = bag(dedup_dimension(dim))
    one = apply_batch(spark, f"{scratch}/one", 1, dim)
    assert bag(one) == want
    cut = F.col("line_no") % 3
    for v, part in enumerate([dim.where(cut == 2), dim.where(cut == 0), dim.where(cut == 1)], start=1):
        ranged = apply_batch(spark, f"{scratch}/ranged", v, part)
    assert bag(ranged) == want
    twice = apply_batch(spark, f"{scratch}/one", 2, dim)
    assert bag(twice) == want


def test_a_version_is_applied_once_and_rewrites_only_touched_buckets(spark, scratch):
    schema = "lookup string, line_no long, id int, name string"
    first = spark.createDataFrame([("countries", i, i, f"n{i}") for i in range(40)], schema)
    second = spark.createDataFrame([("countries", 100, 7, None), ("countries", 2, 7, "older")], schema)
    table = f"{scratch}/t"
    before = bag(apply_batch(spark, table, 1, first, buckets=8))
    # An attempt that broke off before its bucket list was written.
    second.write.parquet(f"{table}/version-000002-broken/rows/bucket=countries-0")
    want = before - Counter([("countries", 7, "n7", 7)]) + Counter([("countries", 7, None, 100)])
    assert bag(apply_batch(spark, table, 2, second)) == want
    assert bag(apply_batch(spark, table, 2, first.where("false"))) == want
    assert bag(read_version(spark, table, 1)) == before
    written = [p for p in os.listdir(table) if p.startswith("version-000002") and not p.endswith("broken")]
    assert len(written) == 1
    assert len([p for p in os.listdir(f"{table}/{written[0]}/rows") if p.startswith("bucket=")]) == 1
    with pytest.raises(FileNotFoundError, match="version 3"):
        apply_batch(spark, table, 4, second)
    assert apply_batch(spark, f"{scratch}/empty", 1, first.where("false")).count() == 0


def test_bucketed_join_has_no_exchange(spark, scratch):
    # Made-up clicks and campaigns; "hot" repeats one key many times.
    facts = spark.createDataFrame(
        [("s1", "7", 7), ("s2", "007", 7), ("s3", "8", 8), ("s4", "9", 9)] + [("hot", "7", 7)] * 50,
        "site_id string, campaign_id string, campaign_key int",
    )
    lookup = spark.createDataFrame([(7, "a"), (8, "b"), (8, "b2")], "campaign_key int, campaign_name string")
    joined = bucketed_left_join(spark, facts, lookup, "campaign_key", f"{scratch}/b", buckets=4)
    got = Counter((r["site_id"], r["campaign_name"]) for r in joined.collect())
    assert got == Counter({("s1", "a"): 1, ("s2", "a"): 1, ("s3", "b"): 1, ("s3", "b2"): 1, ("s4", None): 1, ("hot", "a"): 50})
    plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    stored_lookup = spark.read.parquet(f"{scratch}/b/lookup")
    # The hot campaign 7 is stored once per salt value, the others once.
    copies = {r["campaign_key"]: r["n"] for r in stored_lookup.groupBy("campaign_key").count().withColumnRenamed("count", "n").collect()}
    assert copies[7] >= 2 and copies[8] == 2


def test_keys_of_many_sizes_fill_buckets_evenly(spark, scratch):
    """In 100 buckets a key with 9% of the clicks is split, and so are clicks without a key."""
    # Made-up clicks: five heavy campaigns, a third without a campaign, the rest spread thin.
    n = F.col("id")
    key = F.when(n % 100 < 45, n % 5).when(n % 3 == 0, None).otherwise(10 + n % 5000).cast("int")
    facts = spark.range(100_000).select(key.alias("k"), n.alias("v"))
    lookup = spark.range(5010).select(F.col("id").cast("int").alias("k"), F.col("id").cast("string").alias("name"))
    joined = bucketed_left_join(spark, facts, lookup, "k", f"{scratch}/b", buckets=100)
    assert joined.where("name = k or k is null and name is null").count() == joined.count() == 100_000
    stored = spark.read.parquet(f"{scratch}/b/facts")
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 6 * 1000
    assert spark.read.parquet(f"{scratch}/b/lookup").count() < 5010 + 100
