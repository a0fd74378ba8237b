"""Laws between the jobs: strategies agree, policies nest, partitioning does not matter."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickweave.layout import LOOKUPS, MONTH_GLOB
from clickweave.operators.clicks import accepted_click_fields, valid_keys
from clickweave.operators.enrich import KEEP_MISSING, KEEP_MISSING_ALL_MATCHES, RELATIONAL, VALID_ONLY
from clickweave.operators.lookups import dedup_dimension
from clickweave.operators.skew import find_hot_keys
from clickweave.plans.jobs import enrich_month
from clickweave.plans.tables import LineTables
from clickweave.sources.dimensions import load_dimension


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def month(spark, sf0001):
    t = LineTables(sf0001)
    return t.clicks(spark, MONTH_GLOB), t.exports(spark)


@pytest.mark.parametrize("strategy", ["merge", "shuffle_hash"])
def test_strategy_never_changes_rows(spark, month, strategy):
    lines, ex = month
    base = bag(enrich_month(lines, ex, replace(KEEP_MISSING, strategy="broadcast")))
    assert bag(enrich_month(lines, ex, replace(KEEP_MISSING, strategy=strategy))) == base
    rel = bag(enrich_month(lines, ex, replace(RELATIONAL, strategy="broadcast")))
    assert bag(enrich_month(lines, ex, replace(RELATIONAL, strategy=strategy))) == rel


def test_one_row_per_accepted_click(spark, month):
    lines, ex = month
    assert enrich_month(lines, ex, KEEP_MISSING).count() == accepted_click_fields(lines).count()


def test_valid_only_is_keep_missing_with_valid_keys(spark, month):
    lines, ex = month
    keep = enrich_month(lines, ex, KEEP_MISSING)
    cond = F.lit(True)
    for lk in LOOKUPS:
        cond = cond & F.col(lk.key_column).rlike(r"\A[+-]?[0-9]+\z") & F.col(lk.key_column).try_cast("int").isNotNull()
    assert bag(keep.where(cond)) == bag(enrich_month(lines, ex, VALID_ONLY))


def test_relational_equals_valid_only_when_ids_are_unique(spark, month):
    lines, ex = month
    # Keep only the last line of each ID so every ID is unique.
    from clickweave.sources.fields import split_line

    unique = {}
    for name, df in ex.items():
        first = F.get(split_line("line"), 0)
        latest = df.groupBy(first.alias("k")).agg(F.max("line_no").alias("line_no"))
        unique[name] = df.join(latest.select("line_no"), "line_no", "left_semi")
    assert bag(enrich_month(lines, unique, RELATIONAL)) == bag(enrich_month(lines, unique, VALID_ONLY))
    assert bag(enrich_month(lines, unique, KEEP_MISSING_ALL_MATCHES)) == bag(enrich_month(lines, unique, KEEP_MISSING))


def test_valid_keys_filter_matches_policy(spark, month):
    lines, _ = month
    acc = accepted_click_fields(lines)
    assert acc.where(valid_keys([lk.key_column for lk in LOOKUPS])).count() == enrich_month(
        lines, month[1], VALID_ONLY
    ).count()


def test_dedup_does_not_depend_on_partitioning(spark, month):
    _, ex = month
    dim = load_dimension(ex)
    base = bag(dedup_dimension(dim))
    assert bag(dedup_dimension(dim.repartition(7, "line_no"))) == base
    assert bag(dedup_dimension(dim.repartition(1).orderBy(F.desc("line_no")))) == base


def test_hot_keys_are_salted_without_changing_rows(spark, month):
    lines, ex = month
    base = bag(enrich_month(lines, ex, replace(KEEP_MISSING, strategy="broadcast")))
    salted = enrich_month(lines, ex, replace(KEEP_MISSING, broadcast_limit_bytes=0))
    assert "__salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert bag(salted) == base
    rel = bag(enrich_month(lines, ex, replace(RELATIONAL, strategy="broadcast")))
    assert bag(enrich_month(lines, ex, replace(RELATIONAL, broadcast_limit_bytes=0))) == rel


@pytest.mark.parametrize("partitions", [4, 100, 1000, 5000])
def test_keys_are_split_once_they_fill_more_than_a_partition(spark, partitions):
    # Made-up keys with different weights; missing keys are the heaviest.
    weights = {1: 8000, 2: 90, 3: 10, 4: 9, 5: 1, None: 11890}
    facts = spark.createDataFrame([(k,) for k, n in weights.items() for _ in range(n)], "k int")
    found = find_hot_keys(facts, {"x": "k", "same": "k"}, partitions)
    average = sum(weights.values()) / partitions
    want = {k: math.ceil(n / average) for k, n in weights.items() if k and n > average}
    assert set(found) == ({"x", "same"} if want else set())
    for hot in found.values():
        assert {r.hot_key: r.pieces for r in hot.collect()} == want
        assert hot.count() < partitions


def test_many_salts_keep_every_match(spark):
    from clickweave.layout import LOOKUP_BY_NAME
    from clickweave.operators.enrich import enrich

    campaigns = LOOKUP_BY_NAME["campaigns"]
    # Made-up clicks: key 7 is hot, 8 is cold, one key is missing.
    facts = spark.createDataFrame(
        [(f"s{i}", "7") for i in range(500)] + [("c1", "8"), ("c2", "008"), ("m", "\\N")],
        "site_id string, campaign_id string",
    )
    lookup = spark.createDataFrame(
        [(1, 7, '"seven"'), (2, 7, '"seven again"'), (3, 8, '"eight"')], "line_no long, id int, name string"
    )
    opts = replace(RELATIONAL, missing="keep", broadcast_limit_bytes=0)
    out = enrich(facts, {"campaigns": lookup}, opts, (campaigns,), ("site_id", "campaign_id", "campaign_name"))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "__dim_salt" in plan
    got = Counter(r["campaign_name"] for r in out.collect())
    assert got == Counter({'"seven"': 500, '"seven again"': 500, '"eight"': 2, None: 1})
