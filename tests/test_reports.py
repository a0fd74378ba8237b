"""Sampled and sketched reports against their exact counterparts."""

from pyspark.sql import functions as F

from clickweave.layout import MONTH_GLOB
from clickweave.operators import quality
from clickweave.operators.clicks import accepted_click_fields
from clickweave.plans.tables import LineTables
from clickweave.sources.dimensions import load_dimension


def inputs(spark, tables_dir):
    t = LineTables(tables_dir)
    return accepted_click_fields(t.clicks(spark, MONTH_GLOB)), load_dimension(t.exports(spark))


def test_estimate_uses_every_click_below_the_floor(spark, sf001):
    clicks, dim = inputs(spark, sf001)
    exact = {r["lookup"]: r for r in quality.match_rate(clicks, dim).collect()}
    est = {r["lookup"]: r for r in quality.estimate_match_share(clicks, dim).collect()}
    for lookup, row in exact.items():
        assert est[lookup]["sampled"] == row["clicks"]
        assert abs(est[lookup]["match_share"] - row["match_share"]) < 1e-12


def test_estimate_from_a_sample_stays_within_bound(spark, sf001):
    clicks, dim = inputs(spark, sf001)
    exact = {r["lookup"]: r["match_share"] for r in quality.match_rate(clicks, dim).collect()}
    est = quality.estimate_match_share(clicks, dim, min_fraction=0.3, min_rows=600, seed=3).collect()
    for r in est:
        assert r["sampled"] >= 600
        # The sample is enlarged until the bound holds for the estimated share.
        assert abs(r["match_share"] - exact[r["lookup"]]) <= 0.05 * exact[r["lookup"]] * 3


def test_sketch_matches_exact_distinct_count(spark, sf001):
    clicks, dim = inputs(spark, sf001)
    exact = {
        r["lookup"]: r["n"]
        for r in quality.unmatched_keys(clicks, dim).groupBy("lookup").agg(F.count("*").alias("n")).collect()
    }
    for r in quality.approx_distinct_unmatched_keys(clicks, dim).collect():
        want = exact.get(r["lookup"], 0)
        assert abs(r["distinct_keys"] - want) <= 0.05 * want
        if want == 0:
            assert r["distinct_keys"] == 0


def test_sketch_is_the_same_without_a_broadcast(spark, sf001, monkeypatch):
    clicks, dim = inputs(spark, sf001)
    sketched = quality.approx_distinct_unmatched_keys(clicks, dim)
    monkeypatch.setattr(quality, "fits_broadcast", lambda *_: False)
    joined = quality.approx_distinct_unmatched_keys(clicks, dim)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (sketched, joined)]
    # The clicks' values are made distinct only where they have to be shuffled.
    assert plans[0].count("Aggregate [") < plans[1].count("Aggregate [")
    assert sorted(sketched.collect()) == sorted(joined.collect())


def test_hot_keys_shares(spark, sf001):
    clicks, _ = inputs(spark, sf001)
    rows = quality.hot_keys(clicks, min_share=0.05).collect()
    assert rows and all(r["share"] >= 0.05 for r in rows)
    pubs = {r["key_value"] for r in rows if r["lookup"] == "publishers"}
    assert 1001 in pubs
