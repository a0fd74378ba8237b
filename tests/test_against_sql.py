"""Every query with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from clickweave.plans import warehouse
from clickweave.plans.oracle_sql import ORACLE_SQL
from tests import duck

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def con(sf001):
    return duck.connect(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, con, name):
    df = getattr(warehouse, name)(spark, sf001)
    got = duck.rows(df.collect())
    cols, want = duck.run(con, ORACLE_SQL[name])
    assert df.columns == cols
    assert got == want


ODD = [
    "enrich_keep_missing",
    "enrich_valid_only",
    "enrich_relational",
    "enrich_keep_missing_all_matches",
    "enrich_keep_missing_lenient",
    "join_dimension_pair",
    "dedup_dimension",
    "duplicate_lookup_ids",
    "repeated_click_lines",
    "match_rate",
    "reject_click_lines",
    "compare_enrichments",
    "campaign_daily_report",
    "device_last_click",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables_match_sql(spark, data_dir, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    df = getattr(warehouse, name)(spark, odd)
    cols, want = duck.run(duck.connect(odd), ORACLE_SQL[name])
    assert duck.rows(df.collect()) == want
