"""The month jobs on hand-built rows: which clicks survive and which names they get."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from dataclasses import replace

from clickweave.operators import enrich as policies
from clickweave.plans.jobs import enrich_month
from tests.edge_rows import CASES, N, case, click_frame, exports, wide

FAILURES = (PySparkException, Py4JJavaError)

# The edge rows are tiny; broadcasting them skips the size check.
KEEP_MISSING = replace(policies.KEEP_MISSING, strategy="broadcast")
VALID_ONLY = replace(policies.VALID_ONLY, strategy="broadcast")
RELATIONAL = replace(policies.RELATIONAL, strategy="broadcast")
KEEP_MISSING_ALL_MATCHES = replace(policies.KEEP_MISSING_ALL_MATCHES, strategy="broadcast")


def names_by_case(df):
    return Counter((r["site_id"], r["campaign_name"]) for r in df.collect())


@pytest.fixture(scope="module")
def lines(spark):
    return click_frame(spark, [line for _, line in CASES])


def test_keep_missing_rows(spark, lines):
    got = names_by_case(enrich_month(lines, exports(spark), KEEP_MISSING))
    assert got == Counter(
        {
            ("c01", '"one"'): 1,
            ("c02", '"one"'): 1,
            ("c05", None): 1,
            ("c06", None): 1,
            ("c07", '"one"'): 1,
            ("c08", '"new"'): 1,
            ("c09", '"one"'): 1,
            ("c10", None): 1,
            ("c11", None): 1,
            ("c12", None): 1,
            ("c13", '"sliced"'): 1,
            ("c16", '"one"'): 1,
            ("c17", '"one"'): 1,
        }
    )


def test_valid_only_rows(spark, lines):
    got = names_by_case(enrich_month(lines, exports(spark), VALID_ONLY))
    assert sum(got.values()) == 11
    assert ("c06", None) not in got and ("c07", '"one"') not in got
    assert got[("c08", '"new"')] == 1


def test_relational_rows_multiply_on_repeated_ids(spark, lines):
    got = names_by_case(enrich_month(lines, exports(spark), RELATIONAL))
    assert sum(got.values()) == 12
    assert got[("c08", '"old"')] == 1 and got[("c08", '"new"')] == 1


def test_keep_missing_all_matches(spark, lines):
    got = names_by_case(enrich_month(lines, exports(spark), KEEP_MISSING_ALL_MATCHES))
    assert sum(got.values()) == 14
    assert got[("c06", None)] == 1 and got[("c08", '"old"')] == 1


def test_keys_are_output_as_written(spark, lines):
    rows = enrich_month(lines, exports(spark), KEEP_MISSING).where("site_id = 'c09'").collect()
    assert rows[0]["campaign_id"] == "001"
    full = rows[0].asDict()
    assert full["publisher_name"] == '"pub one"'
    assert full["country_name"] == '"Nexteria"'
    assert full["user_agent"] == '"Agent/1.0 (a, b)"'
    assert list(full) == [
        "campaign_name", "publisher_name", "is_unique", "device_id", "device_id_hash", "user_agent",
        "device_os", "device_os_version", "sub_publisher_name", "sub_site_name", "sub_campaign_name",
        "country_name", "site_id", "campaign_id", "publisher_id", "sub_publisher_id", "sub_site_id",
        "sub_campaign_id",
    ]


def test_missing_marker_in_payload_becomes_null(spark):
    df = click_frame(spark, [case("p1", f104=N, f68="")])
    row = enrich_month(df, exports(spark), KEEP_MISSING).collect()[0]
    assert row["is_unique"] is None
    assert row["device_id"] == ""


@pytest.mark.parametrize("bad", ["abc", '"1"', "1.0", "2147483648", "", " 1"])
def test_malformed_key_fails_keep_missing_and_drops_valid_only(spark, bad):
    df = click_frame(spark, [case("bad", f20=bad), case("good")])
    with pytest.raises(FAILURES):
        enrich_month(df, exports(spark), KEEP_MISSING).collect()
    kept = [r["site_id"] for r in enrich_month(df, exports(spark), VALID_ONLY).collect()]
    assert kept == ["good"]


def test_malformed_key_out_of_range_is_harmless(spark):
    df = click_frame(spark, [case("late", f20="abc", f123='"2014-07-02 00:00:00"'), case("good")])
    kept = [r["site_id"] for r in enrich_month(df, exports(spark), KEEP_MISSING).collect()]
    assert kept == ["good"]


@pytest.mark.parametrize("bad_time", [N, '"soon"'])
def test_unreadable_time_fails(spark, bad_time):
    df = click_frame(spark, [case("t", f123=bad_time)])
    for options in (KEEP_MISSING, VALID_ONLY):
        with pytest.raises(FAILURES):
            enrich_month(df, exports(spark), options).collect()


def test_unreadable_time_in_short_line_is_dropped(spark):
    df = click_frame(spark, [case("short", width=154, f123='"soon"'), case("good")])
    kept = [r["site_id"] for r in enrich_month(df, exports(spark), KEEP_MISSING).collect()]
    assert kept == ["good"]


@pytest.mark.parametrize("bad_id", ['""', N, '"x"'])
def test_bad_campaign_id_fails(spark, bad_id):
    df = click_frame(spark, [case("c01")])
    ex = exports(spark, [wide({0: '"1"', 5: '"one"'}, 47), wide({0: bad_id, 5: '"bad"'}, 47)])
    for options in (KEEP_MISSING, VALID_ONLY):
        with pytest.raises(FAILURES):
            enrich_month(df, ex, options).collect()


def test_short_publisher_line_fails(spark):
    df = click_frame(spark, [case("c01")])
    ex = exports(spark, publisher_export=[wide({0: '"1"', 5: '"pub"'}, 6)])
    with pytest.raises(FAILURES):
        enrich_month(df, ex, KEEP_MISSING).collect()


def test_result_does_not_depend_on_session_time_zone(spark, lines):
    before = names_by_case(enrich_month(lines, exports(spark), KEEP_MISSING))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = names_by_case(enrich_month(lines, exports(spark), KEEP_MISSING))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_lenient_job_quarantines_malformed_keys_in_one_write(spark, scratch):
    from clickweave.plans.jobs import enrich_month_with_quarantine

    bad = case("bad", f36="1x")
    df = click_frame(spark, [case("good"), bad, case("missing", f20=N)])
    rows, held = enrich_month_with_quarantine(df, exports(spark), f"{scratch}/out")
    assert sorted(r["site_id"] for r in rows.collect()) == ["good", "missing"]
    assert [r["line"] for r in held.collect()] == [bad]
    clean = click_frame(spark, [case("good")])
    rows, held = enrich_month_with_quarantine(clean, exports(spark), f"{scratch}/out2")
    assert rows.count() == 1 and held.count() == 0
