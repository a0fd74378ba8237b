"""Joining tables stored bucketed and sorted on the join key.

Both sides are written once as bucketed tables with equal bucket counts;
the join then reads matching buckets side by side with no exchange.  A hot
key would put all its facts in one bucket, so rows are bucketed by the key
and a piece number: a key that fills more than one average bucket is dealt
over as many pieces as it fills (one counting pass finds such keys), and
facts without a key, which never match, over all buckets.  Only the hot
keys' lookup rows are stored once per piece; the fact side is not copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.skew import copy_lookup, deal_facts, default_partitions, find_hot_keys
from clickweave.session import store


def write_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` at ``path`` as table ``table``, bucketed and sorted on ``keys``.

    The rows are first hash-partitioned on ``keys`` into ``buckets`` tasks,
    the same hash the bucketing uses, so each bucket is written by one task
    as one file; without it every task would write a file per bucket.  This
    is the one shuffle bucketing pays, so later joins need none.
    """
    (
        df.repartition(buckets, *keys)
        .write.mode("errorifexists")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def join_stored(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join two stored bucketed tables on ``(key, salt)`` by merging buckets."""
    lk = lookup.hint("merge")
    joined = facts.join(lk, [key, "__salt"], "left")
    return joined.drop("__salt")


def bucketed_left_join(
    spark: SparkSession, facts: DataFrame, lookup: DataFrame, key: str, folder: str, *, buckets: int | None = None
) -> DataFrame:
    """Store both sides bucketed on ``key`` under ``folder`` and left-join them there.

    ``facts`` and ``lookup`` must both carry ``key``, an integer; facts with a
    NULL key stay in the result with NULL lookup columns.  ``buckets`` defaults
    to the session's shuffle partitions, which are sized to the data.
    """
    buckets = buckets or default_partitions(facts)
    tag = uuid.uuid4().hex[:12]
    # Stored, a number of each row's own stays the same when a task runs again.
    staged = store(facts.withColumn("__row", F.xxhash64(F.monotonically_increasing_id())), "bucketed-facts")
    hot = find_hot_keys(staged, {"facts": key}, buckets).get("facts")
    piece = F.when(F.col(key).isNull(), F.pmod("__row", F.lit(buckets))).otherwise(0).cast("int")
    dealt, copied = staged.withColumn("__salt", piece), lookup.withColumn("__salt", F.lit(0))
    if hot is not None:
        dealt = deal_facts(dealt, key, hot, F.col("__row"), "__piece")
        dealt = dealt.withColumn("__salt", F.greatest("__salt", "__piece")).drop("__piece")
        copied = copy_lookup(lookup, key, hot, "__salt")
    keys = [key, "__salt"]
    stored_facts = write_bucketed(dealt.drop("__row"), f"bucketed_facts_{tag}", f"{folder}/facts", keys, buckets)
    stored_lookup = write_bucketed(copied, f"bucketed_lookup_{tag}", f"{folder}/lookup", keys, buckets)
    return join_stored(stored_facts, stored_lookup, key)
