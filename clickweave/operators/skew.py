"""Splitting hot keys, so that no task of a shuffled join gets more than its share of the facts.

A key is hot once it fills more than one average partition.  So there are always
fewer hot keys than partitions, however large the facts are, and the table of hot
keys can be broadcast.  A hot key's facts are dealt over as many pieces as they fill
partitions, and only its lookup rows are copied, once for each piece.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import store


def default_partitions(df: DataFrame) -> int:
    """The session's shuffle partitions, which are sized to the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def find_hot_keys(
    facts: DataFrame, key_columns: Mapping[str, str], partitions: int | None = None
) -> dict[str, DataFrame]:
    """For each lookup with hot keys, a table ``hot_key, pieces``; ``key_columns`` names the lookups' integer keys.

    One aggregation, partial in every task, counts all keys; null keys are not hot.
    Nothing but the names of the lookups reaches the driver.
    """
    if not key_columns:
        return {}
    partitions = partitions or default_partitions(facts)
    pairs = F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(c).alias("hot_key")) for name, c in key_columns.items()])
    average = max(1.0, facts.count() / partitions)
    counted = facts.select(F.inline(pairs)).where("hot_key is not null").groupBy("lookup", "hot_key").agg(F.count("*").alias("n"))
    pieces = F.ceil(F.col("n") / average).cast("int").alias("pieces")
    hot = store(counted.where(F.col("n") > average).select("lookup", "hot_key", pieces), "hot-keys")
    found = [r.lookup for r in hot.select("lookup").distinct().collect()]
    return {name: hot.where(F.col("lookup") == name).select("hot_key", "pieces") for name in found}


def deal_facts(facts: DataFrame, key: str, hot: DataFrame, row: Column, name: str) -> DataFrame:
    """Add ``name``, the piece of its hot key that a fact belongs to, by the number ``row``; 0 for other keys."""
    dealt = facts.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left")
    piece = F.coalesce(F.pmod(row, F.col("pieces").cast("long")), F.lit(0)).cast("int")
    return dealt.withColumn(name, piece).drop("hot_key", "pieces")


def copy_lookup(lookup: DataFrame, key: str, hot: DataFrame, name: str) -> DataFrame:
    """Lookup rows of hot keys once for each piece, numbered by ``name``; other rows once, with 0."""
    known = lookup.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left")
    pieces = F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)
    return known.withColumn(name, F.explode(pieces)).drop("hot_key", "pieces")
