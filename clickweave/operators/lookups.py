"""Table operations on loaded lookups: latest name per ID, duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_id(lookup: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per ``keys``: the one with the highest ``line_no``.

    A NULL name still wins when its line is last.  ``max_by`` aggregates
    partially before the shuffle, so each task sends at most one row per ID.
    The result does not depend on partitioning since ``line_no`` is unique.
    """
    winner = F.max_by(F.struct("name", "line_no"), "line_no").alias("w")
    return lookup.groupBy(*keys).agg(winner).select(*keys, "w.name", "w.line_no")


def dedup_dimension(dimension: DataFrame) -> DataFrame:
    """``lookup, id, name, line_no``: the last export line of every lookup ID."""
    return latest_per_id(dimension, ("lookup", "id"))


def duplicate_lookup_ids(dimension: DataFrame) -> DataFrame:
    """Lookup IDs carried by two or more loaded lines, with their first and last names.

    ``n_names`` counts distinct non-NULL names compared exactly.
    """
    return (
        dimension.groupBy("lookup", "id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("name").alias("n_names"),
            F.min_by(F.struct("name"), "line_no").alias("first"),
            F.max_by(F.struct("name"), "line_no").alias("last"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "lookup",
            "id",
            "n_lines",
            "n_names",
            F.col("first.name").alias("first_name"),
            F.col("last.name").alias("last_name"),
        )
    )
