"""Loading the ID-to-name lookups from their wide text exports.

An export is a DataFrame of ``line_no bigint, line string``: ``line_no`` is
the line's position in the export and defines which of two lines with the
same ID is later.  Field 0 holds the ID wrapped in one character on each
side (normally double quotes), which is removed blindly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.cleaning import INT_PATTERN, null_marker, unwrap
from clickweave.layout import LOOKUPS, LookupLayout
from clickweave.sources.fields import field, with_fields


def _guard(layout: LookupLayout, n: Column, raw_id: Column) -> Column:
    cond = F.lit(True)
    if layout.width is not None:
        cond = cond & (n == layout.width)
    if layout.min_id_chars is not None:
        cond = cond & (F.char_length(raw_id) >= layout.min_id_chars)
    return cond


def _checked_id(layout: LookupLayout, n: Column, id_text: Column, line_no: Column) -> Column:
    """The integer ID of a kept line; a short line or a non-integer ID fails the job."""
    where = F.concat(F.lit(f"{layout.export} line "), line_no.cast("string"))
    return (
        F.when(
            n <= layout.name_pos,
            F.raise_error(F.concat(where, F.lit(f" has no name field {layout.name_pos}"))),
        )
        .when(id_text.rlike(INT_PATTERN) & id_text.try_cast("int").isNotNull(), id_text.try_cast("int"))
        .otherwise(
            F.raise_error(F.concat(where, F.lit(": ID is not an integer: "), F.coalesce(id_text, F.lit("NULL"))))
        )
        .cast("int")
    )


def _split_export(export: DataFrame) -> DataFrame:
    return with_fields(export.select("line_no", "line")).select(
        "line_no", F.size("fields").cast("int").alias("n_fields"), "fields"
    )


def load_lookup(export: DataFrame, layout: LookupLayout) -> DataFrame:
    """``line_no, id, name`` for every export line that passes the lookup's guards.

    Repeated IDs and repeated lines are kept.  Names are as written, quotes
    included, with the missing-value marker as NULL.
    """
    df = _split_export(export)
    n = F.col("n_fields")
    raw_id = field("fields", 0)
    kept = df.where(_guard(layout, n, raw_id))
    return kept.select(
        "line_no",
        _checked_id(layout, n, unwrap(raw_id), F.col("line_no")).alias("id"),
        null_marker(field("fields", layout.name_pos)).alias("name"),
    )


def load_lookups(
    exports: Mapping[str, DataFrame], layouts: tuple[LookupLayout, ...] = LOOKUPS
) -> dict[str, DataFrame]:
    """Load each lookup from ``exports``, keyed by export table name."""
    return {lk.lookup: load_lookup(exports[lk.export], lk) for lk in layouts}


def load_dimension(
    exports: Mapping[str, DataFrame], layouts: tuple[LookupLayout, ...] = LOOKUPS
) -> DataFrame:
    """All lookups as one table ``lookup, line_no, id, name``."""
    parts = [
        load_lookup(exports[lk.export], lk).select(F.lit(lk.lookup).alias("lookup"), "line_no", "id", "name")
        for lk in layouts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_rejects(
    exports: Mapping[str, DataFrame], layouts: tuple[LookupLayout, ...] = LOOKUPS
) -> DataFrame:
    """Export lines that fail their lookup's row guards, with the reason.

    ``width`` when the field count is wrong, else ``id`` when the ID field is
    too short.  Only lookups that have guards contribute.
    """
    parts = []
    for lk in layouts:
        if lk.width is None and lk.min_id_chars is None:
            continue
        df = _split_export(exports[lk.export])
        n = F.col("n_fields")
        raw_id = field("fields", 0)
        reason = F.lit(None).cast("string")
        if lk.min_id_chars is not None:
            reason = F.when(F.char_length(raw_id) < lk.min_id_chars, F.lit("id")).otherwise(reason)
        if lk.width is not None:
            reason = F.when(n != lk.width, F.lit("width")).otherwise(reason)
        parts.append(
            df.select(F.lit(lk.lookup).alias("lookup"), "line_no", "n_fields", reason.alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unwrapped_ids(
    exports: Mapping[str, DataFrame], layouts: tuple[LookupLayout, ...] = LOOKUPS
) -> DataFrame:
    """Field 0 of every export line and its unwrapped text, for all lookups.

    ``raw_id`` is the text before the first tab (the whole line if none);
    ``id_text`` drops its first and last character, NULL when shorter than two.
    """
    parts = []
    for lk in layouts:
        raw = F.substring_index(F.col("line"), "\t", 1)
        parts.append(
            exports[lk.export].select(
                F.lit(lk.lookup).alias("lookup"), "line_no", raw.alias("raw_id"), unwrap(raw).alias("id_text")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
