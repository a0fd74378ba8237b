"""The enrichment operator: resolve a fact table's ID columns to names.

One left join per lookup.  Four independent options decide the answer and
the plan:

- ``strategy``: ``broadcast`` replicates each lookup to every task and never
  shuffles the facts; ``merge`` and ``shuffle_hash`` shuffle both sides on
  the key; ``auto`` measures each lookup first and broadcasts only those
  whose measured size is within ``broadcast_limit_bytes``.
- ``missing``: ``keep`` or ``drop`` facts whose key holds the missing marker.
- ``malformed``: ``error`` fails the job on a key that is neither the marker
  nor a strict 32-bit integer; ``drop`` removes such facts instead;
  ``unmatched`` keeps them with that key unmatched (for callers that route
  such facts elsewhere themselves).
- ``duplicates``: ``last`` keeps the name from the highest ``line_no`` per
  ID, so every fact yields one row; ``all`` joins every matching line, so
  repeated IDs multiply rows.

The strategy never changes the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.cleaning import INT_PATTERN, NULL_MARKER
from clickweave.layout import ENRICHED_COLUMNS, LOOKUPS, LookupLayout
from clickweave.operators.lookups import latest_per_id
from clickweave.operators.skew import copy_lookup, deal_facts, find_hot_keys
from clickweave.session import store

STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash")

# Shuffled NULL keys would all hash to one partition.  They never match, so
# each is given a distinct value below the 32-bit range instead, spread by a
# hash of the row; 2**20 slots keep the spread wide at any scale.
_NULL_SPREAD_SLOTS = 1 << 20
_NULL_SPREAD_BASE = -(1 << 31) - 1

# Per-row overhead assumed when measuring a lookup for broadcasting, bytes.
_ROW_OVERHEAD = 48


@dataclass(frozen=True)
class EnrichOptions:
    """How ``enrich`` joins and which facts it keeps (see the module docstring).

    ``split_hot_keys``: in shuffled joins, a key that fills more than one
    average shuffle partition is split into about as many pieces as it fills,
    and its lookup rows are copied once per piece; without it, skew is left
    to adaptive execution alone.
    """

    strategy: str = "auto"
    missing: str = "keep"
    malformed: str = "error"
    duplicates: str = "last"
    broadcast_limit_bytes: int | None = None
    split_hot_keys: bool = True

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}, got {self.strategy!r}")
        if self.missing not in ("keep", "drop"):
            raise ValueError(f"missing must be 'keep' or 'drop', got {self.missing!r}")
        if self.malformed not in ("error", "drop", "unmatched"):
            raise ValueError(f"malformed must be 'error', 'drop' or 'unmatched', got {self.malformed!r}")
        if self.duplicates not in ("last", "all"):
            raise ValueError(f"duplicates must be 'last' or 'all', got {self.duplicates!r}")


# The four policies of the month jobs.
KEEP_MISSING = EnrichOptions(strategy="auto", missing="keep", malformed="error", duplicates="last")
VALID_ONLY = EnrichOptions(strategy="auto", missing="drop", malformed="drop", duplicates="last")
RELATIONAL = EnrichOptions(strategy="auto", missing="drop", malformed="drop", duplicates="all")
KEEP_MISSING_ALL_MATCHES = EnrichOptions(strategy="auto", missing="keep", malformed="error", duplicates="all")
KEEP_MISSING_LENIENT = EnrichOptions(strategy="auto", missing="keep", malformed="drop", duplicates="last")


def broadcast_limit(spark: SparkSession, options: EnrichOptions) -> int:
    """The bytes that ``auto`` broadcasts for all lookups together.

    By default the session's ``spark.sql.autoBroadcastJoinThreshold``, where
    -1 turns broadcasts off.
    """
    if options.broadcast_limit_bytes is not None:
        return options.broadcast_limit_bytes
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    if setting.startswith("-"):
        return int(setting)
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting))


def measure_lookups(named: Mapping[str, DataFrame]) -> dict[str, int]:
    """Bytes each lookup's ``name`` column occupies, measured by one small job.

    The figure counts every name's bytes plus a fixed per-row overhead, so it
    bounds the size of the hash table a broadcast would ship.  All lookups
    are measured in one grouped aggregation that runs partially in every
    scan task.
    """
    if not named:
        return {}
    parts = [df.select(F.lit(name).alias("lookup"), F.col("name")) for name, df in named.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    size = F.coalesce(F.octet_length("name"), F.lit(0)) + _ROW_OVERHEAD
    measured = rows.groupBy("lookup").agg(F.sum(size).cast("long").alias("bytes")).collect()
    out = {name: 0 for name in named}
    out.update({r["lookup"]: int(r["bytes"]) for r in measured})
    return out


def fits_broadcast(df: DataFrame, row_bytes: int, options: EnrichOptions | None = None) -> bool:
    """Whether the counted size of ``df`` is within the broadcast limit.

    The size is ``row_bytes`` per counted row, so it is a bound only for
    rows of fixed width (IDs, keys); name-carrying lookups are measured with
    :func:`measure_lookups` instead.
    """
    return df.count() * row_bytes <= broadcast_limit(df.sparkSession, options or EnrichOptions())


def size_checked(df: DataFrame, row_bytes: int, options: EnrichOptions | None = None) -> DataFrame:
    """``df`` marked for broadcast if :func:`fits_broadcast` allows it, else for a merge join."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes, options) else df.hint("merge")


def _key_value(raw: Column) -> Column:
    return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))


def _spread_key(key: Column, row_hash: Column) -> Column:
    spread = F.lit(_NULL_SPREAD_BASE).cast("long") - F.pmod(row_hash, F.lit(_NULL_SPREAD_SLOTS))
    return F.coalesce(key.cast("long"), spread)


def stage_facts(df: DataFrame, label: str = "enrich-facts") -> DataFrame:
    """Store the facts once in the shared folder before several passes read them.

    Hot-key counting and the joins then read the compact stored columns
    instead of re-parsing the raw input.
    """
    return store(df, label)


def enrich(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    options: EnrichOptions = KEEP_MISSING,
    layouts: tuple[LookupLayout, ...] = LOOKUPS,
    output_columns: tuple[str, ...] = ENRICHED_COLUMNS,
) -> DataFrame:
    """Attach each lookup's name to ``facts`` and return ``output_columns``.

    ``facts`` holds the key columns named by ``layouts`` as raw text (the
    missing marker as text or NULL) plus any payload columns.  ``lookups``
    maps each layout's ``lookup`` to a DataFrame ``line_no, id, name``.
    Keys match IDs by integer value and are output as written; the marker
    becomes NULL in the output.  All lookups call their columns ``id`` and
    ``name``; each is joined under its own alias, which tells them apart.

    Two small jobs may run before the result is returned: the size check of
    the lookups (``auto``), and, when some lookup is shuffled and
    ``split_hot_keys`` is set, the staging of the facts in the shared folder
    with one count of their hot keys.
    """
    spark = facts.sparkSession
    df = facts
    keys = {lk.lookup: f"__key_{lk.lookup}" for lk in layouts}

    conds: list[Column] = []
    for lk in layouts:
        raw = F.col(lk.key_column)
        missing = raw.isNull() | (raw == F.lit(NULL_MARKER))
        value = _key_value(raw)
        if options.missing == "drop":
            conds.append(~missing)
        if options.malformed == "drop":
            conds.append(missing | value.isNotNull())
    if conds:
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        df = df.where(cond)

    if options.malformed == "error":
        # A filter stays in the plan whatever becomes of the joins and columns.
        for lk in layouts:
            raw = F.col(lk.key_column)
            bad = raw.isNotNull() & (raw != F.lit(NULL_MARKER)) & _key_value(raw).isNull()
            message = F.concat(F.lit(f"{lk.key_column} is neither {NULL_MARKER} nor an integer: "), raw)
            df = df.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    df = df.select("*", *[_key_value(F.col(lk.key_column)).cast("int").alias(keys[lk.lookup]) for lk in layouts])

    strategies = {lk.lookup: options.strategy for lk in layouts}
    if options.strategy == "auto":
        # Measured before deduplication: an upper bound that needs no shuffle.
        sizes = measure_lookups({lk.lookup: lookups[lk.lookup] for lk in layouts})
        left = broadcast_limit(spark, options)
        for name, size in sorted(sizes.items(), key=lambda item: item[1]):
            strategies[name] = "broadcast" if size <= left else "merge"
            left -= size

    dims: dict[str, DataFrame] = {}
    for lk in layouts:
        dim = lookups[lk.lookup].select("id", "name", "line_no")
        if options.duplicates == "last":
            dim = latest_per_id(dim)
        dims[lk.lookup] = dim.select("id", "name")

    shuffled = [lk for lk in layouts if strategies[lk.lookup] != "broadcast"]
    hot: dict[str, DataFrame] = {}
    if shuffled:
        staged = options.split_hot_keys and not df.isStreaming
        # Stored with the rows, a number of their own parts equal rows too and
        # stays the same when a task runs again.
        own = [F.monotonically_increasing_id()] if staged else [F.col(c) for c in facts.columns]
        df = df.select("*", F.xxhash64(*own).alias("__row_hash"))
        if staged:
            df = stage_facts(df)
            hot = find_hot_keys(df, {lk.lookup: keys[lk.lookup] for lk in shuffled})

    # Shuffled joins first, while rows are narrow; broadcast joins add
    # their names afterwards without moving rows.
    df = df.alias("facts")
    for lk in sorted(layouts, key=lambda lk: strategies[lk.lookup] == "broadcast"):
        key, strategy, dim = keys[lk.lookup], strategies[lk.lookup], dims[lk.lookup]
        same = F.col(f"{lk.lookup}.id") == F.col(f"facts.{key}")
        if strategy == "broadcast":
            df = df.join(F.broadcast(dim).alias(lk.lookup), same, "left")
            continue
        spread, salt = f"__spread_{lk.lookup}", f"__salt_{lk.lookup}"
        df = df.select("*", _spread_key(F.col(f"facts.{key}"), F.col("__row_hash")).alias(spread))
        same = F.col(f"{lk.lookup}.id").cast("long") == F.col(spread)
        if lk.lookup in hot:
            df = deal_facts(df, f"facts.{key}", hot[lk.lookup], F.col("__row_hash"), salt)
            dim = copy_lookup(dim, "id", hot[lk.lookup], "__dim_salt")
            same = same & (F.col(salt) == F.col(f"{lk.lookup}.__dim_salt"))
        df = df.join(dim.hint(strategy).alias(lk.lookup), same, "left")

    names = {lk.name_column: F.col(f"{lk.lookup}.name") for lk in layouts}
    texts = {name for name, kind in facts.dtypes if kind == "string"}
    out = []
    for c in output_columns:
        if c in names:
            out.append(names[c].alias(c))
        elif c in texts:
            out.append(F.nullif(F.col(f"facts.{c}"), F.lit(NULL_MARKER)).alias(c))
        else:
            out.append(F.col(f"facts.{c}"))
    return df.select(*out)
