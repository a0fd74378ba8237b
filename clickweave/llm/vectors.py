"""Groups of similar vectors: randomly rotated binary codes, then exact cosines where those leave a doubt.

1. Vectors are rotated at random and reduced to signs.  Vectors that agree in
   all signs of a band are candidates; how many signs and bands there are follows
   from the number of vectors, so that a pair at the threshold is missed once in
   a million and a band still tells unrelated vectors apart.
2. Candidates whose codes are close enough form families.
3. Within a family a code and its correction factor give an unbiased estimate of
   the inner product with any vector, and an error bound.  Where the bound allows
   a link, the cosine is computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.clusters import compare, components, in_blocks
from clickweave.session import store

#: Share of linked pairs that no band may find, and signs in a stored code.
MISSED, CODE = 1e-6, 256

#: Standard errors that estimates may be off.
SPARE = 5.5


def rotations(dimensions: int, count: int) -> np.ndarray:
    """``count`` random directions, orthogonal within each ``dimensions`` of them."""
    rng = np.random.default_rng(dimensions)
    parts = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-count // dimensions))]
    return np.concatenate(parts, axis=1)[:, :count]


def _matrix(values: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors as rows of length 1, shorter ones padded with zeros; unusable ones are NaN."""
    lengths = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(values)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(values), dimensions))
    out[row, column] = flat
    largest = np.abs(out).max(axis=1, initial=0)
    with np.errstate(all="ignore"):
        out /= largest[:, None]  # keeps the squares within range
        out /= np.sqrt((out * out).sum(axis=1))[:, None]
    return out


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine`` and find their components.

    Returns for each row ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept``, true for
    that one vector.  Null and zero vectors, and those that hold null or
    non-finite values, are linked with nothing.  Ids must be integers and unique.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where("id is not null")
    total, dimensions = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not dimensions or dimensions < 1:
        dimensions = 1
    agree = 1 - math.acos(cosine) / math.pi
    signs = max(8, math.ceil(math.log2(max(1, total) / 16)))
    bands = math.ceil(math.log(MISSED) / math.log1p(-(agree**signs)))
    usable = rows.where("v is not null and size(v) > 0 and not exists(v, x -> x is null)")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotations(dimensions, max(CODE, signs * bands))
        for batch in batches:
            unit = _matrix(batch.column("v"), dimensions)
            good = np.isfinite(unit).all(axis=1)
            bits = unit[good] @ turn > 0
            code = np.packbits(bits[:, :CODE], axis=1)
            own = bits[:, : signs * bands].reshape(-1, bands, signs)
            keys = np.packbits(own, axis=2)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").filter(pa.array(good)),
                    "code": pa.array([c.tobytes() for c in code], pa.binary()),
                    "keys": pa.array([[k.tobytes() for k in row] for row in keys], pa.list_(pa.binary())),
                }
            )

    coded = usable.mapInArrow(codes, "id long, code binary, keys array<binary>")
    banded = coded.select("id", "code", F.posexplode("keys").alias("n", "key"))
    banded = store(banded.select("id", "code", F.xxhash64("n", "key").alias("band")), "codes")
    apart = CODE * (1 - agree)
    most = apart + SPARE * math.sqrt(apart * agree)

    def near(table: pa.Table) -> np.ndarray:
        raw = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(len(table), -1)
        sign = np.unpackbits(raw, axis=1).astype(np.float32) * 2 - 1
        return (CODE - sign @ sign.T) / 2 <= most

    found = components(compare(in_blocks(banded, "band", "id"), "band", "id", near))
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    families = found.unionByName(roots).select(F.col("node").alias("id"), F.col("component").alias("family"))

    def linked(table: pa.Table) -> np.ndarray:
        unit = _matrix(pa.concat_arrays(table["v"].chunks), dimensions)
        turn = rotations(dimensions, dimensions)
        turned = unit @ turn
        code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dimensions)
        factor = (code * turned).sum(axis=1)  # inner product of a vector and its own code
        estimate = turned @ code.T / factor
        error = SPARE * np.sqrt(np.maximum(0, 1 - factor**2) / max(1, dimensions - 1)) / factor
        doubt = estimate + error >= cosine
        a, b = np.nonzero(np.triu(doubt & doubt.T, 1))
        out = np.zeros(doubt.shape, bool)
        for k in range(0, len(a), 1 << 17):
            i, j = a[k : k + (1 << 17)], b[k : k + (1 << 17)]
            out[i, j] = (unit[i] * unit[j]).sum(axis=1) >= cosine
        return out | out.T

    links = store(compare(in_blocks(usable.join(families, "id"), "family", "id"), "family", "id", linked), "links")
    counts = links.groupBy("a").agg(F.sum("links").alias("n_links"))
    out = rows.select("id").join(counts, F.col("id") == F.col("a"), "left").drop("a")
    out = out.join(components(links), F.col("id") == F.col("node"), "left")
    out = out.withColumn("component_id", F.coalesce("component", "id"))
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id", (F.col("id") == F.col("component_id")).alias("kept"),
    )
