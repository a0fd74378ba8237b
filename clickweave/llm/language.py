"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import by_size, extended, plain_strings

#: Lengths of the n-grams, and the number of hash buckets for each length.
ORDERS, BUCKETS = (1, 2, 3), 1 << 15

#: The bucket of no n-gram, which has no weight.
NONE = len(ORDERS) * BUCKETS

#: Bytes or characters whose n-grams are handled at once, about.
PORTION = 1 << 20

#: Labelled rows that a model is fitted on at most, about.
SAMPLE_ROWS = 20_000

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed n-grams that start at each character, per order, and where each text starts.

    Two blanks follow each text; ``NONE`` stands for the n-grams that start there,
    since they would reach into the next text.
    """
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 2)])
    codes = np.frombuffer("  ".join([*texts.to_pylist(), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed, total = [], np.zeros(len(codes), np.uint32)
    for k in range(max(ORDERS)):
        total[: len(codes) - k] += codes[k:] * _FACTORS[k]
        if k + 1 in ORDERS:
            x = total ^ (total >> np.uint32(15))
            x = (x * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            x = x.astype(np.int64) + len(hashed) * BUCKETS
            x[starts[1:] - 1] = x[starts[1:] - 2] = NONE
            hashed.append(x)
    return hashed, starts


def _by_portion(texts: pa.Array) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
    """The rows that a portion of the n-grams belongs to, these n-grams, and where each row's start.

    Long texts come in several portions, so they need no more memory than short ones.
    """
    texts = pc.utf8_lower(plain_strings(texts))
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PORTION, prepend=-1, append=-1)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if sizes[a:b].sum() <= 2 * PORTION:
            hashed, starts = _grams(texts.slice(a, b - a))
            yield slice(a, b), hashed, starts[:-1]
            continue
        for i in range(a, b):
            text = texts[i].as_py()
            for at in range(0, max(1, len(text)), PORTION):
                hashed, _ = _grams(pa.array([text[at : at + PORTION + max(ORDERS) - 1]]))
                if at + PORTION < len(text):  # what starts later belongs to the next portion
                    hashed = [grams[:PORTION] for grams in hashed]
                yield slice(i, i + 1), hashed, np.zeros(1, np.int64)


class Model:
    """Log probabilities of every hash bucket under every language."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray) -> None:
        self.languages = languages
        shares = counts.reshape(len(languages), len(ORDERS), BUCKETS) + 0.05
        shares = np.log(shares / shares.sum(axis=2, keepdims=True))
        weights = shares.reshape(len(languages), -1).T.astype(np.float32)
        self.weights = np.vstack([weights, np.zeros((1, len(languages)), np.float32)])
        self.prior = np.log((texts + 1) / (texts + 1).sum())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        total = np.tile(self.prior, (len(texts), 1))
        for rows, hashed, starts in _by_portion(texts):
            for grams in hashed:
                total[rows] += np.add.reduceat(self.weights[grams], starts, axis=0, dtype=np.float64) / len(hashed)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit on the whole texts of at most about ``rows`` random labelled rows; None without any.

    Rows whose text or label is null are left out.  The sample is drawn by a
    hash of the text, so it does not depend on how the table is partitioned, and
    it holds copies of a row once, and at least one row.  Only n-gram counts, one
    array per task and language, leave the tasks.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    total, least = labelled.agg(F.count("*"), F.min("hash")).first()
    if not total:
        return None
    highest = max(least, min((1 << 63) - 1, (rows << 64) // total - (1 << 63)))
    picked = labelled.where(F.col("hash") <= highest).drop("hash").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        seen: dict[str, int] = {}
        for batch in by_size(batches, "text"):
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for label in set(labels):
                own = batch.column("text").filter(pa.array(labels == label))
                for _, hashed, _ in _by_portion(own):
                    found = np.bincount(np.concatenate(hashed), minlength=NONE + 1)[:NONE]
                    sums[label] = sums.get(label, 0) + found
                seen[label] = seen.get(label, 0) + len(own)
        yield pa.RecordBatch.from_pydict(
            {
                "label": pa.array(list(sums), pa.string()),
                "texts": pa.array([seen[x] for x in sums], pa.int64()),
                "counts": pa.array([sums[x].astype(np.int64).tobytes() for x in sums], pa.binary()),
            }
        )

    def add(key, table):
        counts = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"label": [key[0].as_py()], "texts": [pc.sum(table["texts"]).as_py()], "counts": pa.array([counts.tobytes()], pa.binary())})

    kind = "label string, texts long, counts binary"
    found = picked.mapInArrow(count, kind).groupBy("label").applyInArrow(add, kind).orderBy("label").collect()
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in found], np.float64)
    return Model([r.label for r in found], counts, np.array([r.texts for r in found], np.float64))


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Ties go to the language that sorts first.  Existing
    columns of these names are replaced; every whole text is read.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = extended(docs.schema, "lang_pred string, score double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in by_size(batches, text_col, 2 << 20):
            texts = batch.column(text_col)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names = np.full(len(texts), "und", object)
            best = np.zeros(len(texts))
            if model and len(texts):
                found = model.scores(texts)
                names[known] = np.array(model.languages, object)[found.argmax(axis=1)[known]]
                best[known] = found.max(axis=1)[known]
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(best)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(score, schema)
