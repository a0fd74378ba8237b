"""The text jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import ans, byte_bpe, centroids, language, packing, search, substrings, token_counts, vector_codes, warc
from clickweave.llm.encoding import ranked, tokenizer_path
from clickweave.llm.integer_vectors import add_group_sum
from clickweave.llm.line_rules import apply_rules
from clickweave.llm.near_duplicates import near_duplicates
from clickweave.llm.vectors import similar_vectors
from clickweave.llm.words import by_size
from clickweave.session import fresh_dir, store

#: Input text that one task of an ordered write handles, about.
TASK_BYTES = 32 << 20


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar by 0.85 or more."""
    return near_duplicates(_documents(spark, tables))


def find_similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth document."""
    docs = _documents(spark, tables).select(F.col("doc_id").alias("id"), "text")
    found = search.top_k(docs.where("id % 50 = 0"), docs)
    return found.withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece."""
    path = tokenizer_path("word_bpe_49k.json")
    return packing.pack(_documents(spark, tables), path, end_id=2, keep_ids=False).drop("ids")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document holds."""
    docs = _documents(spark, tables).select("doc_id", "text")
    kept = substrings.remove_repeats(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all texts with the multilingual byte-level vocabulary and decode them again; digests of both."""
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode(_documents(spark, tables), path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = ranked(path)
        for batch in by_size(batches, "ids"):
            ids = [np.frombuffer(x, np.uint32) for x in batch.column("ids").to_pylist()]
            texts = [",".join(map(str, x.tolist())).encode() for x in ids]
            raw = [byte_bpe.decode_ids(x, table) for x in ids]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
                    "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in raw],
                }
            )

    return tokens.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def predict_language(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language from its text; a quarter of the documents is held out of training."""
    docs = _documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    predicted = language.identify(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list what the archives hold."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = warc.read_archives(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 4096 tokens."""
    docs = _documents(spark, tables).select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(sized, tokenizer_path("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def write_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to compressed token files in id order, and describe what they hold."""
    docs, path = _documents(spark, tables), fresh_dir(spark, "tokens")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ans.write_tokens(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0, partitions=int(size // TASK_BYTES) + 1)
    tokens = ans.read_tokens(spark, path)
    return tokens.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def compress_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Replace all embeddings by codes of four bytes, with their errors and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    books = vector_codes.fit(vectors)
    coded = store(vector_codes.encode(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    return add_group_sum(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256")
    )


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of all documents, and whether they pass the line and document rules."""
    judged = apply_rules(_documents(spark, tables).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def cluster_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Group all embeddings into 40 clusters, with distances, their sums and a digest of each centroid."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    middles = centroids.fit(vectors, dimensions=64, clusters=40, rounds=5, seed="2:")
    found = store(centroids.assign(vectors, middles).select("vec_id", "cluster", "distance"), "clusters")
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(i, s, sum(sums.values()), _digest(middles[i])) for i, s in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _digest(integers: np.ndarray) -> str:
    """SHA-256 of the integers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, integers.ravel().tolist())).encode()).hexdigest()
