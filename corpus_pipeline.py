"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
written as Parquet and read again for the next one.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import language, near_duplicates, packing, substrings
from clickweave.llm.encoding import tokenizer_path
from clickweave.session import store


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without any letters go.

    Without a labelled text to learn from, ``lang`` stays as it is.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = language.identify(docs, model)
    kept = predicted.where("lang_pred != 'und'").withColumn("lang", F.col("lang_pred"))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by a similarity of 0.8 or more, once."""
    return near_duplicates.drop_near_duplicates(docs, per_union=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts without one stay as they are, emptied ones go."""
    found = substrings.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    cut = found.where("n_removed < n_words or n_words = 0").withColumns(
        {
            "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
            "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")),
        }
    )
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language ID", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
