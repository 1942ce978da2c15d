"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` writes each stage's result as
Parquet in the shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasket.llm import line_dedup, packing, phrase_dedup, quality, simhash
from gasket.session import scratch_dir


def _with_text_of(found: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought up to date."""
    if "n_chars" in columns:
        found = found.withColumn("n_chars", F.length("text").cast("long"))
    return found.select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good and not toxic."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.select(docs, model).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(docs)
    return _with_text_of(found.where("removed_lines = 0 or trim(text) <> ''"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Equal rows count once.  Different texts under one id stay together or go
    together.  Documents without an id come after all others, in the order of
    a hash of their text.
    """
    late = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)  # above any id in use
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), late).alias("key"), "text")
    firsts = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).select(
        F.col("component_id").alias("key")).distinct()
    return keyed.join(firsts, "key", "left_semi").dropDuplicates(["key", "text"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words that stand elsewhere in the corpus, and documents of which nothing is left.

    Null and empty texts come out empty; they lose nothing and stay.
    """
    found = phrase_dedup.drop_repeated_passages(docs)
    return _with_text_of(found.where(F.col("n_removed").eqNullSafe(0) | F.col("text").rlike(r"\S")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
