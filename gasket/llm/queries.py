"""Ready-made runs of the text and embedding operators over a folder of tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasket.llm import ann, encoding, infill, line_dedup, merkle, packing, phrase_dedup, quality, simhash, suffix_dedup, top_k, toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    found = encoding.encode_documents(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"))


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their log weights."""
    docs = _table(spark, sf_dir, "documents")
    model = quality.fit(docs, _table(spark, sf_dir, "labels"))
    return quality.select(docs.select("doc_id", "text"), model).select("doc_id", "log_weight")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without runs of lines that stand earlier in the table."""
    return line_dedup.drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere."""
    found = phrase_dedup.drop_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that stand elsewhere."""
    found = suffix_dedup.drop_repeated_strings(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return ann.nearest_neighbours(_table(spark, sf_dir, "embeddings"))


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 largest integer inner products for every fiftieth embedding."""
    return top_k.largest_products(_table(spark, sf_dir, "embeddings"))


def documents_with_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's proof in the table's Merkle manifest, tried on documents of which a fifth has been tampered with.

    Tampering, which the check must notice, lower-cases a text's A-Z.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, sf_dir, "documents").select(*columns)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(tampered, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    docs = docs.withColumn("seen", merkle.row_digest(*map(F.col, columns[:-1]), text))
    found = merkle.manifest(docs, "source", "doc_id", columns, keep=("doc_id", "seen"))
    found = found.withColumn("folded_root", merkle.fold(F.col("seen"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof(F.col("path")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document in its fill-in-the-middle form and of the text restored from it."""
    found = infill.cut_middles(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the documents, marked ``held_out``, is kept out of the training."""
    docs, held_out = _table(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = toxicity.fit(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, scorer).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
