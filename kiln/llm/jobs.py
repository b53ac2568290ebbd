"""Each operator applied to its whole standard table.

Every function takes the session and the folder that holds the tables, and
returns digests of the operator's result, one row per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, exact, fim, jaccard, language, leaks, lines, packing, passages, quality, toxicity, vectors
from kiln.llm.common import crc_bucket, table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    return bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts. The upper half of the id range is the snapshot, the rest the new batch, rows without an id too."""
    docs = table(spark, folder, "documents")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    return exact.deduplicate_batch(docs.where(F.col("doc_id") > middle), docs.where((F.col("doc_id") <= middle) | F.col("doc_id").isNull()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents teaches nothing and tests the model."""
    docs = table(spark, folder, "documents")
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents teaches nothing and tests the model."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = crc_bucket(F.col("doc_id"), 4) == 2
    drawn, toxic_share = toxicity.draw(labels.where(~held_out))
    # at most twice toxicity.SAMPLE ids, so no text but theirs is moved
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return toxicity.score(docs, toxicity.train(examples, toxic_share)).withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by its text and its source; a site's paths are its languages."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    examples = docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    return quality.classify(docs, quality.train(examples))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more, and the one of each component that stays."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return jaccard.near_duplicate_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 40 or more words that a document shares with an earlier one, edited ones too."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, exactly or nearly."""
    return lines.repeated_lines(table(spark, folder, "documents"))


def leaked_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark items have too, and digests of the items found."""
    found = leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated")
    )


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for infilling, and of the text rebuilt from that."""
    arranged = fim.rearrange(fim.stored(table(spark, folder, "documents")))
    return fim.text_digests(arranged).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
