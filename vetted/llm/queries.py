"""The corpus operators applied to whole tables: one function of (spark, base) per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.llm.common import read_table
from vetted.llm.hard_negatives import hard_negatives
from vetted.llm.near_duplicates import near_duplicate_classes
from vetted.llm.packing import pack_documents
from vetted.llm.quality_model import quality_score, train_quality_model
from vetted.llm.quality_rules import MEASURES, kept_by, quality_ledger
from vetted.llm.repeated_passages import without_repeated_passages
from vetted.llm.shards import balanced_shards
from vetted.llm.source_divergence import source_divergences
from vetted.llm.source_mix import mix_sources
from vetted.llm.toxicity import toxicity_score, train_toxicity_model
from vetted.llm.vector_search import nearest_vectors

#: A document counts as good from this score on.
GOOD = 0.3
#: A document counts as toxic from this score on.
TOXIC = 0.7


def held_out(folds: int, fold: int) -> Column:
    """True for the documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id, kept`` (the class's first)."""
    return near_duplicate_classes(read_table(spark, base, "documents")) \
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    ledger = quality_ledger(read_table(spark, base, "documents"))
    base_kept, kept = (kept_by(policy, F.col("failed")) for policy in ("base", "strict"))
    return ledger.select("doc_id", *MEASURES, "failed", (~base_kept).alias("base_failed"),
                         (base_kept & kept).alias("kept"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """What a training mix of one and a half times the corpus takes of every document."""
    return mix_sources(read_table(spark, base, "documents"))[1] \
        .select("doc_id", "source", "size", "source_size", "target", "taken")


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a model that never saw a fifth of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    apart = held_out(5, 0)
    model = train_quality_model(docs, labels.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), quality_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw a third of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    apart = held_out(3, 1)
    weights, model = train_toxicity_model(docs, labels.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"),
                       toxicity_score(weights, model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document; the shards' counts differ by one at most."""
    return balanced_shards(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest_vectors(read_table(spark, base, "embeddings"))


def source_divergence_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words are from the other sources of its language, and its marking terms."""
    return source_divergences(read_table(spark, base, "documents"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector gets the next label first.

    Components count in whole 256ths, so that scores are exact.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(x * 256)))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base, "embeddings").select("vec_id", label.alias("label"), whole.alias("embedding"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return without_repeated_passages(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
