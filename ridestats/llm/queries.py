"""Corpus jobs of (spark, data_dir) -> DataFrame over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.llm.bpe import Tokenizer, load_ranks
from ridestats.llm.common import id_remainder, read_documents, read_labels
from ridestats.llm.fingerprints import compare_with_edits
from ridestats.llm.hard_negatives import hard_negatives
from ridestats.llm.jaccard_join import near_duplicates
from ridestats.llm.language import language_of, train_language_model
from ridestats.llm.lexical_search import lexical_search
from ridestats.llm.line_dedup import dedup_lines
from ridestats.llm.mixing import mix_plan
from ridestats.llm.quality import fit_quality, quality_score, text_statistics
from ridestats.llm.sharding import assign_shards
from ridestats.llm.top_k import scaled_vectors, top_k
from ridestats.llm.toxicity import ToxicityModel, offending_sentences, train_toxicity
from ridestats.session import materialize

#: Shards that the corpus is spread over.
SHARDS = 24

#: Scores from which a document counts as good, and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out fifth of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", text_statistics("text").alias("statistics"))
    docs = materialize(docs)
    train = read_labels(spark, data_dir, "quality").filter(id_remainder(5) != 0)
    model = fit_quality(docs.join(train, "doc_id"))
    scored = docs.select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), quality_score(model, F.col("statistics")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """A model from the labels of ``docs``, without the held-out third."""
    return train_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(id_remainder(3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and the offending sentences of toxic ones, from a model that never saw the held-out third of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = toxicity_model(spark, docs, data_dir)
    found = offending_sentences(model, F.col("text"), TOXIC_FROM).alias("found")
    scored = docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), found)
    toxic = (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "found.score", toxic, "found.offending")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, SHARDS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the bytes they decode to."""
    tokenizer = Tokenizer(spark, load_ranks(rank_file()))
    tokens = tokenizer.encode(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    return tokenizer.decode(tokens).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with fixed source weights takes of every document."""
    return mix_plan(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness."""
    return compare_with_edits(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, lines dropped because other documents hold them, and a digest of the rest."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near duplicates that it belongs to."""
    return near_duplicates(read_documents(spark, data_dir).select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product among all embeddings, for every fiftieth vector id."""
    vectors = materialize(scaled_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector id's five best matches.

    Every seventh label is moved on by one first, so that labels aren't just
    the clusters of the vectors.
    """
    vectors = scaled_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")), 256, "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    model = train_language_model(docs.filter(id_remainder(4) != 2))
    found = docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return lexical_search(read_documents(spark, data_dir), items, 10)
