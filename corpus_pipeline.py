"""From raw documents to training tokens.

Five stages, each a function of (spark, docs, data_dir): toxic documents go,
lines that many documents share go, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the texts
become tokens. Each stage's result is written as Parquet and read again, so a
lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.llm.bpe import Tokenizer, load_ranks
from ridestats.llm.common import read_documents
from ridestats.llm.jaccard_join import drop_near_duplicates
from ridestats.llm.line_dedup import dedup_lines
from ridestats.llm.mixing import mixed_documents
from ridestats.llm.queries import TOXIC_FROM, rank_file, toxicity_model
from ridestats.llm.toxicity import toxicity_score
from ridestats.session import work_dir


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity_model(spark, docs, data_dir)
    return docs.filter(toxicity_score(model, F.col("text")) < TOXIC_FROM)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that they share with others; n_chars follows the text."""
    cleaned = dedup_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and tokens, the packed ids of the text, for each document taken."""
    encoded = Tokenizer(spark, load_ranks(rank_file())).encode(docs.select("doc_id", "source", "text"))
    return encoded.select("doc_id", "source", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", clean_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
