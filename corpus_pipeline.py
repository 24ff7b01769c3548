"""From raw documents to token ids of a mixed, deduplicated training corpus.

Each stage takes the session, the documents that the stage before kept, and the
data folder.  ``run`` writes every stage's documents as Parquet under the
session's checkpoint directory and reads them back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newspulse.llm import lines, mixing, neardup, pieces, quality
from newspulse.session import run_dir


def reject_bad_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and resemble a known language."""
    return quality.keep_good(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that ten or more of them have."""
    kept = lines.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return neardup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", reject_bad_text),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
