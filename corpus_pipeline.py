"""From raw documents to token ids: drop toxic texts, near duplicates and benchmark leaks, then encode.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage before it kept.
``run`` writes each stage's result to the shared checkpoint folder and reads it back, so that a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import bpe, decontamination, jobs, simhash, toxicity
from hirescope.llm.vocab import vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = jobs.table(spark, tables_dir, "labels").where(~held_out)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs, vocabulary_file(jobs.BYTE_LEVEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = jobs.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
