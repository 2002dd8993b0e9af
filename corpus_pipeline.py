"""The text pipeline: documents in, clean and encoded training text out.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltbill.llm import byte_bpe, line_templates, simhash, string_tiling, toxicity
from voltbill.session import stage
from voltbill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity grammar rejects."""
    labels = toxicity.outside_fold(read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.learn_grammar(docs, labels))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs in other documents; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that cover a benchmark passage."""
    return string_tiling.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
