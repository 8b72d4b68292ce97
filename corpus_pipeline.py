"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before left, and the folder of
the source tables. Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.mixing import mixed_documents
from chronomart.llm.near_duplicates import without_near_duplicates
from chronomart.llm.packing import packed_sequences
from chronomart.llm.quality import good_documents
from chronomart.llm.repeated_strings import without_repeated_strings
from chronomart.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents of poor quality."""
    return good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without_near_duplicates(docs, width=5, percent=80)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long strings that stand in an earlier document out of the texts; ``n_chars`` follows."""
    cut = without_repeated_strings(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, until each source has its share of the words."""
    return mixed_documents(docs, F.array("source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; see ``packed_sequences`` for the columns."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
