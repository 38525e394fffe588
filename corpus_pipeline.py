"""Documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)``: the documents that the stage
before it kept and the folder of the other tables.  All stages but the last
return documents; the last returns the packed pieces with their token ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from hourtally.llm.decontaminate import drop_contaminated
from hourtally.llm.exact_duplicates import drop_exact_duplicates
from hourtally.llm.near_duplicates import drop_near_duplicates
from hourtally.llm.packing import pack_documents
from hourtally.llm.quality import drop_low_quality, train_quality
from hourtally.plans.workspace import fresh_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return drop_low_quality(docs, weights)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences; the vocabulary folder is ``$TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", keep_clear_of_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; every stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
