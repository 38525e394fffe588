"""Ready-made runs of the operators over a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.llm import decontaminate, exact_duplicates, fuzzy_duplicates, language_model, near_duplicates, packing, quality, sharding, url_reputation

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page address judged by the rules, else by its host's record.

    A page's outcome is the quality label of the document whose number its path ends in.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("number"), F.col("quality").alias("good"))
    outcomes = pages.select("url", number.try_cast("long").alias("number")).join(labels, "number").select("url", "good")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 percent of their three-word shingles, as components."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def fuzzy_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints differ in two bits or fewer, as components."""
    return fuzzy_duplicates.fuzzy_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, of which the row with the largest id stays."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), shards=24)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the vocabulary folder is ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), path, with_ids=False).drop("ids")


def _fold(folds: int) -> Column:
    """The document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four of five folds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = quality.train_quality(docs, labels.where(_fold(5) != 0))
    return quality.score_quality(docs, weights).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six of seven folds."""
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
