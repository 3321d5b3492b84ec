"""Turns raw documents into batches for training a language model.

Documents whose language cannot be told go, then those of poor quality, then all
but one of each group of near duplicates; the rest is packed into padded batches. Each
stage is written to the shared work folder, so a lost run can resume from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import language_id, length_buckets, quality_rules, simhash_dedup, unigram_tokens
from hourwise.llm.once import computed_once
from hourwise.llm.queries import default_vocabulary, table
from hourwise.session import fresh_path

#: A text's language cannot be told if none is likelier than all others together.
LEAST_CERTAIN = 0.5


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters that fit one of the labelled languages best.

    Those that go have no text or no letters, or are so short that two languages
    fit alike. A text in a language without labelled documents stays, as it counts
    as the most similar one that has some.
    """
    model = language_id.train(docs)
    found = computed_once(docs.select(F.struct("*").alias("row")), ["row"], [language_id.identify(model, F.col("row.text")).alias("p")])
    return found.where((F.col("p.lang") != language_id.UNKNOWN) & (F.col("p.score") >= LEAST_CERTAIN)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail no rule of the default policy. A null text has no words and
    goes; repeated rows are judged alike."""
    entries = quality_rules.ledger(docs.select(F.struct("*").alias("row"), "text"), keys=("row",))
    return entries.where(quality_rules.passes(quality_rules.DEFAULT)).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle=4, distance=4)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Padded batches of the tokens of what is left, ready to train on. A document of
    null or empty text has no tokens and is in no batch."""
    return length_buckets.pack(unigram_tokens.encode_table(docs, default_vocabulary(), check=False), F.col("ids"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
