"""The operators applied to whole tables of a folder.

Every function takes (spark, tables folder), reads the named Parquet table there
and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import (
    chat_examples,
    conversation_repair,
    hash_shards,
    html_extraction,
    language_id,
    length_buckets,
    license_scan,
    quality_rules,
    simhash_dedup,
    token_alignment,
    unigram_tokens,
    vector_dedup,
    vector_search,
)
from hourwise.session import fresh_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, without what surrounds it."""
    pages = table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_extraction.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def default_vocabulary() -> unigram_tokens.Vocabulary:
    """The 32,000 pieces in the folder that TOKENIZER_DIR names."""
    return unigram_tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text."""
    encoded = unigram_tokens.encode_table(table(spark, tables_dir, "documents"), default_vocabulary())
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids", "restored")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies in the folder that TOKENIZER_DIR
    names, grouped where both end together, and how common its linked ids are.

    A group ends with one link, so there are as many groups as links.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align(table(spark, tables_dir, "documents"), token_alignment.read_vocabularies(*files))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")))
    return counted.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents in shards of at most 16 MiB of text, and tells from the
    written shards which one holds each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    path = fresh_path(spark, "shards")
    hash_shards.write_shards(hash_shards.assign_shards(docs, limit=1 << 24), path)
    return spark.read.parquet(path).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "shard", "shard_bytes")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded batches of all documents: one row for each part of up to 2,048 tokens."""
    encoded = unigram_tokens.encode_table(table(spark, tables_dir, "documents"), default_vocabulary(), check=False)
    return length_buckets.pack(encoded, F.col("ids"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product
    of components in 1024ths."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), vector_search.quantised("embedding", 1024).alias("vector"))
    found = vector_search.top_k(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of all vectors by a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(table(spark, tables_dir, "embeddings"), similarity=0.95)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group of near duplicates by
    the group's smallest id. Fingerprints of four-word runs link at up to 4 bits."""
    groups = simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def is_held_out() -> Column:
    """Every third document, by a checksum of its id, never trains a model."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), language_id.identify(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document.

    The ``base`` columns cover the three plain phrases; ``labels`` adds those of
    whole notices. ``score`` is the best agreement of any match, 0 if none.
    """
    templates = license_scan.PHRASES + license_scan.NOTICES
    plain = F.filter("matches", lambda m: m["template"] < len(license_scan.PHRASES))
    starts = F.transform("_plain", lambda m: m["start"])
    return (
        license_scan.scan(table(spark, tables_dir, "documents"), templates)
        .select("*", plain.alias("_plain"))
        .select(
            "doc_id",
            "n_words",
            F.size("_plain").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            license_scan.labels_of(F.col("_plain"), templates).alias("base_labels"),
            license_scan.labels_of(F.col("matches"), templates).alias("labels"),
            F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
        )
    )


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the default policy's verdict of every document."""
    return quality_rules.ledger(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.DEFAULT).alias("kept"),
        "failed",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, write out their examples, and digest what is read
    back: all turns, the examples' trainable text and their characters."""
    formatted = chat_examples.format_conversations(conversations)
    role_and_text = lambda t: F.concat(*(c for part in chat_examples.read_turn(t) for c in (part, F.lit("\n"))))
    turns = formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", role_and_text), ""), 256).alias("turns_sha256"),
    )
    examples = chat_examples.example_texts(formatted).select(
        "conv_id",
        F.struct("example", chat_examples.unescape(F.col("reply")).alias("text")).alias("reply"),
        F.length(F.concat("context", "reply", "closing")).alias("n_chars"),
    )
    # A conversation without examples still has its row of turns.
    return (
        turns.unionByName(examples, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("_loss"),
            F.coalesce(F.sum("n_chars"), F.lit(0)).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("_loss").cast("long").alias("loss_chars"),
            F.sha2("_loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def repaired_conversations(conversations: DataFrame, present: Column | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of each conversation."""
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = conversation_repair.repair(conversations, present)
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(written, "\n"), 256)).drop("turns")
