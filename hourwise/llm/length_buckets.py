"""Packs token sequences into padded batches with the least padding.

All sequences of a bucket are padded to its longest length. Dynamic programming
over the histogram of all lengths finds the bucket limits that waste the fewest
tokens. Batches that fill a token budget then form inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.session import fresh_path


def bucket_limits(counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths of at most ``buckets`` buckets that together cost the
    least padding; ``counts[n]`` sequences have length n."""
    (lengths,) = np.nonzero(counts)
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts[lengths])])
    tokens = np.concatenate([[0], np.cumsum(counts[lengths] * lengths)])
    # cost[j]: least padding of the first j lengths in the buckets so far.
    cost = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        best, cut = cost.copy(), np.arange(len(cost))
        for j in range(1, len(cost)):
            padded = cost[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            i = int(padded.argmin())
            if padded[i] < best[j]:
                best[j], cut[j] = padded[i], i
        cost = best
        cuts.append(cut)
    limits, j = [], len(lengths)
    for cut in reversed(cuts):
        if cut[j] < j:
            limits.append(int(lengths[j - 1]))
            j = cut[j]
    return limits[::-1]


def pack(docs: DataFrame, tokens: Column, most: int = 2048, buckets: int = 8, budget: int = 1 << 16, key: str = "doc_id", group_rows: int = 1 << 14) -> DataFrame:
    """Batches of padded sequences: the key, ``part``, ``n_tokens``, ``tokens``,
    ``padded_to`` and ``batch``, a number within the bucket of that padded length.

    ``tokens`` gives each document's ids. A document of more than ``most`` becomes
    several parts of consecutive tokens. All batches but the last of a bucket are
    full: they hold as many sequences as fit ``budget`` padded tokens. Documents
    without tokens, or with null ones, are returned with null bucket and batch.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "sequences")
    whole = docs.select(F.col(key).alias("id"), F.coalesce(tokens, F.array().cast("array<int>")).alias("tokens"))
    last = F.greatest(F.ceil(F.array_size("tokens") / most).cast("int") - 1, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), last), lambda part: F.slice("tokens", part * most + 1, most))
    # Cut before they are exploded, so that no row carries the whole document.
    whole.select("id", F.posexplode(parts).alias("part", "tokens")).select("*", F.array_size("tokens").alias("n")).write.parquet(path)
    sequences = spark.read.parquet(path)
    # At most as many rows as lengths are allowed.
    histogram = {r["n"]: r["count"] for r in sequences.groupBy("n").count().collect()}
    counts = np.zeros(most + 1, np.int64)
    for n, count in histogram.items():
        counts[n] = count if n else 0
    limits = bucket_limits(counts, buckets)
    padded = F.array_min(F.filter(F.array(*map(F.lit, limits)).cast("array<int>"), lambda limit: limit >= F.col("n")))

    # Number a bucket's sequences without sorting it in one task: within groups
    # of bounded size, starting from the sizes of the groups before.
    groups = 1 + int(counts.sum()) // group_rows
    dealt = sequences.select("*", F.when(F.col("n") > 0, padded).alias("padded_to"), F.pmod(F.xxhash64("id", "part"), F.lit(groups)).alias("group"))
    filled = dealt.where("n > 0")
    sizes = filled.groupBy("padded_to", "group").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("padded_to").orderBy("group")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("padded_to", "group").orderBy("id", "part")) - 1
    batch = F.floor((F.col("before") + F.col("place")) / F.greatest(F.floor(F.lit(budget) / F.col("padded_to")), F.lit(1)))
    packed = filled.withColumn("place", place).join(sizes.select("padded_to", "group", before.alias("before")), ["padded_to", "group"]).withColumn("batch", batch)
    empty = dealt.where("n = 0").withColumn("batch", F.lit(None).cast("long"))
    columns = [F.col("id").alias(key), "part", F.col("n").alias("n_tokens"), "tokens", "padded_to", "batch"]
    return packed.select(columns).union(empty.select(columns))
