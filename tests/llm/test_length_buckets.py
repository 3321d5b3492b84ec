from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from hourwise.llm import length_buckets as lb
from hourwise.llm.queries import default_vocabulary, document_tokens, packed_documents, table
from hourwise.llm.unigram_tokens import encode_texts


def padding(counts, limits):
    return sum(c * (min(x for x in limits if x >= n) - n) for n, c in enumerate(counts) if c)


def test_limits_waste_no_more_than_any_other_choice():
    rng = np.random.default_rng(1)
    for buckets in (1, 2, 3, 5):
        counts = rng.integers(0, 9, 14) * rng.integers(0, 2, 14)
        counts[0], counts[13] = 0, 1
        limits = lb.bucket_limits(counts, buckets)
        assert len(limits) <= buckets and limits[-1] == 13
        choices = (c + (13,) for k in range(buckets) for c in combinations(range(1, 13), k))
        assert padding(counts, limits) == min(padding(counts, c) for c in choices)
    assert lb.bucket_limits(np.zeros(5, int), 3) == []


def ones(n):
    """As many made-up tokens; null for null."""
    return F.array_repeat(F.lit(1), n.cast("int"))


def check(rows, lengths, most, budget):
    """Every token once, no batch over the budget, all but one per bucket full."""
    total, batches = {}, {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        assert len(r.tokens) == r.n_tokens
        assert 0 <= r.n_tokens <= most
        if r.n_tokens:
            assert r.n_tokens <= r.padded_to
            batches.setdefault((r.padded_to, r.batch), []).append(r)
        else:
            assert r.padded_to is None and r.batch is None
    assert total == lengths
    for limit in {limit for limit, _ in batches}:
        sizes = sorted(len(b) for (x, _), b in batches.items() if x == limit)
        assert all(s == max(1, budget // limit) for s in sizes[1:]) and sizes[0] <= max(1, budget // limit)


def test_documents_are_packed_whole(spark, sf001, odd):
    for folder in (sf001, odd):
        ids = {r.doc_id: r.ids or [] for r in document_tokens(spark, folder).select("doc_id", "ids").collect()}
        rows = packed_documents(spark, folder).collect()
        check(rows, {i: len(tokens) for i, tokens in ids.items()}, 2048, 1 << 16)
        joined = {i: [] for i in ids}
        for r in sorted(rows, key=lambda r: r.part):
            joined[r.doc_id] += r.tokens
        assert joined == ids


def test_a_text_without_spaces_fills_as_many_parts_as_its_tokens(spark, tmp_path):
    text = "0123456789" * 1000
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    (ids,) = encode_texts([text], default_vocabulary())
    rows = packed_documents(spark, str(tmp_path)).collect()
    assert len(ids) > 2048 and sum(r.n_tokens for r in rows if r.doc_id == 1) == len(ids)
    check(rows, {1: len(ids), 2: 0}, 2048, 1 << 16)


def test_groups_share_one_numbering(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 23).alias("n"), F.lit(1).alias("batch"))
    rows = lb.pack(df, ones(F.col("n")), most=10, buckets=3, budget=64, group_rows=100).collect()
    check(rows, {i: i % 23 for i in range(3000)}, 10, 64)
    assert lb.pack(df.limit(0), ones(F.col("n"))).count() == 0


def test_null_lengths_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (2, 5), (None, 3)], "doc_id long, n int")
    rows = lb.pack(df, ones(F.col("n"))).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (1, 0), (2, 5), (2, 5)]
