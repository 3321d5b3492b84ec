from collections import defaultdict

import numpy as np

from hourwise.llm import hash_shards as hs
from hourwise.llm.queries import document_shards, table


def check(rows, limit):
    """Totals are right, no shard is over the limit, and none splits needlessly."""
    size, n = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.shard] += r.n_bytes
        n[r.shard] += 1
    assert all(r.shard_bytes == size[r.shard] for r in rows)
    assert all(b <= limit or n[s] == 1 for s, b in size.items())
    for shard in size:
        if shard != "s":
            assert sum(b for s, b in size.items() if s.startswith(shard[:-1])) > limit
    return len(size)


def sized(df, limit):
    return hs.assign_shards(df, limit).selectExpr("doc_id", "coalesce(octet_length(text), 0) AS n_bytes", "shard", "shard_bytes").collect()


def test_shards_fit_the_limit(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = table(spark, folder, "documents")
        assert check(document_shards(spark, folder).collect(), 1 << 24) == 1
        rows = sized(docs, 50_000)
        assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert check(rows, 50_000) > 40


def test_copies_of_one_key_and_one_long_text(spark):
    rows = [(1, "ab", "x")] * 200 + [(2, "long " * 100, "x"), (3, None, "x"), (None, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sized(df, 20)
    assert len(got) == len(rows) and check(got, 20) > 20
    assert hs.assign_shards(df.limit(0), 20).count() == 0


def test_page_splits_only_what_is_too_large():
    n_bytes = np.zeros(hs.SLOTS, int)
    n_bytes[[0, 1, hs.SLOTS - 1]] = 6, 6, 3
    depth, size = hs.split_page(n_bytes, (n_bytes > 0).astype(int), 10)
    assert depth[0] == depth[1] == 16 and depth[-1] == 1 and size[-1] == 3
    assert hs.split_page(n_bytes, n_bytes, 5)[0][0] == -1


def test_each_shard_is_one_folder(spark, tmp_path):
    df = spark.createDataFrame([(i, "x" * 10) for i in range(50)], "doc_id long, text string")
    hs.write_shards(hs.assign_shards(df, 100), f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == 50 and all(r["count"] <= 10 for r in back.groupBy("shard").count().collect())
