import re

import numpy as np
import xxhash

from hourwise.llm import simhash_dedup as sd
from hourwise.llm.graph import components, connected_components, join_totals
from hourwise.llm.queries import near_duplicate_groups, table


def literal_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(fingerprints, distance):
    """Component of each fingerprint by comparing all pairs."""
    f = np.array(fingerprints, np.uint64)
    u, v = np.nonzero(np.bitwise_count(f[:, None] ^ f[None, :]) <= distance)
    return components(len(f), u, v)


def test_components_match_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = table(spark, folder, "documents").select("doc_id", "text").orderBy("doc_id").collect()
        want = [literal_fingerprint(r.text) for r in docs]
        first = all_pairs(want, 4)
        got = {r.doc_id: r for r in near_duplicate_groups(spark, folder).collect()}
        assert len(got) == len(docs)
        for r, f, c in zip(docs, want, first, strict=True):
            assert got[r.doc_id].fingerprint == f"{f:016x}"
            assert got[r.doc_id].component_id == docs[c].doc_id


def test_walk_finds_the_same_groups_in_sparse_and_dense_tries():
    rng = np.random.default_rng(3)
    for spread, n in ((64, 3000), (18, 1500), (14, 3000)):
        bits = np.unique(rng.integers(0, 1 << spread, n, dtype=np.uint64, endpoint=False) if spread < 64 else rng.integers(0, 2**64, n, dtype=np.uint64))
        bits = np.unique(np.concatenate([bits, bits[::7] ^ np.uint64(0b1011 << 40)]))
        for distance in (0, 1, 4):
            assert np.array_equal(sd.linked_groups(np.zeros(len(bits), int), bits, distance), all_pairs(bits, distance))


def test_large_tries_are_dealt_out_in_chunks(spark):
    rng = np.random.default_rng(5)
    dense = np.unique(np.concatenate([rng.integers(0, 1 << 16, 700), rng.integers(-(2**63), 2**63, 700)]))
    distinct = spark.createDataFrame([(int(x),) for x in dense], "f long")
    for members in (50, 1 << 18):
        links = sd.fingerprint_links(distinct, 3, members=members)
        got = {r.node: r.component for r in connected_components(links).collect()}
        groups = all_pairs(dense.view(np.uint64), 3)
        smallest = {g: dense[groups == g].min() for g in set(groups)}
        assert all(got.get(int(f), int(f)) == smallest[g] for f, g in zip(dense, groups, strict=True))


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 400)]
    df = spark.createDataFrame(chain + star + [(7, 7), (3, 2), (100, 101)], "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 400)}
    assert connected_components(df.limit(0)).count() == 0


def test_null_keys_empty_tables_and_clashing_columns(spark):
    rows = [(3, None, 1), (2, "", 1), (None, " ", 1), (5, "a b c d e", 1), (5, "A b c d e", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, f int")
    got = sorted((r.doc_id or 0, r.fingerprint == 0, r.component_id) for r in sd.near_duplicates(df).collect())
    assert got == [(0, True, 2), (2, True, 2), (3, True, 2), (5, False, 5), (5, False, 5)]
    assert sd.near_duplicates(df.limit(0)).count() == 0


def test_rows_that_share_a_key_are_judged_by_their_texts(spark):
    """Texts made up for the test."""
    one, two, three = ("the first text is about rain", "a second text tells of mountains", "nothing here is like the others")
    rows = [(1, one, 0), (5, one, 1), (5, two, 2), (5, two, 3), (7, two, 4), (8, three, 5), (None, one, 6)]
    kept = sd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, component int"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, one), (1, one), (5, two), (8, three)])
    assert kept.columns == ["doc_id", "text", "component"]


def test_common_keys_join_without_being_shuffled(spark):
    rows = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS k", "id")
    totals = rows.groupBy("k").agg({"id": "max", "*": "count"}).toDF("k", "size", "last")
    totals = totals.selectExpr("k", "CAST(greatest(size, last) AS LONG) AS last", "CAST(least(size, last) AS LONG) AS size")
    assert sorted(map(tuple, join_totals(rows, totals, "k").select("k", "id", "last").collect())) == sorted(map(tuple, rows.join(totals, "k").select("k", "id", "last").collect()))
    assert join_totals(rows.limit(0), totals.limit(0), "k").count() == 0
