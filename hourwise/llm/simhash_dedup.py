"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two fingerprints link if they differ in at most ``distance`` bits. The join walks
pairs of trie nodes together, adds up the bits in which their paths differ, and
leaves a pair as soon as the distance is exceeded.

Fingerprints are dealt out so that no task needs all of them: cut into
``distance + 1`` segments, two that link agree in at least one segment, so each
segment's values give separate tries. A trie with too many members is dealt out
again as pairs of chunks. Tasks return links to one member of each group they
find, never all pairs, and the groups are merged by ``connected_components``.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourwise.llm.graph import components, connected_components, join_totals
from hourwise.session import work_dir

SEED = 42
BITS = 64
#: Most node pairs taken on at once, which bounds the memory of a walk.
PAIRS = 1 << 20
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the runs of ``shingle`` words: a bit is set if it is set in
    over half of their hashes. A shorter text is one run, no word at all gives 0."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(), minlength=2048)
    bits = counts.reshape(8, 256) @ _BITS_OF_BYTE * 2 > len(hashes)
    return int(np.packbits(bits.ravel(), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint`` of each text as a signed 64-bit number."""
    return F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")(text)


def linked_groups(tree: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For distinct fingerprints sorted by (tree, bits): the first member of each
    one's group, where groups hold all that is linked within a tree."""
    n = len(bits)
    close = lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= distance
    # Neighbours in a few orders find most of a dense group at once. Pairs of
    # nodes that lie wholly in one group need no further walk.
    near = []
    for turn in range(0, BITS, 8):
        order = np.lexsort(((bits << np.uint64(turn)) | (bits >> np.uint64((BITS - turn) % BITS)), tree))
        a, b = order[:-1], order[1:]
        hit = (tree[a] == tree[b]) & close(a, b)
        near.append((a[hit], b[hit]))
    links = [np.concatenate(x) for x in zip(*near)]
    group = components(n, *links)

    found = [links]
    changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
    ones: dict[int, np.ndarray] = {}  # by depth: members before each place whose bit is set
    starts = np.flatnonzero(np.concatenate([[True], tree[1:] != tree[:-1]])) if n else np.zeros(0, int)
    stops = np.append(starts[1:], n)[: len(starts)]
    # Pairs of nodes, each a range of members, and the bits that differ above them.
    waiting = [(0, np.stack([starts, stops, starts, stops, np.zeros_like(starts)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            waiting += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        a, a_end, b, b_end, _ = pairs
        own, single = a == b, (a_end - a == 1) & (b_end - b == 1)
        last = single & ~own
        hit = close(a[last], b[last])
        found.append((a[last][hit], b[last][hit]))
        joined = (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b]) & (group[a] == group[b])
        a, a_end, b, b_end, differ = pairs[:, ~single & ~joined]
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((bits >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int32)])
        a_mid, b_mid = a_end - (ones[depth][a_end] - ones[depth][a]), b_end - (ones[depth][b_end] - ones[depth][b])
        across = np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, a != b]  # else the same as the one before it
        below = np.concatenate(
            [[a, a_mid, b, b_mid, differ], [a_mid, a_end, b_mid, b_end, differ], [a, a_mid, b_mid, b_end, differ + 1], across], axis=1
        )
        waiting.append((depth + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]))
    return components(n, *(np.concatenate(x) for x in zip(*found)))


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``distance + 1`` segments. Of longer ones
    the first 13 bits do, so that there are few enough values to count."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    return [(lo, min(hi - lo, 13)) for lo, hi in zip(cuts, cuts[1:])]


def fingerprint_links(distinct: DataFrame, distance: int, members: int = 1 << 18) -> DataFrame:
    """Links (u, v) that join the same groups as all pairs of fingerprints within
    ``distance`` bits. ``distinct`` holds each fingerprint once, in ``f``; a task
    walks tries of at most twice ``members`` fingerprints."""
    turned = [
        F.struct(F.lit(k).alias("segment"), (F.shiftleft("f", lo).bitwiseOR(F.shiftrightunsigned("f", BITS - lo)) if lo else F.col("f")).alias("bits"), F.lit(BITS - width).alias("rest"))
        for k, (lo, width) in enumerate(_segments(distance))
    ]
    dealt = distinct.select("f", F.explode(F.array(*turned)).alias("s")).select(
        "f", "s.bits", (F.expr("shiftrightunsigned(s.bits, s.rest)") * (distance + 1) + F.col("s.segment")).alias("trie")
    )
    # As many rows as segments have values, whatever the number of documents.
    sizes = dealt.groupBy("trie").agg(F.ceil(F.count("*") / members).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("f"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: k != F.col("chunk"))
    partner = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(others))
    tries = (
        dealt.join(F.broadcast(sizes), "trie")
        .select("f", "bits", "trie", "chunks", chunk.alias("chunk"))
        .select("f", "bits", "trie", "chunks", "chunk", partner.alias("other"))
        .select("f", "bits", F.xxhash64("trie", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tree"), "chunks", "trie")
    )

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        tree, bits = rows["tree"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((bits, tree))
        f, first = rows["f"].to_numpy()[order], linked_groups(tree[order], bits[order], distance)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"u": f[linked], "v": f[first[linked]]})

    # Small tries share a task; each pair of chunks of a large one has its own.
    shared = 1 + distinct.count() * (distance + 1) * 8 // members
    task = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("trie"), F.lit(shared))).otherwise(F.col("tree"))
    return tries.groupBy(task.alias("task")).applyInPandas(walk, "u long, v long")


def _groups(docs: DataFrame, shingle: int, distance: int, text: str, key: str) -> DataFrame:
    """``id``, ``f``ingerprint, ``component`` (its smallest fingerprint) and
    ``component_id`` (its smallest id) of every row."""
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), fingerprints(F.col(text), shingle).alias("f")).checkpoint()
    least = rows.groupBy("f").agg(F.min("id").alias("least"), F.count("*").alias("n")).checkpoint()
    groups = connected_components(fingerprint_links(least.select("f"), distance))
    known = least.join(groups.withColumnRenamed("node", "f"), "f", "left").select("f", F.coalesce("component", "f").alias("component"), "least", "n").checkpoint()
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("size")).checkpoint()
    ids = join_totals(known, smallest, "component").select("f", "component", "component_id", F.col("n").alias("size")).checkpoint()
    return join_totals(rows, ids, "f").select("id", "f", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key, ``fingerprint`` and ``component_id`` of every row: the smallest
    key among all documents that links lead to, itself included.

    Null and empty texts have fingerprint 0 and link like any other. A null key
    is never the smallest; a group of only such rows has a null component.
    """
    return _groups(docs, shingle, distance, text, key).select(F.col("id").alias(key), F.col("f").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with only the smallest key of each group of near duplicates.

    Rows that share a key are told apart by their texts, and one of those that are
    near duplicates stays. Rows without a key cannot stand for a group, so they all
    stay.
    """
    groups = _groups(docs, shingle, distance, text, key).where("id IS NOT NULL").checkpoint()
    repeated = groups.groupBy("id").count().where("count > 1").select(F.col("id").alias(key)).checkpoint()
    copies = groups.where("component_id < id").select(F.col("id").alias(key))
    if repeated.isEmpty():
        return docs.join(copies, key, "left_anti")
    fate = groups.join(repeated.withColumnRenamed(key, "id"), "id").select(F.struct("id", "f").alias("_own"), "component", F.col("component_id").alias("_least")).distinct()
    alike = docs.join(repeated, key, "left_semi").withColumn("_own", F.struct(F.col(key).alias("id"), fingerprints(F.col(text), shingle).alias("f")))
    one_each = alike.join(fate.withColumnRenamed("component", "_group"), "_own").where(F.col("_least") == F.col(key)).dropDuplicates([key, "_group"])
    return docs.join(copies.union(repeated), key, "left_anti").unionByName(one_each.select(docs.columns))
