"""Shards of bounded size by extendible hashing.

A directory maps the first bits of a row's hash to a shard. All rows start in one
shard; one that is over the byte limit splits on the next bit, and only it does.
The directory is built in pages of 16 bits from byte totals per slot, so the work
per page is bounded and rows are only summed, never gathered.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.session import work_dir

PAGE_BITS = 16
HASH_BITS = 64
SLOTS = 1 << PAGE_BITS


def row_hash(key: str) -> Column:
    """The key's hash. Its last 20 bits come from the row's place in the table,
    so that even rows with one key can be told apart."""
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 44)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 20), 20).bitwiseOR(place)


def split_page(n_bytes: np.ndarray, n_rows: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of a page: how many of its bits name its shard, and the
    shard's bytes. Slots that are over the limit by themselves get -1."""
    depth, size = np.full(SLOTS, -1), n_bytes.copy()
    for d in range(PAGE_BITS + 1):
        total = n_bytes.reshape(1 << d, -1).sum(1)
        fits = (total <= limit) | (n_rows.reshape(1 << d, -1).sum(1) <= 1)
        new = np.repeat(fits, SLOTS >> d) & (depth < 0)
        depth[new], size[new] = d, np.repeat(total, SLOTS >> d)[new]
    return depth, size


def build_page(slots: pd.DataFrame, bits: int, limit: int) -> pd.DataFrame:
    """Directory entries of one page, for hashes whose first ``bits`` bits are the
    page's number: a name for each shard, or null where a slot must split further."""
    first = (int(slots["page"].iloc[0]) & ((1 << 64) - 1)) << PAGE_BITS
    at = slots["slot"].to_numpy() & (SLOTS - 1)
    n_bytes, n_rows = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    n_bytes[at], n_rows[at] = slots["n_bytes"], slots["n_rows"]
    depth, size = split_page(n_bytes, n_rows, limit)
    if bits + PAGE_BITS == HASH_BITS:
        depth[depth < 0] = PAGE_BITS
    names = [None if d < 0 else "s" + format(first + i, f"0{bits + PAGE_BITS}b")[: bits + d] for i, d in enumerate(depth.tolist())]
    # Every slot is listed, so no row can miss its entry.
    slot = (np.uint64(first) + np.arange(SLOTS, dtype=np.uint64)).view(np.int64)
    return pd.DataFrame({"_slot": slot, "shard": names, "shard_bytes": size})


def _page_builder(bits: int, limit: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda slots: build_page(slots, bits, limit)


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, "s" and the hash bits that its rows share, and
    ``shard_bytes``, the UTF-8 bytes of their texts; columns of these names in the
    input are replaced.

    No shard is over ``limit`` bytes, unless one text alone is. Null texts count
    as empty. ``docs`` must give its rows in the same order when read again, as
    tables do.
    """
    work_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    rows = docs.select(*kept, row_hash(key).alias("_hash"))
    open_, done, bits = rows, [], 0
    while True:
        page = F.shiftrightunsigned("_hash", HASH_BITS - bits) if bits else F.lit(0).cast("long")
        slot = F.shiftrightunsigned("_hash", HASH_BITS - bits - PAGE_BITS)
        entries = (
            open_.select(page.alias("page"), slot.alias("slot"), F.coalesce(F.octet_length(text), F.lit(0)).alias("b"))
            .groupBy("page", "slot")
            .agg(F.sum("b").alias("n_bytes"), F.count("*").alias("n_rows"))
            .groupBy("page")
            .applyInPandas(_page_builder(bits, limit), "_slot long, shard string, shard_bytes long")
            .checkpoint()
        )
        # The first page is one, whatever the table's size; later ones may be many.
        found = open_.withColumn("_slot", slot).join(entries if bits else F.broadcast(entries), "_slot")
        done.append(found.where("shard IS NOT NULL").select(*kept, "shard", "shard_bytes"))
        if entries.where("shard IS NULL").isEmpty():
            break
        open_ = found.where("shard IS NULL").select(*kept, "_hash")
        bits += PAGE_BITS
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def write_shards(assigned: DataFrame, path: str) -> None:
    """One folder per shard, each written by one task."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
