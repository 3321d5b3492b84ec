"""Alignment of the tokens that two tokenizers make of the same text.

Byte offsets at which tokens of both end cut the tokens into groups: the smallest
runs that cover the same bytes. One vocabulary is a byte-level BPE, the other a
SentencePiece model; both see the text with one space before it.

Tokens are taken in chunks of a fixed range of bytes, wherever that cuts. A chunk
gives a fragment: an open prefix up to the first common end, the closed groups
after it, and an open suffix. Joining two neighbouring fragments closes the group
between them, and is associative, so the fragments of a very long text are made in
many tasks and joined as a tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from hourwise.session import fresh_path

#: Bytes of text in a fragment.
CHUNK = 1 << 16
#: Characters after which a long text is cut for another task, at the next safe place.
PART = 1 << 19
#: Fragments joined by one task in one step. Two steps reach over any text Spark can hold.
FAN = 1 << 8
#: Bytes of results handed on at a time.
BATCH = 1 << 22
#: How a byte-level BPE of this kind cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Both tokenizers begin a new token at a lone space between other characters.
SAFE = re.compile(r"(?<=\S) (?=\S)")
FIELDS = "n_a LONG, n_b LONG, same BOOLEAN, links ARRAY<LONG>, first_a STRING, first_b STRING, closed STRING, last_a STRING, last_b STRING"


@dataclass(frozen=True)
class Vocabularies:
    """The contents of both files, which go to the tasks with the work."""

    byte_level: bytes
    pieces: bytes


def read_vocabularies(byte_level_path: str, pieces_path: str) -> Vocabularies:
    """A byte-level BPE as JSON, its ids in the order of its merges, and a
    SentencePiece model none of whose pieces has a space after another character."""
    with open(byte_level_path, "rb") as a, open(pieces_path, "rb") as b:
        return Vocabularies(a.read(), b.read())


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, v: Vocabularies):
        # Byte-level vocabularies write each byte as a character: itself if it is
        # visible in Latin-1, else the next one from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = (b for b in range(256) if b not in visible)
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        model = json.loads(v.byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        ids = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.a = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=v.pieces)
        texts = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in t.lstrip("▁") for t in texts):
            raise ValueError("a piece has a space after another character, so texts can't be cut at spaces")
        self.bytes_a = [b""] * (1 + max(ids.values()))
        for t, i in ids.items():
            self.bytes_a[i] = t
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        self.sizes = [np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b)]
        #: An id after each of the three marks: comma, bar and semicolon.
        self.n = max(map(len, self.sizes))
        self.names = [f"{mark}{i}" for mark in ",|;" for i in range(self.n)]


@lru_cache(maxsize=1)
def tokenizers(v: Vocabularies) -> Tokenizers:
    return Tokenizers(v)


class Fragment(NamedTuple):
    """Tokens of a range of bytes, as comma-separated ids. ``closed`` is null if
    there is no common end; then all tokens stand in ``first_a`` and ``first_b``."""

    first_a: str
    first_b: str
    closed: str | None
    last_a: str
    last_b: str


def join(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    glue = lambda s, t: f"{s},{t}" if s and t else s or t
    if x.closed is None:
        return Fragment(glue(x.first_a, y.first_a), glue(x.first_b, y.first_b), *y[2:])
    between = glue(x.last_a, y.first_a), glue(x.last_b, y.first_b)
    if y.closed is None:
        return Fragment(*x[:3], *between)
    return Fragment(*x[:2], f"{x.closed};{between[0]}|{between[1]}{y.closed}", *y[3:])


def join_all(fragments: list[Fragment]) -> Fragment:
    """Joins neighbours pairwise, so that long strings are copied few times."""
    while len(fragments) > 1:
        fragments = [join(*pair) if len(pair) > 1 else pair[0] for pair in (fragments[i : i + 2] for i in range(0, len(fragments), 2))]
    return fragments[0]


def fragment(t: Tokenizers, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """The fragment of the tokens a and b; ``ends`` tells which end together."""
    plain = lambda ids: "".join(map(t.names.__getitem__, ids.tolist()))[1:]
    cuts_a, cuts_b = np.flatnonzero(ends_a) + 1, np.flatnonzero(ends_b) + 1
    if not len(cuts_a):
        return Fragment(plain(a), plain(b), None, "", "")
    (i, k), (j, m) = cuts_a[[0, -1]], cuts_b[[0, -1]]
    # A group's tokens of a come first, then those of b: each token moves on by
    # as many of the other kind as stand before it.
    group_a, group_b = (np.cumsum(e) - e for e in (ends_a[i:k], ends_b[j:m]))
    place_a = np.arange(k - i) + (cuts_b - j)[group_a]
    place_b = np.arange(m - j) + (cuts_a[1:] - i)[group_b]
    closed = np.empty(k - i + m - j, np.int64)
    closed[place_a] = a[i:k] + 2 * t.n * np.diff(group_a, prepend=-1)
    closed[place_b] = b[j:m] + t.n * np.diff(group_b, prepend=-1)
    return Fragment(plain(a[:i]), plain(b[:j]), "".join(map(t.names.__getitem__, closed.tolist())), plain(a[k:]), plain(b[m:]))


def fragments(t: Tokenizers, text: str, chunk: int) -> Iterator[tuple]:
    """Start, token counts, whether both give the text back, links and fragment of
    every ``chunk`` bytes of a text that begins with its added space."""
    data = text.encode()
    a, b = t.a.encode_to_numpy(text).astype(np.int64), np.array(t.b.encode(text[1:]), np.int64)
    if any(b"".join(map(own.__getitem__, ids.tolist())) != data for own, ids in ((t.bytes_a, a), (t.bytes_b, b))):
        yield 0, 0, 0, False, np.zeros(0, np.int64), Fragment("", "", None, "", "")
        return
    stops_a, stops_b = (np.cumsum(size[ids]) for size, ids in zip(t.sizes, (a, b)))
    marks = np.zeros((2, len(data) + 1), bool)
    marks[0, stops_a] = marks[1, stops_b] = True
    ends_a, ends_b = marks[1, stops_a], marks[0, stops_b]
    starts = range(0, max(1, len(data)), chunk)
    cut_a, cut_b = (np.searchsorted(stops, [*starts, len(data)], "right") for stops in (stops_a, stops_b))
    for start, i, k, j, m in zip(starts, cut_a, cut_a[1:], cut_b, cut_b[1:]):
        links = a[i:k][ends_a[i:k]] << 32 | b[j:m][ends_b[j:m]]
        yield start, k - i, m - j, True, links, fragment(t, a[i:k], ends_a[i:k], b[j:m], ends_b[j:m])


def cut(text: str, size: int) -> list[tuple[int, str]]:
    """Parts of at least ``size`` characters with their first byte's offset; each
    but the first begins at a safe place, so its tokens are those of the whole text."""
    parts, start, offset = [], 0, 0
    while start < len(text):
        found = SAFE.search(text, start + size)
        end = found.start() if found else len(text)
        parts.append((offset, text[start:end]))
        offset += len(parts[-1][1].encode())
        start = end
    return parts


def _tokenised(rows: DataFrame, keys: list[str], v: Vocabularies, chunk: int) -> DataFrame:
    """Fragments of rows with the keys, ``_start`` (byte offset) and ``_text``, which
    begins with its added space."""
    schema = rows.select(*keys, "_start").schema
    names = [f.split()[0] for f in FIELDS.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizers(v)

        def flush(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
            row, start, n_a, n_b, same, links, made = zip(*found)
            own = batch.select(keys).take(pa.array(row))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, links)]), pa.int32()), pa.array(np.concatenate(links)))
            ints = (pa.array(x, pa.int64()) for x in (start, n_a, n_b))
            start, n_a, n_b = ints
            texts = (pa.array(x, pa.string()) for x in zip(*made))
            return pa.RecordBatch.from_arrays([*own.columns, start, n_a, n_b, pa.array(same, pa.bool_()), lists, *texts], [*keys, "_start", *names])

        for batch in batches:
            found, size = [], 0
            for row, (start, text) in enumerate(zip(batch["_start"].to_pylist(), batch["_text"])):
                for first, *rest in fragments(t, text.as_py(), chunk):
                    found.append((row, start + first, *rest))
                    size += 8 * len(rest[3]) + len(rest[4].closed or "")
                    if size > BATCH:
                        yield flush(batch, found)
                        found, size = [], 0
            if found:
                yield flush(batch, found)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return rows.mapInArrow(work, f"{fields}, {FIELDS}")


def _joined(found: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """Joins the fragments of a text whose starts lie in the same ``reach`` bytes."""

    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_start")
        whole = join_all([Fragment(*f) for f in group[list(Fragment._fields)].itertuples(index=False)])
        sums = {"n_a": group["n_a"].sum(), "n_b": group["n_b"].sum(), "same": group["same"].all(), "links": np.concatenate(group["links"].tolist())}
        return pd.DataFrame([{k: group[k].iloc[0] for k in [*keys, "_start"]} | sums | whole._asdict()])[list(group.columns)]

    return found.groupBy("_id", F.expr(f"_start div {reach}")).applyInPandas(work, found.schema)


def align(docs: DataFrame, v: Vocabularies, text: str = "text", keys: tuple[str, ...] = ("doc_id",), chunk: int = CHUNK, part: int = PART) -> DataFrame:
    """The keys, ``n_a`` and ``n_b`` tokens, ``groups`` and ``links`` of every row.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the byte-level vocabulary, a bar,
    ids of the pieces that cover the same bytes. ``links`` holds, for every common
    end, the two ids that end there (``first_of``, ``second_of``). A text that is
    null, empty or not given back by both tokenizers has no tokens and no groups.
    Every row counts for itself, whatever its keys.
    """
    named = {k: f"_key{i}" for i, k in enumerate(keys)}
    rows = docs.select(*(F.col(k).alias(n) for k, n in named.items()), F.coalesce(text, F.lit("")).alias("_text"), F.monotonically_increasing_id().alias("_id"))
    own = [*named.values(), "_id"]
    long = F.octet_length("_text") >= chunk
    spaced = F.when(F.col("_text") != "", F.concat(F.lit(" "), "_text")).otherwise("").alias("_text")
    short = _tokenised(rows.where(~long).select(*own, F.lit(0).cast("long").alias("_start"), spaced), own, v, chunk)

    @F.pandas_udf("array<struct<_start: long, _text: string>>")
    def parts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: [{"_start": start, "_text": own} for start, own in cut(s, part)])

    dealt = rows.where(long).select(*own, F.explode(parts(F.concat(F.lit(" "), "_text"))).alias("_part")).select(*own, "_part.*")
    found = _tokenised(dealt.repartition("_id", "_start"), own, v, chunk)
    for reach in (chunk * FAN, chunk * FAN * FAN):
        found = _joined(found, own, reach)
    ok = F.col("same") & F.col("closed").isNotNull()
    return short.union(found).select(
        *(F.col(n).alias(k) for k, n in named.items()),
        *(F.when(ok, F.col(n)).otherwise(0).alias(n) for n in ("n_a", "n_b")),
        F.when(ok, F.concat("first_a", F.lit("|"), "first_b", "closed")).otherwise("").alias("groups"),
        F.when(ok, F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"),
    )


def first_of(link: str) -> Column:
    return F.shiftright(link, 32)


def second_of(link: str) -> Column:
    return F.col(link).bitwiseAND(0xFFFFFFFF)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all rows together, ``n``, and whether no
    other first id occurs more often with its second id, ``best``."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second_of("link"))))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with, instead of its links, how many there are, ``n_links``, how
    many of them are ``best``, and the sum of their counts, by ``link_counts``.

    The alignment and the counts are stored first. Spark then knows the size of the
    counts and sends them to every task only if they are small; else it shuffles.
    """
    spark = aligned.sparkSession
    stored = []
    path = fresh_path(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    path = fresh_path(spark, "link-counts")
    link_counts(rows).write.parquet(path)
    links = rows.select("_row", F.explode("links").alias("link")).join(spark.read.parquet(path), "link")
    sums = links.groupBy("_row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    slim = rows.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return slim.join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")
