"""SentencePiece encoding by a unigram model, and its decoding.

Among all ways to cut a text into pieces of the vocabulary, Viterbi search finds
the one with the highest sum of log scores. Pieces are looked up in a double-array
trie. Characters that no piece covers fall back to byte pieces.

Text is cut before every space first, which no piece crosses, and each distinct
run is searched once per batch. Runs of similar length advance together, but a few
long ones, as in text without spaces, are searched one at a time.
"""

from __future__ import annotations

import itertools
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Bytes that UTF-8 never uses stand for those of a literal U+2581 in a text, so
#: that decoding does not take it for a space.
LITERAL = bytes([0xFD, 0xFE, 0xFF])
LITERAL_TEXT = LITERAL.decode("utf-8", "surrogateescape")
UNKNOWN_PENALTY = 10
#: A run: spaces and what follows them up to the next.
RUN = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Fewer runs than this are searched one at a time.
FEW_RUNS = 40
#: Characters encoded at a time.
BATCH_CHARS = 1 << 22
#: Bytes of text encoded at a time by ``encode_table``.
TABLE_BYTES = 1 << 20


class Trie:
    """Double-array trie: the child of state s on byte b is ``base[s] + b``, if
    that place's ``check`` is s. ``value`` holds the piece that ends at a state."""

    def __init__(self, pieces: dict[bytes, int]):
        words = sorted(pieces)
        size = 256 + 2 * sum(map(len, words))
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        free = bytearray(b"\0" * size)  # places not taken yet are 0
        free[0] = 1
        waiting = [(0, 0, len(words), 0)]
        while waiting:
            state, lo, hi, depth = waiting.pop()
            if len(words[lo]) == depth:
                self.value[state] = pieces[words[lo]]
                lo += 1
            if lo == hi:
                continue
            cuts = [lo, *(i for i in range(lo + 1, hi) if words[i][depth] != words[i - 1][depth]), hi]
            codes = [words[i][depth] for i in cuts[:-1]]
            place = free.find(0, codes[0] + 1)
            while any(free[place + c - codes[0]] for c in codes):
                place = free.find(0, place + 1)
            self.base[state] = place - codes[0]
            for c, a, b in zip(codes, cuts, cuts[1:]):
                child = place - codes[0] + c
                free[child], self.check[child] = 1, state
                waiting.append((child, a, b, depth + 1))
        used = int(np.flatnonzero(self.check >= 0).max(initial=0)) + 257
        self.base, self.check, self.value = self.base[:used], self.check[:used], self.value[:used]
        self.longest = max(map(len, words), default=0)


@dataclass
class Vocabulary:
    """``scores`` and ``texts`` by piece id; ``byte_ids`` by byte value, or all
    equal to ``unknown`` where the vocabulary has no byte pieces."""

    trie: Trie
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    unknown: int
    has_bytes: bool

    @cached_property
    def least(self) -> np.float32:
        """Score of a character that no piece covers."""
        return self.scores[self.trie.value[self.trie.value >= 0]].min(initial=0) - np.float32(UNKNOWN_PENALTY)

    @cached_property
    def lists(self) -> tuple[list, ...]:
        """The trie's base, check and value, and the scores, for reading one at a time."""
        return self.trie.base.tolist(), self.trie.check.tolist(), self.trie.value.tolist(), self.scores.tolist()


def read_vocabulary(path: str, ranked: bool = False) -> Vocabulary:
    """Pieces of a SentencePiece model file. ``ranked`` is for files that number
    pieces by frequency instead of scoring them: by Zipf's law a piece's
    probability is then taken as inverse to its rank."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    normal = {i: model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if any(SPACE in p.lstrip(SPACE) for p in normal.values()):
        raise ValueError("pieces that run across a space are not supported")
    score = (lambda i: -math.log(1 - model.get_score(i))) if ranked else model.get_score
    scores = np.array([score(i) if i in normal else 0 for i in ids], np.float32)
    byte_ids, texts = np.full(256, model.unk_id()), [normal[i].replace(SPACE, " ").encode() if i in normal else b"" for i in ids]
    texts[model.unk_id()] = " ⁇ ".encode()
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[value], texts[i] = i, bytes([value])
    has_bytes = any(map(model.is_byte, ids))
    byte_ids[list(LITERAL)] = byte_ids[list(SPACE.encode())]
    return Vocabulary(Trie({p.encode(): i for i, p in normal.items()}), scores, texts, byte_ids, model.unk_id(), has_bytes)


def _char_bytes() -> np.ndarray:
    """Bytes of the character that a byte begins."""
    n = np.ones(256, np.int64)
    n[0xC0:0xE0], n[0xE0:0xF0], n[0xF0:0xF8] = 2, 3, 4
    n[LITERAL[0]] = 3
    return n


CHAR_BYTES = _char_bytes()


def best_pieces_of_one(run: bytes, v: Vocabulary) -> np.ndarray:
    """Piece ids of a run, the same as ``best_pieces`` finds."""
    base, check, value, scores = v.lists
    best, piece, back = array("f", [-math.inf]) * (len(run) + 1), array("i", [0]) * (len(run) + 1), array("i", [0]) * (len(run) + 1)
    best[0], at, chars, least = 0.0, 0, CHAR_BYTES.tolist(), float(v.least)
    single = array("f", [0])  # rounds sums to single precision, as the library does
    while at < len(run):
        here, after, state, end, covered = best[at], at + chars[run[at]], 0, at, False
        for byte in run[at : at + v.trie.longest]:
            child = base[state] + byte
            if check[child] != state:
                break
            state, end = child, end + 1
            if value[state] >= 0:
                covered |= end == after
                single[0] = here + scores[value[state]]
                if single[0] > best[end]:
                    best[end], piece[end], back[end] = single[0], value[state], end - at
        single[0] = here + least
        if not covered and single[0] > best[after]:
            best[after], piece[after], back[after] = single[0], v.unknown, after - at
            if v.has_bytes:
                for end in range(at + 1, after + 1):
                    piece[end], back[end] = v.byte_ids[run[end - 1]], 1
        at = after
    ids = array("i")
    while at > 0:
        ids.append(piece[at])
        at -= back[at]
    return np.array(ids, np.int32)[::-1]


def best_pieces(runs: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all runs, one after the other, and how many each run has."""
    if len(runs) < FEW_RUNS:
        each = [best_pieces_of_one(r, v) for r in runs]
        return np.concatenate([*each, np.zeros(0, np.int32)]), np.array([len(ids) for ids in each], np.int64)
    n, length = len(runs), np.array([len(r) for r in runs], np.int64)
    width = int(length.max(initial=0))
    # By position first, as all runs are worked on at one position at a time.
    text = np.ascontiguousarray(np.frombuffer(b"".join([r.ljust(width, b"\0") for r in runs]), np.uint8).reshape(n, width).T)
    best = np.full((width + 1, n), -np.inf, np.float32)
    best[0] = 0
    piece, back = np.zeros((width + 1, n), np.int32), np.zeros((width + 1, n), np.int32)
    for at in range(width):
        (start,) = np.nonzero((best[at] > -np.inf) & (length > at))
        if not len(start):
            continue
        char = CHAR_BYTES[text[at, start]]
        covered = np.zeros(n, bool)
        row, state, one = start, np.zeros(len(start), np.int32), char
        for end in range(at + 1, min(at + v.trie.longest, width) + 1):
            child = v.trie.base[state] + text[end - 1, row]
            found = np.flatnonzero((v.trie.check[child] == state) & (length[row] >= end))
            row, state, one = row[found], child[found], one[found]
            if not len(row):
                break
            value = v.trie.value[state]
            hit = np.flatnonzero(value >= 0)
            r, value = row[hit], value[hit]
            covered[r[one[hit] == end - at]] = True
            score = best[at, r] + v.scores[value]
            better = np.flatnonzero(score > best[end, r])
            r = r[better]
            best[end, r], piece[end, r], back[end, r] = score[better], value[better], end - at
        bare = ~covered[start]
        r, end = start[bare], at + char[bare]
        score = best[at, r] + v.least
        better = score > best[end, r]
        r, end = r[better], end[better]
        best[end, r], piece[end, r], back[end, r] = score[better], v.unknown, end - at
        if v.has_bytes:  # one step back for each byte of the character
            for k in range(int((end - at).max(initial=0))):
                many = end - k > at
                place = end[many] - k
                piece[place, r[many]], back[place, r[many]] = v.byte_ids[text[place - 1, r[many]]], 1
    rows, at, steps = np.arange(n), length.copy(), []
    while True:
        rows = rows[at[rows] > 0]
        if not len(rows):
            break
        steps.append((rows, piece[at[rows], rows]))
        at[rows] -= back[at[rows], rows]
    count = np.bincount(np.concatenate([r for r, _ in steps]), minlength=n) if steps else np.zeros(n, np.int64)
    ends, ids = np.cumsum(count), np.zeros(count.sum(), np.int32)
    for k, (r, p) in enumerate(steps):
        ids[ends[r] - 1 - k] = p
    return ids, count


def encode_texts(texts: list[str], v: Vocabulary, cells: int = 1 << 21) -> list[np.ndarray]:
    """Piece ids of each text, with a space put before it as SentencePiece does."""
    runs, sizes = [], []
    for t in texts:
        marked = SPACE + t.replace(SPACE, LITERAL_TEXT).replace(" ", SPACE) if t else ""
        own = RUN.findall(marked)
        runs += own
        sizes.append(len(own))
    numbers: dict[str, int] = defaultdict(itertools.count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, runs), np.int64, len(runs))
    known = [r.encode("utf-8", "surrogateescape") for r in numbers]
    lengths = np.fromiter(map(len, known), np.int64, len(known))
    order = np.argsort(lengths, kind="stable")
    ids, count, where = [], np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    done = first = 0
    while first < len(order):
        last = first + 1
        while last < len(order) and (last + 1 - first) * lengths[order[last]] <= cells:
            last = min(len(order), last + max(1, (last - first) // 8))
        part = order[first:last]
        found, n = best_pieces([known[i] for i in part], v)
        ids.append(found)
        count[part], where[part] = n, done + np.cumsum(n) - n
        done, first = done + len(found), last
    ids = np.concatenate([*ids, np.zeros(0, np.int32)])
    n = count[codes]
    # Place of every piece: where its run's pieces start, and on from there.
    at = np.arange(n.sum()) + np.repeat(where[codes] - (np.cumsum(n) - n), n)
    ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum([0, *sizes])]
    flat = ids[at]
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def decode_ids(ids: np.ndarray, v: Vocabulary) -> str:
    return b"".join([v.texts[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def encode(text: Column, v: Vocabulary) -> Column:
    """Piece ids of each text; none for an empty text, null for a null one."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return _in_batches(texts, lambda batch: encode_texts(batch, v))

    return ids(text)


def encode_table(docs: DataFrame, v: Vocabulary, text: str = "text", keys: tuple[str, ...] = ("doc_id",), check: bool = True) -> DataFrame:
    """The keys, ``ids`` as ``encode`` gives them, and ``restored``: whether decoding
    them gives the text back, which a null text counts as. It is null without ``check``.

    Texts are read and their ids handed on a few at a time, so that a task's memory
    does not depend on how many rows Spark sends it at once.
    """
    rows = docs.select(*(F.col(k) for k in keys), F.col(text).alias("_text"), F.lit(None).cast("array<int>").alias("ids"), F.lit(None).cast("boolean").alias("restored"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(len(keys))), 0).to_numpy(zero_copy_only=False)
            ends = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // TABLE_BYTES, append=-1)) + 1
            for start, end in zip([0, *ends], ends):
                part = batch.slice(start, end - start)
                texts = part.column(len(keys)).to_pylist()
                ids = encode_texts([t or "" for t in texts], v)
                restored = [t is None or decode_ids(i, v) == t if check else None for t, i in zip(texts, ids)]
                starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                missing = pa.array([t is None for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ids)), mask=missing)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keys)], lists, pa.array(restored, pa.bool_())], [*keys, "ids", "restored"])

    return rows.mapInArrow(encoded, rows.drop("_text").schema)


def decode(ids: Column, v: Vocabulary) -> Column:
    """The text that ``encode`` had; null for null."""

    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: None if x is None else decode_ids(x, v))

    return text(ids)


def _in_batches(texts: pd.Series, work: Callable[[list[str]], list]) -> pd.Series:
    """Apply ``work`` to the non-null texts, about ``BATCH_CHARS`` at a time."""
    out = np.full(len(texts), None, object)
    places, batch, total = [], [], 0

    def finish() -> None:
        for i, done in zip(places, work(batch)):
            out[i] = done
        places.clear()
        batch.clear()

    for i, t in enumerate(texts):
        if t is None:
            continue
        places.append(i)
        batch.append(t)
        total += len(t)
        if total > BATCH_CHARS:
            finish()
            total = 0
    finish()
    return pd.Series(out)
