"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, from the longest down to the empty
one, predicts the next byte. A byte never seen in a context costs an escape to
the next shorter one. The language whose frozen statistics encode a text in the
fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 2
SYMBOLS = 128
#: Positions scored at once, which bounds a task's memory for texts of any length.
SLICE = 1 << 19
#: Languages whose code lengths are laid out at once, 16 MiB each.
GROUP = 4
#: Code lengths of texts (texts x languages) held at once.
CELLS = 1 << 22


def _symbols() -> np.ndarray:
    """Symbol of each byte. Letters fold to lower case; so do accented Latin
    letters, as a continuation byte keeps only its low five bits. Lead bytes stay
    apart, as they tell scripts and, within one, rows of letters."""
    table = np.full(256, 28, np.uint8)  # ASCII punctuation and control characters
    for c in range(26):
        table[[65 + c, 97 + c]] = c
    table[[9, 10, 11, 12, 13, 32]] = 26
    table[48:58] = 27
    table[0x80:0xC0] = 32 + np.arange(64) % 32
    table[0xC0:] = 64 + np.arange(64)
    return table


SYMBOL_OF = _symbols()
_PAD = b"\n" * ORDER


def _grams(joined: bytes, start: int, stop: int) -> np.ndarray:
    """For each position in [start, stop): its symbol with the ORDER before it."""
    s = SYMBOL_OF[np.frombuffer(joined, np.uint8, stop - start + ORDER, start - ORDER)].astype(np.int32)
    gram = np.zeros(stop - start, np.int32)
    for k in range(ORDER + 1):
        gram = gram * SYMBOLS + s[k : k + stop - start]
    return gram


def count_grams(texts: pd.Series) -> np.ndarray:
    """How often each gram occurs in the texts."""
    total = np.zeros(SYMBOLS ** (ORDER + 1), np.int64)
    joined = _PAD + _PAD.join(t.encode() for t in texts)
    for start in range(ORDER, len(joined), SLICE):
        total += np.bincount(_grams(joined, start, min(start + SLICE, len(joined))), minlength=len(total))
    return total


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits to encode each gram's last symbol after the symbols before it.

    With method C, a context with ``total`` occurrences of ``kinds`` symbols
    gives an unseen symbol kinds / (total + kinds) times what the next shorter
    context says; under the empty context all symbols are alike.
    """
    p = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(ORDER + 1):
        c = counts.reshape(-1, SYMBOLS**order, SYMBOLS).sum(0)
        total, kinds = c.sum(1, keepdims=True), (c > 0).sum(1, keepdims=True)
        shorter = np.tile(p, (len(c) // len(p), 1))
        with np.errstate(invalid="ignore"):
            p = np.where(total == 0, shorter, np.where(c > 0, c, kinds * shorter) / np.maximum(total + kinds, 1))
    return -np.log2(p).ravel()


@dataclass(frozen=True)
class SeenGrams:
    """Code lengths of any number of languages, kept as the grams that each has
    seen and how often. A slice lays out those of the languages in it."""

    seen: tuple[tuple[np.ndarray, np.ndarray], ...]

    def __getitem__(self, part: slice) -> np.ndarray:
        return np.stack([code_lengths(np.bincount(gram, n, SYMBOLS ** (ORDER + 1))) for gram, n in self.seen[part]])


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    bits: np.ndarray | SeenGrams  # languages x grams

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Code length of every text (rows) under every language (columns)."""
        joined = _PAD + _PAD.join(texts) + _PAD
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths + ORDER)
        # Edges cut the joined texts into gap, text, gap, text and so on.
        edges = np.stack([ends - lengths, ends], 1).ravel()
        sums = np.zeros((len(edges) + 1, len(self.languages)))
        for group in range(0, len(self.languages), GROUP):
            tables = self.bits[group : group + GROUP]
            for start in range(ORDER, len(joined), SLICE):
                stop = min(start + SLICE, len(joined))
                grams = _grams(joined, start, stop)
                first, last = np.searchsorted(edges, start, "right"), np.searchsorted(edges, stop, "left")
                cuts = np.concatenate([[start], edges[first:last]]) - start
                filled = np.diff(cuts, append=stop - start) > 0
                for k, bits in enumerate(tables, group):
                    sums[first : last + 1, k] += np.add.reduceat(bits[grams], cuts) * filled
        return sums[1::2]


def train(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = 1000) -> Model:
    """Fit on about ``sample`` different texts of every language.

    Documents are drawn by a hash of their text, so the same table gives the same
    model, and copies of a text count once. Rows without text or language are
    ignored. Only symbol counts, whose number the alphabet bounds for each
    language, reach the driver.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    shares = known.groupBy("lang").agg((F.lit(sample) / F.approx_count_distinct("text")).alias("share"))
    drawn = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text").distinct()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = count_grams(texts)
                (gram,) = counts.nonzero()
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": counts[gram]})

    totals = drawn.mapInPandas(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    seen = {lang: (own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in totals.toArrow().to_pandas().groupby("lang")}
    return Model(tuple(sorted(seen)), SeenGrams(tuple(seen[lang] for lang in sorted(seen))))


def identify(model: Model, text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the winner's share of the probability
    that all languages together give the text. A text that is null, or has no
    letter, is ``und`` with score 0; so is every text if no language was learned.
    """

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        known = texts.map(lambda t: t is not None and any(map(str.isalpha, t))).to_numpy(bool) & bool(model.languages)
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        places, most = np.flatnonzero(known), max(CELLS // max(len(model.languages), 1), 1)
        for first in range(0, len(places), most):
            part = places[first : first + most]
            bits = model.score([t.encode() for t in texts.iloc[part]])
            lang[part] = np.array(model.languages, object)[bits.argmin(1)]
            score[part] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        return pd.DataFrame({"lang": lang, "score": score})

    return best(text)
