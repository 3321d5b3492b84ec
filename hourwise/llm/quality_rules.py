"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores its outcome as one
bit of ``failed`` beside the measurements, so a new policy, or the question what
a rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.once import computed_once

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

#: Rule name and the condition under which a document fails it. The position
#: in the list is the rule's bit in the ledger: append, never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("too_short", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "4 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("fragments", "word_chars < 2 * n_words"),
    ("shouting", "2 * n_capitals > word_chars"),
    ("unbroken_text", "word_chars > 40 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document is kept if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_short", "repeated_passages"))
#: Leaves out ``unbroken_text``: scripts without spaces fail it rightfully.
DEFAULT = Policy("default", 1, (*BASE.rules, "symbols", "repeated_lines", "fragments", "shouting"))


def _repeated_words(words: Column) -> tuple[Column, Column]:
    """Hashes of all windows of ``words``; and, given the column ``_windows`` of
    those, its repeated ones as sorted (hash, start) pairs, null if none."""
    hashes = F.transform(words, lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    windows = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    w = F.col("_windows")
    pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return windows, F.when(F.size(F.array_distinct(w)) < F.size(w), pairs)


def measure(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys and the measurements of each text, one row per input row.

    ``n_repeat_words`` counts the words that lie in an eight-word window found
    twice or more in the text. A null or empty text measures zero throughout.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    ids = [F.col(k) for k in keys]
    split = docs.select(
        *ids,
        F.regexp_extract_all(t, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(t, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )
    windows, pairs = _repeated_words(F.col("_words"))
    counted = split.select(
        *ids,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    measures = [c for c in counted.columns if c != "_windows"]
    p = F.col("_pairs")
    twice = lambda x, j: (x["h"] == F.get(p, j - 1)["h"]) | (x["h"] == F.get(p, j + 1)["h"])
    starts = F.sort_array(F.transform(F.filter(p, lambda x, j: F.coalesce(twice(x, j), F.lit(False))), lambda x: x["i"]))
    s = F.col("_starts")
    covered = F.transform(s, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words")
    found = counted.select(*measures, pairs.alias("_pairs")).select(*measures, starts.alias("_starts"))
    return computed_once(found, list(keys), [*(F.col(c) for c in measures if c not in keys), repeated])


def ledger(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``measure`` with the bits of all failed rules in ``failed``."""
    bits = sum((F.expr(rule).cast("long") * (1 << i) for i, (_, rule) in enumerate(RULES)), F.lit(0).cast("long"))
    return measure(docs, text, keys).withColumn("failed", bits)


def passes(policy: Policy, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that only it rejects, which would return if the rule were dropped.

    Counts per pattern of bits come first, so no text and no document is moved.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = [name for name, _ in RULES]
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in policy.rules)))
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0))
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            total(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failing"),
            total(F.col("bits") == F.col("r.bit")).alias("only_this_rule"),
        )
    )
