"""Finds licence notices through a positional index of their rarest words.

Each notice is a template of consecutive words. Its rarest words, by inverse
document frequency over the templates, form an index from word to (template,
offset). A text looks up only those words. Hits that agree on where a template
would start are then checked word by word, with its key phrase required.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.once import computed_once

#: Runs of ASCII letters and digits and of any other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``key`` must occur word for word; of the rest, ``share`` must agree."""

    label: str
    text: str
    key: str
    share: float = 1.0


PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

PUBLISHED = "as published by the free software foundation"
#: Notices and opening passages of common licences. Those that name a version also
#: require the words around it.
NOTICES = (
    Template("agpl", "gnu affero general public license", "affero general public license", 0.8),
    Template("apache", "licensed under the apache license version", "apache license", 0.3),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2 0", 0.2),
    Template("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "agreed to in writing software distributed under the license", 0.8),
    Template("boost", "boost software license", "boost software license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms", 0.8),
    Template("bsd-2-clause", "materials provided with the distribution this software is provided by", "distribution this software is provided by", 0.8),
    Template("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "contributors may be used to endorse or promote products", 0.8),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal", "cc0 1 0"),
    Template("epl", "eclipse public license", "eclipse public license"),
    *(
        Template(f"gpl-{version}", text, text)
        for version in (2, 3)
        for text in (
            f"gnu general public license version {version}",
            f"gnu general public license v{version}",
            f"gnu general public license {PUBLISHED} version {version}",
            f"gnu general public license {PUBLISHED} either version {version} of the license",
        )
    ),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee", 0.8),
    Template("lgpl", "gnu lesser general public license", "lesser general public license", 0.8),
    Template("mit", "released under the mit license", "mit license", 0.4),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person", 0.8),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license", 0.3),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0", 0.5),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software", 0.8),
    Template("zlib", "without any express or implied warranty in no event will the authors be held liable", "implied warranty in no event will the authors", 0.8),
)


def rare_words(templates: tuple[Template, ...], n: int = 3) -> list[list[tuple[str, int]]]:
    """For each template, the ``n`` words of its key phrase with the highest
    inverse document frequency, and their places in the template."""
    seen = Counter(w for t in templates for w in set(t.text.split()))
    chosen = []
    for t in templates:
        words, key = t.text.split(), t.key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        ranked = sorted(range(at, at + len(key)), key=lambda i: (-math.log(len(templates) / seen[words[i]]), i))
        chosen.append([(words[i], i) for i in ranked[:n]])
    return chosen


def _literal(rows: list[tuple], names: str) -> Column:
    return F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(names.split(), row))) for row in rows))


def scan(docs: DataFrame, templates: tuple[Template, ...], text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys, ``n_words``, and ``matches``: an array of (template, start,
    share), where template is the place in ``templates``, start counts words from
    0 and share is the part of the template's words that agree.

    A null or empty text has no words and no matches. Overlapping and repeated
    notices are all reported.
    """
    index = rare_words(templates)
    postings: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
    for t, chosen in enumerate(index):
        for word, offset in chosen:
            postings[word].append((t, offset, len(chosen)))
    ids = [F.col(k) for k in keys]
    words, hits, starts, found = (F.col(c) for c in ("_words", "_hits", "_starts", "_found"))

    by_word = F.create_map(*(c for w, p in postings.items() for c in (F.lit(w), _literal(p, "t offset need"))))
    place = lambda i: F.transform(F.element_at(by_word, F.get(words, i)), lambda p: F.struct(p["t"].alias("t"), (i - p["offset"]).alias("start"), p["need"].alias("need")))
    # Sorted, the hits of one template and start are neighbours: all of its rare
    # words agree where the last of ``need`` equal entries follows the first.
    agree = lambda x, j: F.coalesce(F.get(starts, j + x["need"] - 1) == x, F.lit(False))

    bodies = F.array(*(F.array(*map(F.lit, t.text.split())) for t in templates))
    spans = []
    for t in templates:
        body, key = t.text.split(), t.key.split()
        spans.append((len(body), next(i for i in range(len(body)) if body[i : i + len(key)] == key), len(key), t.share))
    limits = _literal(spans, "n key n_key share")

    def compared(x: Column) -> Column:
        body, limit = F.get(bodies, x["t"]), F.get(limits, x["t"])
        same = F.transform(body, lambda w, k: F.coalesce(F.get(words, x["start"] + k) == w, F.lit(False)))
        return F.struct(
            x["t"].alias("template"),
            x["start"].cast("long").alias("start"),
            (F.size(F.filter(same, lambda s: s)) / limit["n"]).alias("share"),
            F.forall(F.slice(same, limit["key"] + 1, limit["n_key"]), lambda s: s).alias("key"),
            limit["share"].alias("least"),
        )

    # Lower-casing beyond A-Z changes no word boundary and makes no template word.
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    found_rows = (
        docs.select(*ids, F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("_words"))
        .select(*ids, "_words", F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(postings)), i)), lambda i: i.isNotNull()).alias("_hits"))
        .select(*ids, "_words", F.sort_array(F.flatten(F.transform(hits, place))).alias("_starts"))
        .select(*ids, "_words", F.transform(F.filter(starts, agree), compared).alias("_found"))
    )
    good = F.filter(found, lambda m: m["key"] & (m["share"] >= m["least"]))
    matches = F.transform(good, lambda m: F.struct(m["template"], m["start"], m["share"]))
    return computed_once(found_rows, list(keys), [F.size(words).cast("long").alias("n_words"), matches.alias("matches")])


def labels_of(matches: Column, templates: tuple[Template, ...]) -> Column:
    """Distinct labels of the matches, sorted and joined by commas."""
    names = F.array(*(F.lit(t.label) for t in templates))
    return F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: F.get(names, m["template"])))), ",")
