import re

from hourwise.llm import license_scan as ls
from hourwise.llm.queries import licence_notices, table

PLAIN = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

ODD = [
    None,
    "",
    "ALL   Rights--reserved. all rights RESERVED",
    "cc by cc by cc cc by",
    "cc-by-nc 4.0, CC BY-SA",
    "reserved rights all",
    "all rightsé reserved",
    "ALL É rights reserved all",
    "Permission is hereby granted, free of charge, to any person obtaining one copy of this software",
    "Permission is hereby granted, at a charge, to any person obtaining a copy of this software",
    "the MIT License",
    "by cc general public license",
]


def literal(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PLAIN.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def columns(r):
    return r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels


def test_plain_phrases_match_a_literal_search(spark, sf001):
    texts = {r.doc_id: r.text for r in table(spark, sf001, "documents").collect()}
    rows = licence_notices(spark, sf001).collect()
    assert len(rows) == len(texts)
    assert any(r.n_base for r in rows)
    for r in rows:
        assert columns(r) == literal(texts[r.doc_id]), r.doc_id
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_odd_texts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in licence_notices(spark, str(tmp_path)).collect()}
    assert {i: columns(r) for i, r in rows.items()} == {i: literal(t) for i, t in enumerate(ODD)}
    assert rows[4].labels == "cc-by,cc-by-nc,cc-by-sa"
    assert rows[8].labels == "mit" and 0.8 <= rows[8].score < 1
    assert rows[9].labels == "", "a notice without its key phrase does not count"
    assert rows[10].labels == "mit"


def test_rare_words_come_from_the_key_phrase():
    for t, chosen in zip(ls.NOTICES, ls.rare_words(ls.NOTICES), strict=True):
        assert all(w in t.key.split() and t.text.split()[i] == w for w, i in chosen)


def test_short_forms_of_a_notice_count(spark, tmp_path):
    texts = ["Apache License 2.0", "Licensed under the Mozilla Public License", "Mozilla Public License"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.labels for r in licence_notices(spark, str(tmp_path)).collect()} == {0: "apache", 1: "mpl", 2: "mpl"}


GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission."""


def test_versions_are_told_apart(spark, tmp_path):
    cases = {
        GPL.format("", 2): "gpl,gpl-2",
        GPL.format("", 3): "gpl,gpl-3",
        GPL.format("Lesser ", 3): "gpl,lgpl",
        GPL.format("Affero ", 3): "agpl,gpl",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "gpl,gpl-3",
        "Under the GNU General Public License v2.": "gpl,gpl-2",
        "the General Public License": "gpl",
        BSD.format(""): "bsd,bsd-2-clause",
        BSD.format(CLAUSE): "bsd,bsd-3-clause",
        'Licensed under the Apache License, Version 2.0 (the "License");': "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "mpl,mpl-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "The software is provided by us without any fee, free of charge, in version 2 of the shop.": "",
    }
    spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.labels for r in licence_notices(spark, str(tmp_path)).collect()} == dict(enumerate(cases.values()))
