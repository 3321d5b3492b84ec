import itertools
import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourwise.llm import token_alignment as ta
from hourwise.llm.queries import aligned_tokens, table

# Made-up texts: blanks, control strings, marks that both vocabularies use.
ODD = [
    None, "", " ", "  two  spaces ", "a\n\n\tb", "▁literal▁ mark", "日本語とé😀 x", "x" * 500, "<0x0A> </s> <|endoftext|> <unk> \x00 nul",
    "ends in space ", "don't can't we'll  see　 it", "words and more words. " * 40, " " * 300 + "z", "one two", "one two",
]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    """Groups of a text as lists of ids, from the libraries' own whole encodings."""
    first = Tokenizer.from_file(paths()[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=paths()[1])
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        if any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in (a, b)):
            return []
        ends = [dict(zip(itertools.accumulate(len(t) for _, t in tokens), itertools.count(1))) for tokens in (a, b)]
        out, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            out.append(([t for t, _ in a[i : ends[0][end]]], [t for t, _ in b[j : ends[1][end]]]))
            i, j = ends[0][end], ends[1][end]
        return out

    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


@pytest.mark.parametrize("chunk,part", [(ta.CHUNK, ta.PART), (7, 20), (64, 3)])
def test_groups_match_whole_encodings(spark, plain, chunk, part, monkeypatch):
    """Also when every text is cut into many fragments, whose joins span both steps."""
    monkeypatch.setattr(ta, "FAN", 32)
    docs = spark.createDataFrame([(i % 13, t, "x") for i, t in enumerate(ODD)], "doc_id LONG, text STRING, groups STRING")
    found = ta.align(docs, ta.read_vocabularies(*paths()), chunk=chunk, part=part).collect()
    want = [(i % 13, plain(t)) for i, t in enumerate(ODD)]
    as_row = lambda i, g: (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), written(g), [a[-1] << 32 | b[-1] for a, b in g])
    assert sorted((r.doc_id, r.n_a, r.n_b, r.groups, r.links) for r in found) == sorted(as_row(*w) for w in want)


def test_joining_fragments_is_associative():
    rng = random.Random(3)
    ids = lambda least: ",".join(str(rng.randrange(9)) for _ in range(rng.randrange(least, 3)))
    group = lambda: f";{ids(1)}|{ids(1)}"
    some = lambda: ta.Fragment(ids(0), ids(0), None, "", "") if rng.random() < 0.4 else ta.Fragment(ids(1), ids(1), "".join(group() for _ in range(rng.randrange(3))), ids(0), ids(0))
    for _ in range(300):
        x, y, z = some(), some(), some()
        assert ta.join(ta.join(x, y), z) == ta.join(x, ta.join(y, z)) == ta.join_all([x, y, z])


def test_documents_match_brute_force(spark, odd, plain):
    rows = [(r.doc_id, r.text, plain(r.text)) for r in table(spark, odd, "documents").collect()]
    counts = Counter((a[-1], b[-1]) for _, _, g in rows for a, b in g)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for i, _, g in rows:
        n = [(counts[a[-1], b[-1]], highest[b[-1]]) for a, b in g]
        digest = sha256(written(g).encode()).hexdigest() if g else ""
        want.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(c == h for c, h in n), sum(c for c, _ in n), digest))
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, aligned_tokens(spark, odd).collect()), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert ta.with_link_counts(ta.align(docs, ta.read_vocabularies(*paths()))).collect() == []
