import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from hourwise.llm import unigram_tokens as ut
from hourwise.llm.queries import document_tokens, table

ODD = ["", " ", "  two  spaces ", "a\n\n\tb", "▁literal▁ mark", "日本語とé😀", "x" * 5000, "<0x0A> </s> \x00 nul", "ends in space "]


def source() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model_file(tmp_path_factory):
    """The vocabulary as a unigram model, which the library can search too."""
    ours = ut.read_vocabulary(source(), ranked=True)
    proto = sentencepiece_model_pb2.ModelProto()
    with open(source(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, ours.scores, strict=True):
        piece.score = float(score)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_ids_match_the_sentencepiece_library(spark, sf0001, model_file):
    """Equal ids, or where sums tie but for rounding, equally likely ones."""
    texts = [r.text for r in table(spark, sf0001, "documents").collect() if r.text] + [t for t in ODD if "▁" not in t]
    library = SentencePieceProcessor(model_file=model_file)
    v = ut.read_vocabulary(model_file)
    same = 0
    for t, ids in zip(texts, ut.encode_texts(texts, v), strict=True):
        want = library.encode(t)
        same += ids.tolist() == want
        assert v.scores[ids].sum(dtype=float) == pytest.approx(v.scores[want].sum(dtype=float), rel=1e-7), t[:80]
    assert same > 0.9 * len(texts)


def test_decoding_restores_every_text(spark, sf001, odd):
    v = ut.read_vocabulary(source(), ranked=True)
    assert [ut.decode_ids(i, v) for i in ut.encode_texts(ODD, v)] == ODD
    for folder in (sf001, odd):
        rows = document_tokens(spark, folder).collect()
        assert len(rows) == table(spark, folder, "documents").count()
        assert all(r.restored for r in rows)


def test_tables_and_columns_encode_alike(spark, monkeypatch):
    """Made-up rows with a null text, repeats, and columns named as the results are."""
    monkeypatch.setattr(ut, "TABLE_BYTES", 16)
    v = ut.read_vocabulary(source(), ranked=True)
    texts = [None, *ODD, "one two", "one two"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id LONG, text STRING, ids STRING, restored STRING")
    rows = ut.encode_table(docs, v).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts))) and all(r.restored for r in rows)
    ids = ut.encode(F.col("text"), v)
    columns = docs.select("doc_id", ids.alias("ids"), ut.decode(ids, v).alias("text")).orderBy("doc_id").collect()
    assert [r.ids for r in columns] == [r.ids for r in rows] and rows[0].ids is None
    assert [r.text for r in columns] == texts
    assert ut.encode_table(docs.limit(0), v).collect() == []


def test_small_batches_give_the_same_ids(monkeypatch):
    v = ut.read_vocabulary(source(), ranked=True)
    texts = [*ODD, "one two", "one two"]
    whole = ut.encode_texts(texts, v)
    for a, b in zip(whole, ut.encode_texts(texts, v, cells=64), strict=True):
        assert np.array_equal(a, b)


def test_long_runs_are_searched_alone_with_the_same_ids(monkeypatch):
    """Made-up text without spaces, in several scripts."""
    v = ut.read_vocabulary(source(), ranked=True)
    mixed = "".join(f"word{i}字{chr(0x4E00 + i * i % 5000)}é😀nothing" for i in range(60))
    texts = [mixed, mixed[3:], mixed[:400], *ODD]
    alone = ut.encode_texts(texts, v)
    monkeypatch.setattr(ut, "FEW_RUNS", 0)
    for a, b in zip(alone, ut.encode_texts(texts, v), strict=True):
        assert np.array_equal(a, b)


def test_a_megabyte_without_spaces():
    v = ut.read_vocabulary(source(), ranked=True)
    text = "".join(f"{i * i:x}" for i in range(130_000))
    assert len(text) > 1_000_000
    (ids,) = ut.encode_texts([text], v)
    assert ut.decode_ids(ids, v) == text


def test_trie_finds_exactly_its_pieces():
    words = {w.encode(): i for i, w in enumerate(["a", "ab", "abc", "b", "ba", "é", "éa"])}
    trie = ut.Trie(words)

    def look_up(word):
        state = 0
        for byte in word:
            child = trie.base[state] + byte
            if trie.check[child] != state:
                return -1
            state = child
        return trie.value[state]

    assert all(look_up(w) == i for w, i in words.items())
    assert look_up(b"ac") == look_up(b"c") == look_up(b"abcd") == -1
