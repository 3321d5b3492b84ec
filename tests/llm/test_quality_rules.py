import re
from collections import Counter

from hourwise.llm import quality_rules as q
from hourwise.llm.queries import quality_ledger, table

ODD = [
    None,
    "",
    " \t\n\n",
    "one",
    "a b c d e f g h a b c d e f g h",
    "x " * 30,
    "line one here\nline one here\n\n\nline one here\nother",
    "  nbsp is a word \x0b\x0c tab",
    "#*$%&|<> é😀 #",
    "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 2 + "z " + "w1 w2 w3 w4 w5 w6 w7 w8",
]


def literal(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def columns(r):
    return (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)


def test_measurements_match_a_literal_count(spark, sf001):
    texts = {r.doc_id: r.text for r in table(spark, sf001, "documents").collect()}
    rows = quality_ledger(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert columns(r) == literal(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_odd_texts(spark, tmp_path):
    rows = [(i, t, "extra", 7) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string, failed int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: columns(r) for r in quality_ledger(spark, str(tmp_path)).collect()}
    assert got == {i: literal(t) for i, t in enumerate(ODD)}


def test_policies_and_ablation_follow_the_bits(spark):
    entries = spark.createDataFrame([(1, 0), (2, 0b1), (3, 0b11), (4, 0b100), (5, 0b1)], "doc_id long, failed long")
    assert {r.doc_id for r in entries.where(q.passes(q.BASE)).collect()} == {1, 4}
    effect = {r.rule: (r.failing, r.only_this_rule) for r in q.ablation(entries, q.DEFAULT).collect()}
    assert effect["too_short"] == (3, 2)
    assert effect["repeated_passages"] == (1, 0)
    assert effect["symbols"] == (1, 1)
    assert effect["shouting"] == (0, 0)


def test_clean_prose_is_kept_and_junk_is_not(spark, sf001):
    labels = table(spark, sf001, "labels").where("toxic = 0")
    rows = quality_ledger(spark, sf001).join(labels, "doc_id").where("n_words >= 20").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert q.ledger(empty).count() == 0
    assert q.ablation(q.ledger(empty), q.BASE).count() == 0


def test_a_filter_does_not_repeat_the_measuring(spark):
    df = spark.createDataFrame([(1, "a b c d " * 500)], "doc_id long, text string")
    plan = q.ledger(df).where("failed = 0").select("doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
