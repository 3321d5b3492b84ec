import corpus_pipeline as cp
from hourwise.llm.queries import document_languages, near_duplicate_groups, quality_ledger, table


def test_each_stage_works_on_what_the_one_before_kept(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in cp.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(left) == len(set(left)) and set(left) < ids | {None}, name
        ids = set(left)
    packed = {r.doc_id for r in cp.run(spark, sf001).collect()}
    assert packed == ids


def test_stages_follow_their_operators(spark, sf001):
    docs = table(spark, sf001, "documents")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(cp.good_quality(spark, docs, sf001)) == ids(quality_ledger(spark, sf001).where("kept"))
    assert ids(cp.without_near_duplicates(spark, docs, sf001)) == ids(near_duplicate_groups(spark, sf001).where("doc_id = component_id"))
    und = ids(document_languages(spark, sf001).where("lang_pred = 'und'"))
    kept = ids(cp.known_languages(spark, docs, sf001))
    assert not und & kept and len(kept) > 0.98 * (docs.count() - len(und))


def test_odd_documents_pass_through(spark, odd):
    docs = table(spark, odd, "documents")
    repeated = docs.union(docs.limit(40)).selectExpr("*", "1 AS row", "'x' AS failed")
    for _, stage in cp.STAGES[:-1]:
        repeated = stage(spark, repeated, odd)
    rows = repeated.select("doc_id").collect()
    assert len(rows) == len(set(rows)) > 500
    empty = docs.limit(0)
    for _, stage in cp.STAGES:
        assert stage(spark, empty, odd).count() == 0
