"""The corpus pipeline stage by stage on made-up documents."""

import corpus_pipeline as P

# The password is made up for this test.
TEXT = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, TEXT, 0), (2, TEXT + " more", 0), (3, "password=hunter2222 is here", 0), (4, None, None)]


def test_copies_go_and_secrets_are_masked(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_chars long")
    kept = P.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    masked = {r.doc_id: (r.text, r.n_chars) for r in P.mask_secrets(spark, kept, "").collect()}
    assert masked == {1: (TEXT, len(TEXT)), 3: ("[secret] is here", 16), 4: (None, None)}
    assert {r.doc_id for r in P.pack(spark, kept, "").collect()} == {1, 3, 4}


def test_repeated_rows_are_copies_and_shared_ids_are_not(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, TEXT), (1, TEXT), (2, TEXT + " more"), (2, other), (5, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row_number string")
    kept = [tuple(r) for r in P.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept) == [(1, TEXT, "clash"), (2, other, "clash"), (5, None, "clash")]
    assert P.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_run_packs_the_documents_that_pass(spark, small_dir):
    ids = {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    packed = {r.doc_id for r in P.run(spark, small_dir).select("doc_id").collect()}
    assert packed and packed <= ids
