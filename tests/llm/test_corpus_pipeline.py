"""The pipeline's stages on small tables, each judged on what it was given."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert len({r.doc_id for r in rows}) == len(rows)
        counts.append(len(rows))
        docs = spark.createDataFrame(rows, docs.schema)
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0] and counts[3] < counts[2]


def test_one_of_near_duplicates_stays_with_repeated_and_missing_ids(spark):
    """Invented rows: repeated ones, near copies, and texts without id, alone or with copies."""
    texts = [[f"{x}{i}" for i in range(60)] for x in "abcde"]
    near = [" ".join([*x[:-1], "other"]) for x in texts]
    a, b, c, d, e = (" ".join(x) for x in texts)
    rows = [(1, a), (1, a), (None, a), (3, near[0]), (None, b), (None, c), (None, c), (None, near[2]),
            (5, d), (4, near[3]), (None, near[4]), (7, e), (8, "alone"), (8, "another")]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, place int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect() if rows[r.place] == (r.doc_id, r.text)]
    third = [x for x in found if x in ((None, c), (None, near[2]))]
    assert len(third) == 1
    assert sorted(found, key=str) == sorted(
        [(1, a), (None, b), *third, (4, near[3]), (7, e), (8, "alone"), (8, "another")], key=str)


def test_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert packed.count() > 0


def test_the_language_of_a_text_is_identified_once(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en", 22)], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in kept.collect()] == [(1, "the cat sat on the mat", "en", 22)]
