"""The corpus pipeline over the smallest tables: every stage's decisions show in what it returns."""

from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.sources.tables import read_table


def test_stages(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, seen = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    labels = {r.doc_id: r.quality == 1 and r.toxic == 0 for r in read_table(spark, small_dir, "labels").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        left = {r.doc_id: r.text for r in docs.collect()}
        assert len(left) == docs.count() and set(left) <= set(seen)
        if name == "quality":
            judged = [(i in left) == good for i, good in labels.items() if i in seen]
            assert sum(judged) >= 0.9 * len(judged)
        if name != "lines":
            assert all(left[i] == seen[i] for i in left)
        seen = left
    mixed = corpus_pipeline.mix(spark, docs, small_dir).collect()
    assert mixed and {r.doc_id for r in mixed} <= set(seen) and {r.copy for r in mixed} <= {1, 2}


def test_documents_without_an_id_of_their_own(spark):
    """Different texts stay when their ids are null or repeated; copies go, whatever their ids."""
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(8)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (7, texts[4]), (3, texts[2]), (9, texts[5])]
    docs = spark.createDataFrame([(*x, "web", len(x[1])) for x in rows], "doc_id long, text string, source string, n_chars long").checkpoint()
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    want = {(None, texts[0]), (None, texts[1]), (3, texts[2]), (5, texts[3]), (5, texts[4]), (9, texts[5])}
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert len(found) == len(want) and set(found) == want
    mixed = corpus_pipeline.mix(spark, left.checkpoint(), "").collect()
    assert len(mixed) == 9  # one and a half times six documents of one length


def test_columns_named_like_those_of_the_stages(spark, small_dir):
    """Every stage keeps extra columns with any name, and the stages can read their own result."""
    docs = read_table(spark, small_dir, "documents").limit(60)
    clashing = ["expected_grade", "n_lines", "row_key", "n_words", "hits", "copy", "Rest", "c0", "a b", "size", "kept", "copies"]
    for x in clashing:
        docs = docs.withColumn(x, F.concat(F.lit(f"{x} of "), "doc_id"))
    docs = docs.withColumn("notes", F.create_map("source", "doc_id")).checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, small_dir).checkpoint()
        assert found.columns == docs.columns + ["copy_2"] * (name == "mixing") and found.count(), name
        assert all(r[x] == f"{x} of {r.doc_id}" for r in found.collect() for x in clashing)
    bare = docs.select("doc_id", "text", "source")
    for _, stage in corpus_pipeline.STAGES:
        bare = stage(spark, bare, small_dir).checkpoint()
    assert bare.columns == ["doc_id", "text", "source", "copy"]
