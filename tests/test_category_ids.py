"""Category ids over several source folders and reloads."""

from __future__ import annotations

from marketlens import jobs
from marketlens.schemas import CATEGORY


def _folder(spark, path, rows):
    spark.createDataFrame(rows, CATEGORY).write.parquet(f"{path}/category.parquet")
    return str(path)


def test_folders_do_not_share_ids(spark, tmp_path):
    high = _folder(spark, tmp_path / "high", [(500, "Five hundred"), (3, "Three")])
    low = _folder(spark, tmp_path / "low", [(1, "One"), (7, "Seven"), (8, "Twice"), (9, "Twice")])
    new = lambda df: {r.category_name: r.category_id for r in df.where("is_new").collect()}
    names = sorted(set(jobs.NEW_CATEGORY_NAMES))
    for _ in range(2):
        assert new(jobs.assign_category_ids(spark, high)) == {n: 501 + i for i, n in enumerate(names)}
        assert new(jobs.assign_category_ids(spark, low)) == {n: 10 + i for i, n in enumerate(names)}
        assert {r.category_name for r in spark.table("category").collect()} == {"One", "Seven", "Twice", *names}
    loaded = jobs.ingest_category(spark, low)
    assert {tuple(r) for r in loaded.collect()} == {(1, "One"), (7, "Seven")}
    assert {tuple(r) for r in spark.table("category").collect()} == {(1, "One"), (7, "Seven"), *((10 + i, n) for i, n in enumerate(names))}
    assert new(jobs.assign_category_ids(spark, low)) == {n: 10 + i for i, n in enumerate(names)}
    assert spark.table("category").count() == 2 + len(names)
