"""From collected documents to a training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns documents with the same columns; the last one repeats them as
often as the mix takes them. Between stages the documents are written to the shared folder and read again, so a lost
executor never costs more than the stage it was in.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, jobs, lines, mixing, near_duplicates
from marketlens.session import shared_dir
from marketlens.sources.tables import read_table


def _packed(docs: DataFrame, *known: str) -> DataFrame:
    """The ``known`` columns of ``docs``, and all others in one column ``rest``, so that no operator meets a column named like
    its own."""
    others = [F.col(f"`{x}`") for x in docs.columns if x not in known] or [F.lit(None).cast("int")]
    return docs.select(*known, F.struct(*(x.alias(f"c{i}") for i, x in enumerate(others))).alias("rest"))


def _unpacked(found: DataFrame, docs: DataFrame, *known: str, **changed: Column) -> DataFrame:
    """``found`` with the columns of ``docs`` in their order; ``changed`` replaces some."""
    others = [x for x in docs.columns if x not in known]
    places = {x: F.col(f"rest.c{i}") for i, x in enumerate(others)} | changed
    return found.select(*(places.get(x, F.col(x)).alias(x) for x in docs.columns))


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, made from id and text, as ids can be null or repeated. Only identical rows share one: should
    two others do, which a second hash shows, all keys are made anew."""
    second = F.xxhash64(F.lit("second"), F.col("doc_id").isNull(), "doc_id", "text")
    for turn in itertools.count():
        keyed = docs.withColumn("row_key", F.xxhash64(F.lit(turn), F.col("doc_id").isNull(), "doc_id", "text"))
        clashes = keyed.groupBy("row_key").agg(F.min(second).alias("least"), F.max(second).alias("most")).where("least != most")
        if clashes.isEmpty():
            return keyed


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier expects to be poor or toxic."""
    labels, rows = read_table(spark, base_dir, "labels"), _packed(docs, "doc_id", "text")
    graded = jobs.quality_grades(rows, rows, labels, carry=["text", "rest"])
    return _unpacked(graded.where(F.col("top_chance") >= jobs.KEEP_FROM), docs, "doc_id", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that three or more documents have, except from the latest."""
    found = lines.drop_repeated_lines(_packed(docs, "doc_id", "text"), carry=["rest"]).withColumnRenamed("kept", "text")
    kinds = dict(docs.dtypes)
    length = {"n_chars": F.length("text").cast(kinds["n_chars"])} if "n_chars" in kinds else {}
    return _unpacked(found, docs, "doc_id", "text", **length)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, that of the smallest id; a null id comes last."""
    rows = _with_row_key(_packed(docs, "doc_id", "text"))
    groups = near_duplicates.group_near_duplicates(rows, id_col="row_key", size=5, percent=80).distinct()
    ids = rows.groupBy("row_key").agg(F.first("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "row_key")
    first = groups.join(ids, F.col("doc_id") == F.col("row_key")).groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    kept = rows.join(first.select("row_key"), "row_key", "left_semi")
    # Of rows with the same id and text, one stays.
    one = F.min_by(F.struct("doc_id", "text", "rest"), F.to_json("rest")).alias("row")
    return _unpacked(kept.groupBy("row_key").agg(one).select("row.*"), docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents with ten consecutive words of a benchmark item."""
    rows = _packed(docs, "doc_id", "text")
    found = decontamination.find_benchmark_passages(rows, read_table(spark, base_dir, "benchmark"), carry=["rest"])
    return _unpacked(found.where(F.size("hits") == 0), docs, "doc_id", "text")


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights. A last column counts the copies of each from
    1: ``copy``, or ``copy_2`` and so on where ``docs`` has that already."""
    known = ("doc_id", "text", "source")
    rows = _with_row_key(_packed(docs, *known))
    copies = mixing.mix_sources(rows, id_col="row_key").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = copies.where("copies > 0").withColumnRenamed("doc_id", "row_key")
    taken = rows.join(taken, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    used = {x.lower() for x in docs.columns}
    name = next(x for i in itertools.count(1) if (x := f"copy_{i}" if i > 1 else "copy") not in used)
    # The number travels as one more column of ``docs``.
    return _unpacked(taken, docs.withColumn(name, F.lit(0)), *known, **{name: F.col("copy")})


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``; results stay in the shared folder until it is cleared."""
    docs, path = read_table(spark, base_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
