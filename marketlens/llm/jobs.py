"""Each corpus operator applied to the tables of a folder, with production settings.

Every function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` and returns one compact row per document
or hit: counts, places and digests of what the operator keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination,
    languages,
    licenses,
    lines,
    mixing,
    near_duplicates,
    periodic,
    pivots,
    quality,
    secrets,
    suffix_arrays,
    superkmers,
)
from marketlens.sources.tables import read_table

#: Documents stay if the chance of the highest grade is at least this.
KEEP_FROM = 0.5


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that an earlier document or place already has."""
    found = suffix_arrays.drop_repeated_strings(read_table(spark, base_dir, "documents"), size=100)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold 10 consecutive words of a benchmark item."""
    docs, items = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    found = decontamination.find_benchmark_passages(docs, items, window=10)
    hit = F.aggregate("hits", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), _digest(F.col("items")).alias("items_sha256")
    ).withColumn("contaminated", F.col("n_hit") > 0)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours by inner product of every twentieth vector, in whole 64ths."""
    vectors = read_table(spark, base_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return pivots.top_k(vectors.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0, k=20)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in documents."""
    found = secrets.scan_for_secrets(read_table(spark, base_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    known = secrets.KINDS[:3]
    return found.select(
        "doc_id",
        *(F.size(of(x)).cast("long").alias(f"n_{x}") for x in known),
        F.sha2(text(of(*known)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines of 20 characters or more that at least two later documents repeat."""
    found = lines.drop_repeated_lines(read_table(spark, base_dir, "documents"), least=20, documents=3)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def quality_grades(docs: DataFrame, corpus: DataFrame, labels: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Grades of ``docs`` by the ratings of ``corpus``: 0 for poor texts, 1 for good but toxic ones, 2 for the rest."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = quality.train(corpus, labels.select("doc_id", grade.alias("grade")), top=2)
    return quality.grade_documents(docs, model, carry=carry)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to keep."""
    docs = read_table(spark, base_dir, "documents")
    graded = quality_grades(docs, docs, read_table(spark, base_dir, "labels"))
    return graded.withColumn("kept", F.col("top_chance") >= KEEP_FROM)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word shingles."""
    found = near_duplicates.group_near_duplicates(read_table(spark, base_dir, "documents"), size=4, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that documents name."""
    found = licenses.scan_for_licenses(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents"), weights=(5, 2, 1), total=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of 20 words that an earlier document or place already has."""
    found = superkmers.drop_repeated_passages(read_table(spark, base_dir, "documents"), size=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by the profiles of those two thirds of the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = languages.identify_languages(docs, languages.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def periodic_passages(docs: DataFrame) -> DataFrame:
    """The phrases that ``docs`` repeat end to end: the longest such stretch, and digests of all and of the text without."""
    found = periodic.find_periodic_runs(docs, least=12)
    longest = F.array_min(F.transform("runs", lambda x: F.struct(-x["length"], x["start"], x["period"])))
    longest = F.struct(longest["start"].alias("start"), (-longest["col1"]).alias("length"), longest["period"].alias("period"))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.floor(F.expr("1000 * longest.length / longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
