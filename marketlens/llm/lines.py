"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes.

Documents come in batches, the largest ids first. A run holds the lines that one batch saw first, sorted by hash, with
the document that keeps them. Each new batch is anti-joined with the runs so far: lines that no run knows become its own
run, all others are repeats. When a level has several runs they are merged into one of the next level, so a batch never
meets more than a few. A line is dropped from its repeats once enough documents have it.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as tx
from marketlens.session import shared_dir

SPACES = b" \t\n\v\f\r"
_LAST_ID = (1 << 63) - 1
_KEY = ["high", "low"]
#: A line with more than this part of all repeats is treated on its own.
HOT = 10_000


class LineRuns:
    """Sorted runs of line hashes in a folder: (high, low, doc), every line once.

    Runs are bucketed by line, with as many buckets as shuffles have partitions. A batch is shuffled once, when its own
    lines are grouped, and then meets every run bucket by bucket; the runs stay where they are.
    """

    def __init__(self, spark, path: str, fan: int = 3):
        self.spark, self.path, self.fan = spark, path, fan
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, lines: DataFrame, level: int) -> DataFrame:
        # Only tables have buckets. The name is needed for a moment; the files and what was read from them remain.
        name = f"line_run_{uuid.uuid4().hex}"
        lines.write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY).option("path", f"{self.path}/level{level}-{name}").saveAsTable(name)
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        return run

    def add(self, lines: DataFrame) -> DataFrame:
        """Take a batch (high, low, doc); returns its repeats: rows that do not keep their line."""
        first = lines.groupBy(*_KEY).agg(F.max("doc").alias("doc"))
        for level in self.levels:
            for run in level:
                first = first.join(run, _KEY, "left_anti")
        own = self._write(first, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan:
                self._write(functools.reduce(DataFrame.union, runs).repartition(self.buckets, *_KEY), level + 1)
                self.levels[level] = []
        return lines.join(own, [*_KEY, "doc"], "left_anti")


def _in_common(repeats: DataFrame, documents: int, path: str) -> DataFrame:
    """The ``repeats`` of lines that at least ``documents`` documents have, counting the one that keeps the line.

    Lines with more than one in ``HOT`` of all repeats are fewer than ``HOT``, so they can be sent to all tasks; their
    repeats stay where they are. The others are shuffled by line, and none of them is large.
    """
    spark = repeats.sparkSession
    repeats.groupBy(*_KEY).agg(F.count("*").alias("n")).write.parquet(f"{path}/repeated")
    counts = spark.read.schema("high long, low long, n long").parquet(f"{path}/repeated")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= documents - 1)
    hot = F.col("n") > total / HOT
    marked = repeats.join(F.broadcast(counts.where(hot)), _KEY, "left")
    often = marked.where(F.col("n") >= documents - 1).drop("n")
    return often.union(marked.where("n is null").drop("n").join(common.where(~hot).drop("n"), _KEY))


def _hashes(text: bytes, least: int) -> Iterator[tuple[bytes, bytes]]:
    """Every line with the hash of its key: stripped, A-Z in lower case; none for keys that are too short."""
    for line in text.split(b"\n"):
        key = line.strip(SPACES).lower()
        long = len(key) >= least and len(key.decode()) >= least
        yield line, hashlib.blake2b(key, digest_size=16).digest() if long else b""


def _keys(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.portions(batch, "text"):
                high, low, docs = [], [], []
                for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist(), strict=True):
                    own = {x for _, x in _hashes((text or "").encode(), least) if x}
                    high += [int.from_bytes(x[:8], "big", signed=True) for x in own]
                    low += [int.from_bytes(x[8:], "big", signed=True) for x in own]
                    docs += [doc] * len(own)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in (high, low, docs)], [*_KEY, "doc"])

    return find


def _rest(least: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.portions(batch, "text"):
                counts, dropped, kept = [], [], []
                for text, lines in zip(part.column("text").to_pylist(), part.column("lines").to_pylist(), strict=True):
                    text = text or ""
                    counts.append(text.count("\n") + 1)
                    if lines:
                        gone = {x["high"].to_bytes(8, "big", signed=True) + x["low"].to_bytes(8, "big", signed=True) for x in lines}
                        stay = [line for line, x in _hashes(text.encode(), least) if x not in gone]
                        text = b"\n".join(stay).decode()
                        dropped.append(counts[-1] - len(stay))
                    else:
                        dropped.append(0)
                    kept.append(text)
                found = {"n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()), "kept": pa.array(kept, pa.string())}
                given = {x: part.column(x) for x in part.schema.names if x not in ("doc", "text", "lines")}
                yield pa.record_batch(given | found)

    return drop


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: int = 20,
    documents: int = 3,
    batches: int = 4,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Drop lines of at least ``least`` characters that ``documents`` or more have, except from the largest id.

    Lines are compared without white space at their ends and with A-Z in lower case. Returns one row per row of ``docs``:
    doc_id, n_lines (before), n_dropped and kept (the other lines, unchanged). A null or empty text is one empty line. A
    null id counts as the largest; rows that share an id count as one document, in number and in what is kept. Columns of
    ``docs`` named in ``carry`` come first after the id, others are ignored. Runs are written to the shared folder and stay there until it is cleared.
    """
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/lines-{uuid.uuid4().hex[:12]}"
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc"), *carry)
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc", shares)).first()[0] if shares else None
    batch = sum((F.col("doc") <= x).cast("int") for x in bounds) if bounds else F.lit(0)  # 0: the largest ids
    lines = docs.select("doc", "text").mapInArrow(_keys(least), "high long, low long, doc long")
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(f"{path}/lines")
    lines = spark.read.schema("high long, low long, doc long, batch int").parquet(f"{path}/lines")
    runs, repeats = LineRuns(spark, path), []
    for i in range(batches):
        repeats.append(runs.add(lines.where(F.col("batch") == i).select(*_KEY, "doc").distinct()))
    gone = _in_common(functools.reduce(DataFrame.union, repeats), documents, path).groupBy("doc").agg(F.collect_set(F.struct(*_KEY)).alias("lines"))
    kinds = dict(docs.dtypes)
    given = ", ".join(f"`{x}` {kinds[x]}" for x in ("doc_id", *carry))
    return docs.join(gone, "doc", "left").mapInArrow(_rest(least), f"{given}, n_lines long, n_dropped long, kept string")
