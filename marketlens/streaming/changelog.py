"""Result tables that streaming queries keep up to date.

A stateful streaming aggregation in update mode emits, per micro-batch, the new version of every group it changed.
``ChangelogTable`` stores each micro-batch's output in its own folder ``epoch=<batch id>`` and resolves, when read,
the newest version of every unit (a key whose rows are replaced together). Writing a batch overwrites only its own
folder, so a micro-batch that is re-run after a failure (same batch id, same input) leaves the table exactly as one
run would: no row is lost or repeated. A unit whose new version has no rows (a page whose newer copy has no results)
is written as a marker row, so it replaces the old rows with nothing.

``AppendLog`` is the same without replacement, for outputs where every row is new (quarantine, rejects).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"
VERSION = "_version"
MARKER = "_marker"
_FINISHED = T.StructType([T.StructField("id", T.LongType())])


def _epoch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{EPOCH}={batch_id}"


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/{EPOCH}=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _listed_values(spark: SparkSession, path: str, column: str, schema: T.StructType) -> set[int]:
    """The values of a ``column=<n>`` folder level under ``path``, from the file listing alone."""
    pattern = re.compile(rf"/{column}=(\d+)/")
    try:
        files = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{column}=*").inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {int(m.group(1)) for f in files for m in [pattern.search(f)] if m}


class ChangelogTable:
    """A keyed result table fed by micro-batches; reading gives each unit's rows from its newest epoch.

    ``compact`` writes the resolved rows as of the newest epoch ``E`` to ``_base/upto=E``; later reads take that
    base plus the epochs after ``E`` only, so reading cost follows the table size rather than its history. Nothing
    is deleted: older epochs stay on storage and are pruned by the read.

    With ``version``, a column type, rows come with a column ``_version`` and a unit's newest rows are those with the
    greatest version instead of the latest epoch. A stream that cannot know whether an earlier micro-batch held a newer
    version then needs no state to find out. Units without rows keep their marker in the base, or an old version that
    arrives late would bring rows back.
    """

    def __init__(self, path: str, unit_keys: Sequence[str], schema: T.StructType, version: T.DataType | None = None):
        self.path = path
        self.unit_keys = list(unit_keys)
        self.schema = schema
        extra = [T.StructField(MARKER, T.BooleanType())]
        self._order = [VERSION, EPOCH] if version is not None else [EPOCH]
        if version is not None:
            extra.append(T.StructField(VERSION, version))
        self._stored = T.StructType(list(schema.fields) + extra)

    def write(self, rows: DataFrame, batch_id: int, marker: F.Column | None = None) -> None:
        """Store ``rows`` as the new version of every unit they mention, in one pass over ``rows``.

        ``marker`` flags rows that only mark a unit as rewritten (their other columns are ignored); a unit whose
        new version has no data rows is written as a single marker row. Reading ``rows`` once matters: a
        micro-batch of a stateful query must not run its state operators twice.
        """
        flag = F.lit(False) if marker is None else F.coalesce(marker, F.lit(False))
        cols = [
            (F.col(f.name) if f.name in self.unit_keys else F.when(~flag, F.col(f.name))).cast(f.dataType).alias(
                f.name
            )
            for f in self.schema.fields
        ]
        version = [F.col(VERSION)] if VERSION in self._order else []
        rows.select(*cols, flag.alias(MARKER), *version).write.mode("overwrite").parquet(_epoch_path(self.path, batch_id))

    def _base_path(self) -> str:
        return f"{self.path.rstrip('/')}/_base"

    def _finished_path(self) -> str:
        return f"{self.path.rstrip('/')}/_finished"

    def latest_base(self, spark: SparkSession) -> int | None:
        """The epoch of the newest compacted base that was written to its end, or None (read from the file listing,
        no data scanned). A base that a failure cut short has no entry under ``_finished`` and is never read."""
        bases = _listed_values(spark, self._finished_path(), "upto", _FINISHED)
        return max(bases) if bases else None

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """Stored rows (with markers and epochs) that can still be current: the newest base and later epochs."""
        stored = _read_epochs(spark, self.path, self._stored)
        base_epoch = self.latest_base(spark)
        if upto is not None and stored is not None:
            stored = stored.where(F.col(EPOCH) <= upto)
        if base_epoch is None:
            return stored
        base = spark.read.schema(self._stored).parquet(f"{self._base_path()}/upto={base_epoch}").withColumn(
            EPOCH, F.lit(base_epoch).cast("long")
        )
        if stored is None:
            return base
        return base.unionByName(stored.where(F.col(EPOCH) > base_epoch))

    def _resolved(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest stored rows of every unit, markers included."""
        stored = self._current(spark, upto)
        if stored is None:
            return spark.createDataFrame([], self._stored)
        order = F.struct(*self._order)
        newest = F.max(order).over(Window.partitionBy(*self.unit_keys))
        current = stored.withColumn("_newest", newest).where(order.eqNullSafe(F.col("_newest")))
        return current.select(*self._stored.fieldNames())

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        return self._resolved(spark, upto).where(~F.col(MARKER)).select(*self.schema.fieldNames())

    def epochs_since_base(self, spark: SparkSession) -> int:
        """Micro-batches stored after the newest base (read from the file listing, no data scanned)."""
        epochs = _listed_values(spark, self.path, EPOCH, self._stored)
        base_epoch = self.latest_base(spark)
        return len([e for e in epochs if base_epoch is None or e > base_epoch])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the resolved rows as of the newest epoch as a base; returns that epoch (None when empty)."""
        stored = _read_epochs(spark, self.path, self._stored)
        if stored is None:
            return None
        upto = stored.agg(F.max(EPOCH)).first()[0]
        if upto == self.latest_base(spark):
            return upto
        self._resolved(spark, upto).write.mode("overwrite").parquet(f"{self._base_path()}/upto={upto}")
        # One row in one file: it appears whole or not at all, and only after the base is complete.
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self._finished_path()}/upto={upto}")
        return upto


class AppendLog:
    """An append-only result table fed by micro-batches, one folder per batch id."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(
            _epoch_path(self.path, batch_id)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        stored = _read_epochs(spark, self.path, self.schema)
        if stored is None:
            return spark.createDataFrame([], self.schema)
        return stored.select(*self.schema.fieldNames())

    def read_epoch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one micro-batch wrote."""
        return spark.read.schema(self.schema).parquet(_epoch_path(self.path, batch_id))


BatchWriter = Callable[[DataFrame, int], None]
