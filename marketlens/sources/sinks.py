"""Save query results: catalog tables, views and CSV exports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV writer settings that keep values intact through a round trip: RFC 4180 quote doubling instead of backslash
# escapes, no trimming of leading or trailing spaces, and a header line. Empty text is written as an empty field,
# like a null, so the unnamed index column gets a bare empty header name.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Save a result as a catalog table (replacing an earlier one by default) and return a scan of it.

    The table is always written at its warehouse location explicitly, so files that an earlier session left
    there (a session with its own in-memory catalog) are replaced instead of failing the job.
    """
    spark = df.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    df.write.mode(mode).format("parquet").option("path", f"{warehouse}/{name}").saveAsTable(name)
    return spark.table(name)


def set_origin(spark: SparkSession, name: str, origin: str) -> None:
    """Note on a saved table which source it was made from (``origin``: letters and digits)."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('origin' = '{origin}')")


def has_origin(spark: SparkSession, name: str, origin: str) -> bool:
    """Whether the catalog has the table ``name`` and it was made from ``origin``."""
    if not spark.catalog.tableExists(name):
        return False
    return not spark.sql(f"SHOW TBLPROPERTIES {name}").where((F.col("key") == "origin") & (F.col("value") == origin)).isEmpty()


def refresh_partitions(df: DataFrame, name: str, partition_col: str, changed: Sequence[str]) -> DataFrame:
    """Make the saved table ``name`` equal ``df``, rewriting only the partitions that ``changed`` lists.

    A listed partition that ``df`` has rows for is replaced; one without rows leaves the table. A table that the catalog
    lacks is written whole. ``partition_col`` holds text. Returns a scan with the columns in the order of ``df``.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
        df.repartition(partition_col).write.mode("overwrite").partitionBy(partition_col).option("path", path).saveAsTable(name)
    elif changed:
        rows = df.where(F.col(partition_col).isin(list(changed))).repartition(partition_col)
        left = {r[0] for r in rows.select(partition_col).distinct().collect()}
        if left:
            before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            try:
                rows.select(spark.table(name).columns).write.insertInto(name, overwrite=True)
            finally:
                spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
        for value in sorted(set(changed) - left):
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_col} = '{value}')")
    return spark.table(name).select(df.columns)


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed table unless the catalog already has it (files another session left at its location
    are replaced, as in ``save_table``)."""
    if not spark.catalog.tableExists(name):
        return replace_table(spark, name, schema)
    return spark.table(name)


def replace_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed table, discarding any earlier table of that name."""
    return save_table(spark.createDataFrame([], schema), name, mode="overwrite")


def publish_view(spark: SparkSession, view_name: str, table_name: str) -> DataFrame:
    """Name the rows of a saved table as a view, without storing them twice."""
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {table_name}")
    return spark.table(view_name)


@contextmanager
def _names_differ_by_case(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def export_csv(
    df: DataFrame, path: str, index_col: str = "index", in_index_order: bool = False,
    header: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as one CSV folder at ``path``, replacing earlier content.

    ``index_col`` must already hold a 0-based row number. It is written first with an empty header, the way an
    unnamed index column looks. Rows are range-partitioned and sorted on the index, so the part files in name order
    hold the rows in index order without funnelling them through one task. ``in_index_order`` says the partitions
    already hold consecutive index ranges in order (as ``with_row_index`` leaves them), which skips that shuffle.
    ``header`` names the other columns in the files, where names may differ in case only; it defaults to their own.
    """
    other = [c for c in df.columns if c != index_col]
    rows = df if in_index_order else df.repartitionByRange(F.col(index_col))
    out = rows.sortWithinPartitions(index_col).select(index_col, *[_csv_text(df, c) for c in other])
    with _names_differ_by_case(df.sparkSession):
        named = out.toDF("", *(other if header is None else header))
        named.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(
    spark: SparkSession, path: str, index_col: str = "index", columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an export back as text columns, naming the unnamed first column ``index_col``. ``columns`` names the others
    by position, for files whose header holds names that differ in case only."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if columns is not None:
        text = [T.StructField(c, T.StringType()) for c in columns]
        return reader.schema(T.StructType([T.StructField(index_col, T.LongType()), *text])).csv(path)
    df = reader.csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, index_col).withColumn(index_col, F.col(index_col).cast("bigint"))


def _csv_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType,
                          T.TimestampNTZType)):
        return col.alias(name)
    return F.to_json(col).alias(name)
