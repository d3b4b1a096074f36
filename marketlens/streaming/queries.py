"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function takes streaming DataFrames and an output folder, starts the query and returns the
``StreamingQuery``; the matching ``read_*`` gives the result table as it stands. Progress (source offsets and
operator state) lives in ``<out_dir>/checkpoint``, so a stopped job resumes where it left off.

Rows of any age count, so no watermark bounds the state: the state is the result itself (one entry per group) and,
where repeated rows must count once, the set of row fingerprints seen. Large deployments should keep that state in
RocksDB (``spark.sql.streaming.stateStore.providerClass``), which ``start_query`` selects when nothing is set.
Once every input row has arrived, each result equals the batch query of the same name over the whole table,
whatever the micro-batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions import json as J
from marketlens.functions.dates import day_of, year_month
from marketlens.functions.keys import category_key
from marketlens.operators.joins import join_small
from marketlens.plans import listings as L
from marketlens.plans.snapshots import ITEM_COLUMNS, SNAPSHOT_PREFERENCE
from marketlens.plans.sales import ORDER_PREFERENCE
from marketlens.sources.tables import table_path
from marketlens.streaming.changelog import AppendLog, BatchWriter, ChangelogTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# To count the rows of its state, RocksDB looks up every row once more before it writes it. No job uses that count.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_NTZ_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files with its declared schema.

    The path is given as a one-name glob, which streams a single file and a folder of files alike.
    """
    path = table_path(base_dir, name)
    parent, leaf = path.rsplit("/", 1)
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{parent}/{{{leaf}}}")


def fingerprint(df: DataFrame, cols: list[str] | None = None) -> F.Column:
    """SHA-256 of a row's JSON form (every column, nulls and microseconds included): the key that keeps one copy
    of each exact repeat in streaming state without storing whole rows."""
    cols = cols or df.columns
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), _NTZ_JSON), 256))


def start_query(
    df: DataFrame, writer: BatchWriter, out_dir: str, mode: str = "update", available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a micro-batch writer and a checkpoint in ``out_dir``.

    ``available_now`` processes everything that has arrived and stops (a scheduled incremental run); otherwise the
    query keeps running with ``interval`` between micro-batches.
    """
    spark = df.sparkSession
    J.allow_duplicate_keys(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    if spark.conf.get(COUNT_STATE_ROWS, None) in (None, ""):
        spark.conf.set(COUNT_STATE_ROWS, "false")
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", f"{out_dir}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval or "1 minute")
    return w.start()


def _best(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Streaming "one winning row per key": a grouped max over (preference..., rest of row)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


# ---------------------------------------------------------------- daily close


def _daily_close_table(out_dir: str) -> ChangelogTable:
    return ChangelogTable(f"{out_dir}/table", ["_day", "item_id", "seller_id"],
                          T.StructType([T.StructField("_day", T.DateType()), *schemas.ITEM.fields]))


def start_last_price_per_day(items: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Keep each listing's daily closing snapshot current; a late snapshot can replace a day's close."""
    keyed = items.withColumn("_day", day_of("datetime_ref"))
    closes = _best(keyed, ["_day", "item_id", "seller_id"], ["datetime_ref", *SNAPSHOT_PREFERENCE])
    table = _daily_close_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return start_query(closes, write, out_dir, **kw)


def read_last_price_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return _daily_close_table(out_dir).read(spark).select(*ITEM_COLUMNS)


# ---------------------------------------------------------------- order de-duplication


def _dedup_table(out_dir: str) -> ChangelogTable:
    return ChangelogTable(f"{out_dir}/table", ["order_id"], schemas.TRANSACTIONS)


def start_dedup_transactions(orders: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Upsert one current row per order id; a later-arriving row of any age can replace the earlier choice."""
    best = _best(orders, ["order_id"], ORDER_PREFERENCE)
    table = _dedup_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return start_query(best, write, out_dir, **kw)


def read_dedup_transactions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _dedup_table(out_dir).read(spark)


# ---------------------------------------------------------------- sales aggregates


def _distinct_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("_fp", fingerprint(orders)).dropDuplicates(["_fp"]).drop("_fp")


SELLER_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def start_seller_daily_sales(orders: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Running orders, units and revenue per seller and day over distinct order rows."""
    totals = _distinct_orders(orders).groupBy("seller_id", day_of("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
    )
    table = ChangelogTable(f"{out_dir}/table", ["seller_id", "day"], SELLER_DAILY_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return start_query(totals, write, out_dir, **kw)


def read_seller_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return ChangelogTable(f"{out_dir}/table", ["seller_id", "day"], SELLER_DAILY_SCHEMA).read(spark)


MONTHLY_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("total_items_sold", T.LongType()),
        T.StructField("sell_amount", T.DoubleType()),
        T.StructField("total_sells", T.LongType()),
        T.StructField("_text", T.StringType()),
    ]
)
_MONTHLY_UNIT = ["seller_id", "year_month", "_text"]


def start_monthly_category_sales(
    orders: DataFrame, category: DataFrame, category_name: str, out_dir: str, **kw
) -> StreamingQuery:
    """Per-seller monthly sales of the categories named ``category_name``, kept current as orders arrive.

    The chosen category ids are a static, size-bounded side joined to the stream. Seller names are not looked up
    per micro-batch (that would scan the whole client table every batch); ``read_monthly_category_sales`` attaches
    them once per read.
    """
    chosen = category.where(F.col("category_name") == F.lit(category_name)).select(
        F.col("category_id").alias("matched_id")
    ).distinct()
    matched = join_small(orders.withColumn("matched_id", category_key("category_id")), chosen, "matched_id")
    totals = (
        _distinct_orders(matched)
        .withColumn("year_month", year_month("created_at"))
        .groupBy("seller_id", "year_month", F.col("category_id").alias("_text"), "matched_id")
        .agg(
            F.sum("quantity").alias("total_items_sold"),
            F.sum(F.col("price") * F.col("quantity")).alias("sell_amount"),
            F.count(F.lit(1)).alias("total_sells"),
        )
    )
    table = ChangelogTable(f"{out_dir}/table", _MONTHLY_UNIT, MONTHLY_CATEGORY_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumnRenamed("matched_id", "category_id"), batch_id)

    return start_query(totals, write, out_dir, **kw)


def read_monthly_category_sales(spark: SparkSession, out_dir: str, client: DataFrame) -> DataFrame:
    """The current monthly sales with each seller's name from ``client`` (null for unknown sellers)."""
    table = ChangelogTable(f"{out_dir}/table", _MONTHLY_UNIT, MONTHLY_CATEGORY_SCHEMA)
    names = client.select(F.col("client_id").alias("seller_id"), "name")
    current = table.read(spark).join(names, "seller_id", "left")
    return current.select(
        "category_id", "name", "seller_id", "year_month", "total_items_sold", "sell_amount", "total_sells"
    )


# ---------------------------------------------------------------- collected responses


SEARCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category_id", T.StringType()),
    ]
)


def _search_result_table(out_dir: str) -> ChangelogTable:
    return ChangelogTable(f"{out_dir}/table", ["term", "page_offset"], SEARCH_RESULT_SCHEMA, L.VERSION_TYPE)


def start_search_results(pages: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Parse search pages into result rows; a later copy of a page replaces the rows of the earlier one.

    The stream keeps no state: rows are stored with the version of their page, and reading picks the newest.
    """
    table = _search_result_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = L.page_results(L.counted_pages(batch)).withColumn("_version", L.response_version())
        rows = parsed.select("term", "page_offset", "_version", F.posexplode_outer("results").alias("pos", "r"))
        fields = L._result_fields(F.col("r"))
        table.write(
            rows.select("term", "page_offset", "_version", "pos", *fields), batch_id, marker=F.col("pos").isNull()
        )

    return start_query(pages, write, out_dir, mode="append", **kw)


def read_search_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return _search_result_table(out_dir).read(spark)


LISTING_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("scalars", T.MapType(T.StringType(), T.StringType())),
    ]
)
FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def _new_failures(responses: DataFrame, source: str, ref: F.Column) -> DataFrame:
    """The unusable responses of one stream, each distinct row once. Usable ones leave before the de-duplication, so
    only the fingerprints of failures stay in state."""
    seen = responses.withColumn("_fp", fingerprint(responses))
    return L.failures(seen, source).select(
        F.lit(source).alias("source"), ref.alias("ref"), "status", "reason", "fetched_at", "_fp"
    )


def start_listing_details(batches: DataFrame, out_dir: str, **kw) -> tuple[StreamingQuery, StreamingQuery]:
    """Unwrap batch lookups into detail rows (a later usable fetch of a batch replaces its rows) and log unusable
    responses to a rejects table. The detail query keeps no state: rows are stored with the version of their fetch, and
    reading picks the newest."""
    table = _detail_table(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        arrays = L.batch_arrays(batch, latest_per_batch=True).withColumn("_version", L.response_version())
        bodies = L.body_rows(arrays, ["batch_no", "_version"], with_scalars=True, outer=True)
        rows = bodies.select("batch_no", "_version", "pos", "body", *L._doc_columns(F.col("body")), "scalars")
        table.write(rows, batch_id, marker=~J.is_object("body"))

    details = start_query(batches, write, f"{out_dir}/details", mode="append", **kw)
    failed = _new_failures(batches, "batch_responses", F.col("batch_no").cast("string")).dropDuplicates(["_fp"])
    rejects_log = AppendLog(f"{out_dir}/rejects", FAILURE_SCHEMA)
    rejects = start_query(
        failed, lambda b, i: rejects_log.write(b, i), f"{out_dir}/rejects_query", mode="append", **kw
    )
    return details, rejects


def _detail_table(out_dir: str) -> ChangelogTable:
    return ChangelogTable(f"{out_dir}/table", ["batch_no"], LISTING_DETAIL_SCHEMA, L.VERSION_TYPE)


def read_listing_details(spark: SparkSession, out_dir: str) -> DataFrame:
    return _detail_table(out_dir).read(spark)


def read_listing_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return AppendLog(f"{out_dir}/rejects", FAILURE_SCHEMA).read(spark)


def start_failed_responses(
    pages: DataFrame, singles: DataFrame, batches: DataFrame, out_dir: str, **kw
) -> StreamingQuery:
    """Log unusable responses from the three response streams to one rejects table, each distinct row once."""
    page_ref = F.concat_ws("|", F.col("term"), F.col("page_offset").cast("string"))
    failures = (
        _new_failures(pages, "search_pages", page_ref)
        .unionByName(_new_failures(singles, "item_responses", F.col("item_id")))
        .unionByName(_new_failures(batches, "batch_responses", F.col("batch_no").cast("string")))
        .dropDuplicates(["source", "_fp"])
    )
    log = AppendLog(f"{out_dir}/table", FAILURE_SCHEMA)
    return start_query(failures, lambda b, i: log.write(b, i), out_dir, mode="append", **kw)


def read_failed_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return AppendLog(f"{out_dir}/table", FAILURE_SCHEMA).read(spark)


VALIDATION_SCHEMA = T.StructType([*schemas.ITEM.fields, T.StructField("reason", T.StringType())])


def start_item_validation(items: DataFrame, out_dir: str, **kw) -> StreamingQuery:
    """Check each distinct snapshot against the declared not-null and length rules as it arrives: good rows are
    appended to the item table, bad rows with their reason to the quarantine."""
    unique = items.withColumn("_fp", fingerprint(items)).dropDuplicates(["_fp"]).drop("_fp")
    any_null = F.lit(False)
    for c in ITEM_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in schemas.MAX_LENGTH["item"].items():
        too_long = too_long | (F.char_length(F.col(c)) > n)
    checked = unique.withColumn(
        "reason", F.when(any_null, F.lit("null_value")).when(too_long, F.lit("too_long"))
    )
    checked_log = AppendLog(f"{out_dir}/checked", VALIDATION_SCHEMA)
    good_log = AppendLog(f"{out_dir}/item", schemas.ITEM)
    bad_log = AppendLog(f"{out_dir}/quarantine", VALIDATION_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read once, into a staged folder; the two outputs are split from the staged files,
        # so the de-duplication state is not run twice.
        checked_log.write(batch, batch_id)
        staged = checked_log.read_epoch(batch.sparkSession, batch_id)
        good_log.write(staged.where(F.col("reason").isNull()), batch_id)
        bad_log.write(staged.where(F.col("reason").isNotNull()), batch_id)

    return start_query(checked, write, out_dir, mode="append", **kw)


def read_item_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return AppendLog(f"{out_dir}/quarantine", VALIDATION_SCHEMA).read(spark)


def read_validated_items(spark: SparkSession, out_dir: str) -> DataFrame:
    return AppendLog(f"{out_dir}/item", schemas.ITEM).read(spark)


# Streams whose results are change-log tables, by job name: the table inside a stream's output folder.
_CHANGELOGS = {
    "last_price_per_day": _daily_close_table,
    "dedup_transactions": _dedup_table,
    "seller_daily_sales": lambda out: ChangelogTable(f"{out}/table", ["seller_id", "day"], SELLER_DAILY_SCHEMA),
    "monthly_category_sales": lambda out: ChangelogTable(f"{out}/table", _MONTHLY_UNIT, MONTHLY_CATEGORY_SCHEMA),
    "search_results": _search_result_table,
    "listing_details": _detail_table,
}


def compact_if_due(spark: SparkSession, name: str, out_dir: str, min_epochs: int = 20) -> int | None:
    """Compact the change-log result of stream ``name`` once ``min_epochs`` micro-batches have landed since the
    last compaction; returns the new base epoch, or None when nothing was due."""
    table = _CHANGELOGS[name](out_dir)
    if table.epochs_since_base(spark) < min_epochs:
        return None
    return table.compact(spark)
