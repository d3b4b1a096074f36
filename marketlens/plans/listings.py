"""The listing job's collection side: collected search pages and item lookups turned into flat tables.

Responses were collected by an HTTP client and landed as rows (``search_pages``, ``item_responses``,
``batch_responses``) holding the raw body text. Everything here works on those rows: payloads are parsed once into
``VARIANT`` values, the client's paging rule and per-term cap become window functions, and the id batches for the
next collection are computed from the listings.

Payload parsing never fails a job: broken text, unexpected shapes and error bodies give no rows and are reported
by ``failed_responses``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import json as J
from marketlens.operators.dedup import distinct_rows, latest_per_key, spread
from marketlens.operators.records import records_to_table, scalar_variant_fields
from marketlens.operators.rowindex import with_row_index
from marketlens.schemas import DEFAULT_CAP, DETAIL_BATCH_SIZE, SEARCH_PAGE_SIZE


def _result_fields(v: Column) -> list[Column]:
    """The listing fields the job reads from a search result or an item document."""
    return [
        J.text_field(v, "id").alias("id"),
        J.text_field(v, "title").alias("title"),
        J.double_field(v, "price").alias("price"),
        J.text_field(v, "category_id").alias("category_id"),
    ]


# ---------------------------------------------------------------- search pages


def counted_pages(search_pages: DataFrame) -> DataFrame:
    """One copy per (term, page_offset): the latest ``fetched_at``, then the longer payload.

    The payload's digest and the status break any remaining tie, so the choice is repeatable.
    """
    pages = search_pages.withColumn("_version", response_version())
    return latest_per_key(pages, ["term", "page_offset"], ["_version"]).drop("_version")


def response_version() -> Column:
    """Orders the fetches of one request: the greatest is the one that counts."""
    return F.struct(
        "fetched_at", F.length("payload").alias("payload_len"), F.sha2("payload", 256).alias("digest"), "status"
    )


VERSION_TYPE = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload_len", T.IntegerType()),
        T.StructField("digest", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]
)


def page_results(pages: DataFrame) -> DataFrame:
    """Adds ``results``: the payload's ``results`` array when the payload is an object holding one, else null."""
    J.allow_duplicate_keys(pages.sparkSession)
    return pages.withColumn("results", J.object_array_field("payload", "results"))


def search_results(search_pages: DataFrame) -> DataFrame:
    """Every counted page parsed into one row per result element, whatever its status; no paging rule, no cap."""
    parsed = page_results(counted_pages(spread(search_pages, "term", "page_offset")))
    exploded = parsed.select("term", "page_offset", F.posexplode("results").alias("pos", "r"))
    return exploded.select("term", "page_offset", F.col("pos").cast("int").alias("pos"), *_result_fields(F.col("r")))


def accepted_pages(search_pages: DataFrame, cap: int = DEFAULT_CAP, page_size: int = SEARCH_PAGE_SIZE) -> DataFrame:
    """The pages a term's paging uses, with the results count and status of each (see ``accepted_page_results``)."""
    return accepted_page_results(spread(search_pages, "term", "page_offset"), cap, page_size).drop("results")


def accepted_page_results(
    search_pages: DataFrame, cap: int = DEFAULT_CAP, page_size: int = SEARCH_PAGE_SIZE
) -> DataFrame:
    """The pages a term's paging uses: offsets 0, ``page_size``, ... below ``cap``, moving on only past a page
    with at least ``page_size`` results; the first shorter page (empty, broken or an error body) is accepted and
    ends the term, and a missing offset ends it without a row.

    Page ``j`` is accepted exactly when all ``j`` earlier offsets are present and full, that is when the number of
    full pages before it equals ``j``. Only offsets below ``cap`` are parsed, and a term's window holds at most
    ``cap / page_size`` pages.
    """
    candidates = counted_pages(
        search_pages.where((F.col("page_offset") < cap) & (F.col("page_offset") % page_size == 0))
    )
    n_results = F.when(F.col("results").isNull(), 0).otherwise(F.size("results"))
    parsed = page_results(candidates).withColumn("n_results", n_results)
    w = Window.partitionBy("term").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.count_if(F.col("n_results") >= page_size).over(w), F.lit(0))
    accepted = parsed.withColumn("_full_before", full_before).where(
        F.col("page_offset") == F.col("_full_before") * page_size
    )
    return accepted.select(
        "term", "page_offset", F.col("n_results").cast("int").alias("n_results"), "status", "results"
    )


def pages_of(terms: DataFrame, search_pages: DataFrame) -> DataFrame:
    """The pages of the given terms. A semi-join ignores repeated terms, so they need no de-duplication; the pages are
    spread before it, while they are a plain scan whose splits are known without running anything."""
    return spread(search_pages, "term", "page_offset").join(terms.select("term"), "term", "left_semi")


def search_listings(
    terms: DataFrame, search_pages: DataFrame, cap: int = DEFAULT_CAP, page_size: int = SEARCH_PAGE_SIZE
) -> DataFrame:
    """The listing rows of each search term, in page and array order, capped at ``cap`` per term.

    Pages are matched to terms by exact text. Each terms row gets its own copy of its term's rows, so a repeated
    term repeats them. ``rank`` counts from 1 per terms row and ``pos`` is the index in the page's array.
    """
    pages = pages_of(terms, search_pages)
    accepted = accepted_page_results(pages, cap, page_size)
    rows = accepted.select("term", "page_offset", F.posexplode("results").alias("pos", "r"))
    w = Window.partitionBy("term").orderBy("page_offset", "pos")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)
    listed = ranked.join(terms, "term", "inner")
    return listed.select(
        "term_no",
        "term",
        F.col("rank").cast("int").alias("rank"),
        F.col("page_offset").cast("int").alias("page_offset"),
        F.col("pos").cast("int").alias("pos"),
        *_result_fields(F.col("r")),
    )


def result_counts(
    terms: DataFrame, search_pages: DataFrame, cap: int = DEFAULT_CAP, page_size: int = SEARCH_PAGE_SIZE
) -> DataFrame:
    """Per terms row: pages accepted, results seen on them, and listings kept after the cap."""
    accepted = accepted_page_results(pages_of(terms, search_pages), cap, page_size)
    per_text = accepted.groupBy("term").agg(
        F.count(F.lit(1)).alias("accepted_pages"), F.sum("n_results").alias("results_seen")
    )
    kept = search_listings(terms, search_pages, cap, page_size).groupBy("term_no").agg(
        F.count(F.lit(1)).alias("results_kept")
    )
    out = terms.join(per_text, "term", "left").join(kept, "term_no", "left")
    return out.select(
        "term_no",
        "term",
        F.coalesce(F.col("accepted_pages"), F.lit(0)).cast("bigint").alias("accepted_pages"),
        F.coalesce(F.col("results_seen"), F.lit(0)).cast("bigint").alias("results_seen"),
        F.coalesce(F.col("results_kept"), F.lit(0)).cast("bigint").alias("results_kept"),
    )


def listings_by_many_terms(terms: DataFrame, search_pages: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Listing ids that at least two terms rows found; the listing job counts these more than once."""
    listed = search_listings(terms, search_pages, cap).where(F.col("id").isNotNull())
    per_id = listed.groupBy("id").agg(
        F.count_distinct("term_no").alias("term_rows"),
        F.count(F.lit(1)).alias("listed_rows"),
        F.min("term_no").alias("first_term_no"),
    )
    return per_id.where(F.col("term_rows") >= 2).select(
        "id",
        F.col("term_rows").cast("bigint").alias("term_rows"),
        F.col("listed_rows").cast("bigint").alias("listed_rows"),
        "first_term_no",
    )


def id_batches(
    terms: DataFrame, search_pages: DataFrame, cap: int = DEFAULT_CAP, size: int = DETAIL_BATCH_SIZE
) -> DataFrame:
    """The listed ids in (term_no, rank) order, repeats kept and nulls left out, cut into consecutive request
    batches of ``size``; only the last batch may be shorter.

    The global position comes from a distributed row index; each batch then gathers at most ``size`` ids.
    """
    ids = search_listings(terms, search_pages, cap).where(F.col("id").isNotNull()).select("term_no", "rank", "id")
    return cut_into_batches(ids, ["term_no", "rank"], size)


def cut_into_batches(ids: DataFrame, order: list[str], size: int) -> DataFrame:
    """Column ``id`` of ``ids`` in ``order`` (a unique key), cut into groups of ``size``: batch_idx, ids_csv, n_ids."""
    indexed = with_row_index(ids, order, "_idx")
    grouped = indexed.groupBy(F.floor(F.col("_idx") / size).alias("batch_idx")).agg(
        F.array_sort(F.collect_list(F.struct("_idx", "id"))).alias("_ids")
    )
    return grouped.select(
        F.col("batch_idx").cast("bigint").alias("batch_idx"),
        F.array_join(F.transform("_ids", lambda x: x["id"]), ",").alias("ids_csv"),
        F.size("_ids").cast("int").alias("n_ids"),
    )


# ---------------------------------------------------------------- item lookups


def object_documents(responses: DataFrame, once: bool = False) -> DataFrame:
    """Status-200 rows whose payload is a JSON object, with the parsed document as ``doc``; with ``once``, exact
    repeated rows count once."""
    J.allow_duplicate_keys(responses.sparkSession)
    usable = spread(responses.where(F.col("status") == 200), "item_id")
    parsed = (distinct_rows(usable) if once else usable).withColumn("doc", J.parse("payload"))
    return parsed.where(J.is_object("doc"))


def batch_bodies(
    batch_responses: DataFrame, latest_per_batch: bool = False, with_scalars: bool = False, once: bool = False
) -> DataFrame:
    """Item documents inside multi-listing lookups: one row per array element whose ``body`` is an object.

    Uses status-200 rows whose payload is a JSON array; each payload is parsed once. With ``latest_per_batch`` only
    the latest ``fetched_at`` of each ``batch_no`` counts (then the longer payload): a top-1 window per batch, whose
    partitions hold only the fetches of one batch. Exact repeated rows need no separate pass, since every consumer
    keeps one winner per batch or per id; ``once`` adds that pass for those that don't. Absent, null, text, number or
    array bodies give no row; empty objects and error objects do.

    ``with_scalars`` adds ``scalars``, every scalar field of the body as text with numbers as written. That takes a
    second parse of each payload, so callers that only need typed fields leave it out.
    """
    arrays = batch_arrays(batch_responses, latest_per_batch, once)
    found = ["batch_no", "fetched_at", "payload_len"]
    return body_rows(arrays, found, with_scalars).where(J.is_object("body"))


def batch_arrays(batch_responses: DataFrame, latest_per_batch: bool = False, once: bool = False) -> DataFrame:
    """The usable batch lookups with their elements as ``elements`` (see ``batch_bodies``)."""
    J.allow_duplicate_keys(batch_responses.sparkSession)
    usable = spread(batch_responses.where(F.col("status") == 200), "batch_no")
    arrays = (
        (distinct_rows(usable) if once else usable)
        .withColumn("elements", J.array_text_elements("payload"))
        .where(F.col("elements").isNotNull())
        .withColumn("payload_len", F.length("payload"))
    )
    if latest_per_batch:
        w = Window.partitionBy("batch_no").orderBy(response_version().desc())
        arrays = arrays.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return arrays


def body_rows(arrays: DataFrame, keep: list[str], with_scalars: bool, outer: bool = False) -> DataFrame:
    """``keep``, ``pos`` and ``body`` of every element of the batch arrays, whatever kind the body is, and with
    ``with_scalars`` the body's scalar fields as text (see ``batch_bodies``). ``outer`` keeps empty arrays as one row
    without a position."""
    explode = F.posexplode_outer if outer else F.posexplode
    if not with_scalars:
        rows = arrays.select(*keep, explode("elements").alias("pos", "e"))
        return rows.select(*keep, F.col("pos").cast("int").alias("pos"), J.field(F.col("e"), "body").alias("body"))
    written = J.array_text_elements(J.quote_numbers("payload"))
    both = F.arrays_zip(F.col("elements").alias("v"), written.alias("written"))
    rows = arrays.select(*keep, explode(both).alias("pos", "e"))
    return rows.select(
        *keep, F.col("pos").cast("int").alias("pos"), J.field(F.col("e.v"), "body").alias("body"),
        J.scalar_fields(J.field(F.col("e.written"), "body")).alias("scalars"),
    )


def _doc_columns(doc: Column) -> list[Column]:
    return [
        J.text_field(doc, "id").alias("id"),
        J.text_field(doc, "title").alias("title"),
        J.double_field(doc, "price").alias("price"),
        J.text_field(doc, "category_id").alias("category_id"),
        J.bigint_field(doc, "seller_id").alias("seller_id"),
    ]


def listing_details(batch_responses: DataFrame) -> DataFrame:
    """One flat row per usable item document in the batch lookups, with its scalar fields as a text map.

    A retried batch (several usable rows for one ``batch_no``) counts only its latest fetch.
    """
    bodies = batch_bodies(batch_responses, latest_per_batch=True, with_scalars=True)
    return bodies.select("batch_no", "pos", *_doc_columns(F.col("body")), "scalars")


def details_by_id(batch_responses: DataFrame, with_scalars: bool = True) -> DataFrame:
    """One detail per listing id from the batch lookups: the highest ``batch_no``, then array position.

    Columns: id, title, price, category_id, seller_id and, with ``with_scalars``, ``scalars`` (every scalar field
    as text; building it is the costly part, so callers that only need the typed fields leave it out). The typed
    fields break any further tie, so the choice never depends on input order.
    """
    extra = ["scalars"] if with_scalars else []
    bodies = batch_bodies(batch_responses, with_scalars=with_scalars).select(
        "batch_no", "pos", "fetched_at", *_doc_columns(F.col("body")), *extra
    ).where(F.col("id").isNotNull())
    fields = ["title", "price", "category_id", "seller_id"]
    carried = fields + extra
    order = F.struct("batch_no", "pos", "fetched_at", *fields)
    best = bodies.groupBy("id").agg(F.max_by(F.struct(*carried), order).alias("_d"))
    return best.select("id", *[F.col(f"_d.{c}").alias(c) for c in carried])


def listed_detail_rows(
    terms: DataFrame, search_pages: DataFrame, batch_responses: DataFrame, cap: int = DEFAULT_CAP,
    with_scalars: bool = True,
) -> DataFrame:
    """Listed rows joined to their listing's detail: term_no, rank, id, the typed fields and (optionally)
    ``scalars``."""
    listed = search_listings(terms, search_pages, cap).select("term_no", "rank", "id")
    return listed.join(details_by_id(batch_responses, with_scalars), "id", "inner")


def listed_item_details(
    terms: DataFrame, search_pages: DataFrame, batch_responses: DataFrame, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Each listed row joined to its listing's detail record; rows without a detail vanish, repeats stay."""
    rows = listed_detail_rows(terms, search_pages, batch_responses, cap, with_scalars=False)
    return rows.select("term_no", "rank", "id", "title", "price", "category_id")


def listing_coverage(
    terms: DataFrame, search_pages: DataFrame, batch_responses: DataFrame, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Listed rows whose id has no detail record (null ids included): the gaps in the detail collection."""
    listed = search_listings(terms, search_pages, cap).select("term_no", "rank", "id")
    details = details_by_id(batch_responses, with_scalars=False).select("id")
    return listed.join(details, "id", "left_anti").select("term_no", "rank", "id")


def item_by_id(item_responses: DataFrame, ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Single-listing lookups by id: the latest usable response per requested id (status 200, object payload;
    ties go to the longer payload). Ids without a usable response give no row."""
    docs = object_documents(item_responses).withColumn("_len", F.length("payload"))
    if ids is not None:
        spark = item_responses.sparkSession
        wanted = ids if isinstance(ids, DataFrame) else spark.createDataFrame([(i,) for i in ids], "item_id string")
        docs = docs.join(wanted.select("item_id"), "item_id", "left_semi")
    flat = docs.select("item_id", "fetched_at", "_len", "payload", *_doc_columns(F.col("doc")))
    best = latest_per_key(flat, ["item_id"], ["fetched_at", "_len", "payload"])
    return best.select("item_id", "fetched_at", "id", "title", "price", "category_id", "seller_id")


def latest_item_details(item_responses: DataFrame, batch_responses: DataFrame) -> DataFrame:
    """One current detail record per listing id, merging single and batch lookups.

    The latest fetch wins; ties go to batch lookups, then the higher batch and array position, then the longer
    payload. ``source`` names the table the winning document came from.
    """
    singles = object_documents(item_responses).select(
        F.lit("item_responses").alias("source"),
        "fetched_at",
        F.lit(0).alias("_from_batch"),
        F.lit(None).cast("bigint").alias("_batch_no"),
        F.lit(None).cast("int").alias("_pos"),
        F.length("payload").alias("_len"),
        *_doc_columns(F.col("doc")),
    )
    batches = batch_bodies(batch_responses, latest_per_batch=True).select(
        F.lit("batch_responses").alias("source"),
        "fetched_at",
        F.lit(1).alias("_from_batch"),
        F.col("batch_no").alias("_batch_no"),
        F.col("pos").alias("_pos"),
        F.col("payload_len").alias("_len"),
        *_doc_columns(F.col("body")),
    )
    docs = singles.unionByName(batches).where(F.col("id").isNotNull())
    best = latest_per_key(docs, ["id"], ["fetched_at", "_from_batch", "_batch_no", "_pos", "_len"])
    return best.select("id", "source", "fetched_at", "title", "price", "category_id", "seller_id")


def failed_responses(search_pages: DataFrame, item_responses: DataFrame, batch_responses: DataFrame) -> DataFrame:
    """Every distinct collected response that yields nothing usable, with the reason, for recollection.

    ``reason`` is ``status`` for a status other than 200, else ``broken`` for text that is not valid JSON, else
    ``shape`` when the document is not the expected kind (a search page object with a ``results`` array, an item
    object, a batch array). A page with an empty ``results`` array is usable.
    """
    J.allow_duplicate_keys(search_pages.sparkSession)
    page_ref = F.concat_ws("|", F.col("term"), F.col("page_offset").cast("string"))
    parts = [
        distinct_failures(search_pages, "search_pages", page_ref),
        distinct_failures(item_responses, "item_responses", F.col("item_id")),
        distinct_failures(batch_responses, "batch_responses", F.col("batch_no").cast("string")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# What a usable payload of each response table looks like.
_EXPECTED_SHAPE = {
    "search_pages": lambda v: J.is_array(J.field(v, "results")),
    "item_responses": J.is_object,
    "batch_responses": J.is_array,
}


def failure_reason(source: str) -> Column:
    """Why a response of table ``source`` is unusable, or null for a usable one. The payload is parsed once, and only
    when the status is 200."""
    shape = F.transform(
        F.array(J.parse("payload")),
        lambda v: F.when(v.isNull(), F.lit("broken")).when(~_EXPECTED_SHAPE[source](v), F.lit("shape")),
    )
    return F.when(F.col("status") != 200, F.lit("status")).otherwise(shape[0])


def failures(responses: DataFrame, source: str) -> DataFrame:
    """The unusable rows of one response table, all columns kept, with their ``reason``."""
    return responses.withColumn("reason", failure_reason(source)).where(F.col("reason").isNotNull())


def distinct_failures(responses: DataFrame, source: str, ref: Column) -> DataFrame:
    """``source, ref, status, reason, fetched_at`` of the unusable responses, exact repeated rows once. Usable
    responses leave before the de-duplication, so their payloads are never shuffled."""
    found = distinct_rows(failures(responses, source))
    return found.select(F.lit(source).alias("source"), ref.alias("ref"), "status", "reason", "fetched_at")


def failed_batches(batch_responses: DataFrame) -> DataFrame:
    """The unusable batch lookups, as in ``failed_responses``."""
    J.allow_duplicate_keys(batch_responses.sparkSession)
    return distinct_failures(batch_responses, "batch_responses", F.col("batch_no").cast("string"))


def item_documents_table(item_responses: DataFrame, batch_responses: DataFrame) -> DataFrame:
    """Every usable item document from single and batch lookups as one table: ``source`` and ``fetched_at``, then
    one column per scalar key seen in any document (key order), missing values null, types inferred."""
    singles = object_documents(item_responses, once=True).select(
        F.lit("item_responses").alias("source"), "fetched_at", scalar_variant_fields(F.col("doc")).alias("fields")
    )
    bodies = batch_bodies(batch_responses, once=True).select(
        F.lit("batch_responses").alias("source"), "fetched_at", scalar_variant_fields(F.col("body")).alias("fields")
    )
    return records_to_table(singles.unionByName(bodies), "fields", ["source", "fetched_at"])


def response_health(search_pages: DataFrame, item_responses: DataFrame, batch_responses: DataFrame) -> DataFrame:
    """Per response table and collection day: distinct responses, unusable ones and their share, to tune and
    schedule the collector. Repeats are told by their payload's SHA-256, so payloads are not shuffled."""
    day = F.to_date("fetched_at").alias("day")
    counted = [
        distinct_rows(df.withColumn("payload", F.sha2("payload", 256)))
        .groupBy(F.lit(name).alias("source"), day)
        .agg(F.count(F.lit(1)).alias("responses"))
        for name, df in [("search_pages", search_pages), ("item_responses", item_responses),
                         ("batch_responses", batch_responses)]
    ]
    totals = counted[0].unionByName(counted[1]).unionByName(counted[2])
    failed = failed_responses(search_pages, item_responses, batch_responses).groupBy("source", day).agg(
        F.count(F.lit(1)).alias("failed")
    )
    out = totals.join(failed, ["source", "day"], "left")
    return out.select(
        "source",
        "day",
        F.col("responses").cast("bigint").alias("responses"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
        (F.coalesce(F.col("failed"), F.lit(0)) / F.col("responses")).alias("failure_share"),
    )
