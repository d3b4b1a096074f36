"""What collected responses give the declared tables, and what has to be collected again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.plans.listings import accepted_page_results, batch_bodies, cut_into_batches, listing_coverage, object_documents, pages_of
from marketlens.schemas import DEFAULT_CAP, DETAIL_BATCH_SIZE, SEARCH_PAGE_SIZE


def _snapshot(doc: Column) -> list[Column]:
    """The columns of a listing snapshot in an item document. Anything absent, unreadable, too large or of another type is
    null; the time is read as written, without its zone."""
    created = F.regexp_extract(J.text_field(doc, "date_created"), r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?$", 1)
    return [
        J.text_field(doc, "id").alias("item_id"),
        J.integer_digits(J.field(doc, "seller_id")).alias("seller_id"),
        created.try_cast("timestamp_ntz").alias("published_at"),
        J.as_decimal(J.field(doc, "price"), "decimal(10,2)").alias("price"),
        J.text_field(doc, "category_id").alias("category_id"),
        J.text_field(doc, "condition").alias("condition"),
        J.text_field(J.field(doc, "shipping"), "mode").alias("shipping"),
    ]


def snapshots_from_responses(item_responses: DataFrame, batch_responses: DataFrame) -> DataFrame:
    """A listing snapshot for every usable item document, from single lookups and from every fetch of a batch, with the
    time of collection as datetime_ref. Documents without a text id are left out. Repeated documents repeat rows."""
    singles = object_documents(item_responses).select(F.col("fetched_at").alias("datetime_ref"), *_snapshot(F.col("doc")))
    bodies = batch_bodies(batch_responses).select(F.col("fetched_at").alias("datetime_ref"), *_snapshot(F.col("body")))
    return singles.unionByName(bodies).where("item_id is not null")


def recollection_requests(
    terms: DataFrame, search_pages: DataFrame, batch_responses: DataFrame, cap: int = DEFAULT_CAP, size: int = DETAIL_BATCH_SIZE,
    page_size: int = SEARCH_PAGE_SIZE,
) -> DataFrame:
    """The requests that the next collection run must send: one row each, as kind, term, page_offset and ids_csv.

    ``search``: for every distinct term, the first page below ``cap`` that paging needs and that is missing or has no
    results; a short page is a proper end. ``items``: listed ids without a detail record, each once, in the order in which
    they were first listed, ``size`` to a request.
    """
    accepted = accepted_page_results(pages_of(terms, search_pages), cap, page_size)
    per_term = accepted.groupBy("term").agg(
        F.count_if(F.col("n_results") >= page_size).alias("full"),
        F.max(F.col("results").isNotNull() & (F.col("n_results") < page_size)).alias("ended"),
    )
    # Accepted pages lack none before them, so the first gap comes right after the full ones.
    gaps = terms.select("term").distinct().join(per_term, "term", "left")
    gaps = gaps.select("term", (F.coalesce("full", F.lit(0)) * page_size).cast("int").alias("page_offset"), "ended")
    gaps = gaps.where(~F.coalesce("ended", F.lit(False)) & (F.col("page_offset") < cap))
    search = gaps.select(F.lit("search").alias("kind"), "term", "page_offset", F.lit(None).cast("string").alias("ids_csv"))

    missing = listing_coverage(terms, search_pages, batch_responses, cap).where("id is not null")
    first = missing.groupBy("id").agg(F.min(F.struct("term_no", "rank")).alias("first")).select("first.*", "id")
    items = cut_into_batches(first, ["term_no", "rank", "id"], size)
    items = items.select(F.lit("items").alias("kind"), F.lit(None).cast("string").alias("term"), F.lit(None).cast("int").alias("page_offset"), "ids_csv")
    return search.unionByName(items)
