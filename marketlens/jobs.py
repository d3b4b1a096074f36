"""Runnable jobs: one function per query, taking ``(spark, base_dir)``.

Each job scans the tables it needs from ``base_dir`` (``<base_dir>/<table>.parquet``), runs the query from
``marketlens.plans`` or ``marketlens.streaming`` with the scheduled parameters below (some take others by keyword), performs the query's
side effects (saved tables, views, CSV exports, stream sinks) and returns the result as a DataFrame.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import __version__, schemas
from marketlens.plans import accounts, demand, forecast, history, ingest, listings, offers, quality, recollect, report, sales, snapshots
from marketlens.session import apply_job_conf, shared_dir, stream_root
from marketlens.streaming import queries as streams
from marketlens.sources.sinks import create_table, has_origin, publish_view, refresh_partitions, save_table, set_origin
from marketlens.sources.tables import read_table

# Scheduled parameters of the business reports. The sales period is one month; birthdays are those on AS_OF.
SALES_PERIOD = {"start": "2020-01-01", "end": "2020-01-31"}
AS_OF = "2020-02-13"
BIRTHDAY_PARAMS = {"as_of": AS_OF, **SALES_PERIOD, "threshold": 20}
PEAK_PARAMS = {"as_of": AS_OF, **SALES_PERIOD, "threshold": 1}
CATEGORY_NAME = "Celulares > Teléfonos móviles"
TOP_K = 10


def _prepare(spark: SparkSession) -> None:
    apply_job_conf(spark)


def _folder_tag(base_dir: str) -> str:
    """A short name for one source folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


# ---------------------------------------------------------------- sales reports


def birthday_sellers(
    spark: SparkSession, base_dir: str, as_of: str | None = AS_OF,
    start: str = SALES_PERIOD["start"], end: str = SALES_PERIOD["end"], threshold: int = BIRTHDAY_PARAMS["threshold"]
) -> DataFrame:
    """Birthday clients with their period order count above the threshold (else null); saved as a table."""
    _prepare(spark)
    client, txn = read_table(spark, base_dir, "client"), read_table(spark, base_dir, "transactions")
    result = sales.birthday_sellers(client, txn, as_of, start, end, threshold)
    return save_table(result, "birthday_sellers")


def birthday_top_sellers(
    spark: SparkSession, base_dir: str, as_of: str | None = AS_OF,
    start: str = SALES_PERIOD["start"], end: str = SALES_PERIOD["end"], threshold: int = BIRTHDAY_PARAMS["threshold"]
) -> DataFrame:
    """Birthday clients who also sold more than the threshold of orders in the sales period."""
    _prepare(spark)
    client, txn = read_table(spark, base_dir, "client"), read_table(spark, base_dir, "transactions")
    return sales.birthday_top_sellers(client, txn, as_of, start, end, threshold)


def seller_peaks(
    spark: SparkSession, base_dir: str, as_of: str | None = AS_OF,
    start: str = SALES_PERIOD["start"], end: str = SALES_PERIOD["end"], threshold: int = PEAK_PARAMS["threshold"]
) -> DataFrame:
    """Sellers with more than the threshold of orders at one exact timestamp, with birth dates on their birthday."""
    _prepare(spark)
    client, txn = read_table(spark, base_dir, "client"), read_table(spark, base_dir, "transactions")
    return sales.seller_peaks(txn, client, as_of, start, end, threshold)


def seller_sales_count(
    spark: SparkSession, base_dir: str, start: str = SALES_PERIOD["start"], end: str = SALES_PERIOD["end"]
) -> DataFrame:
    """Distinct orders per seller in the sales period."""
    _prepare(spark)
    return sales.seller_sales_count(read_table(spark, base_dir, "transactions"), start, end)


def monthly_category_sales(spark: SparkSession, base_dir: str, category_name: str = CATEGORY_NAME) -> DataFrame:
    """Monthly sales per seller in the scheduled category; saved as a table."""
    _prepare(spark)
    txn = read_table(spark, base_dir, "transactions")
    category, client = read_table(spark, base_dir, "category"), read_table(spark, base_dir, "client")
    result = sales.monthly_category_sales(txn, category, client, category_name)
    return save_table(result, "monthly_category_sales")


def monthly_sales_all_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and orders per seller, month and stored category text, with seller names."""
    _prepare(spark)
    txn, client = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "client")
    return sales.monthly_sales_all_categories(txn, client)


def refresh_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the saved table of monthly sales up to date, rewriting only the months that changed."""
    _prepare(spark)
    shared_dir(spark)
    txn, client = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "client")
    # Written once: compared with the saved months first, then saved where they differ.
    now = sales.monthly_sales_all_categories(txn, client).checkpoint()
    changed = []
    if spark.catalog.tableExists("monthly_sales"):
        changed = [r.year_month for r in sales.changed_months(spark.table("monthly_sales"), now).collect()]
    return refresh_partitions(now, "monthly_sales", "year_month", changed)


def category_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue, orders and active sellers per category and month."""
    _prepare(spark)
    txn, category = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "category")
    return sales.category_monthly_totals(txn, category)


def top_sellers_per_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top sellers by revenue in each category and month."""
    _prepare(spark)
    txn, category = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "category")
    return sales.top_sellers_per_category_month(txn, category, TOP_K)


def seller_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: orders, units, revenue, buyers, first and last sale, active months, name."""
    _prepare(spark)
    txn, client = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "client")
    return sales.seller_activity_summary(txn, client)


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace totals per calendar day."""
    _prepare(spark)
    return sales.daily_sales(read_table(spark, base_dir, "transactions"))


def dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order id."""
    _prepare(spark)
    return sales.dedup_transactions(read_table(spark, base_dir, "transactions"))


def approx_distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per seller and month, from sketches."""
    _prepare(spark)
    return sales.approx_distinct_buyers(read_table(spark, base_dir, "transactions"))


def approx_top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all distinct orders, with their order counts."""
    _prepare(spark)
    return sales.approx_top_sellers(read_table(spark, base_dir, "transactions"))


def business_answers_refresh(
    spark: SparkSession, base_dir: str, as_of: str | None = AS_OF,
    start: str = SALES_PERIOD["start"], end: str = SALES_PERIOD["end"], threshold: int = BIRTHDAY_PARAMS["threshold"],
    category_name: str = CATEGORY_NAME,
) -> DataFrame:
    """Rebuild the three saved business answers (birthday sellers, monthly category sales, daily last prices) and
    return one row per saved table with its row count."""
    saved = {
        "birthday_sellers": birthday_sellers(spark, base_dir, as_of, start, end, threshold),
        "monthly_category_sales": monthly_category_sales(spark, base_dir, category_name),
        "last_price_per_day": last_price_per_day(spark, base_dir),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in saved.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def seller_repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers with repeat orders per seller and month, and their share."""
    _prepare(spark)
    return sales.seller_repeat_buyers(read_table(spark, base_dir, "transactions"))


# ---------------------------------------------------------------- demand


def listing_sell_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per day on offer, by listing, seller and month."""
    _prepare(spark)
    return demand.listing_sell_through(read_table(spark, base_dir, "item"), read_table(spark, base_dir, "transactions"))


def buyer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyers of each first-order month ordered again in later months."""
    _prepare(spark)
    return demand.buyer_cohorts(read_table(spark, base_dir, "transactions"))


def search_rank_vs_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in the 30 days after collection by search term and band of ranks."""
    _prepare(spark)
    pages, txn = read_table(spark, base_dir, "search_pages"), read_table(spark, base_dir, "transactions")
    return demand.search_rank_vs_sales(pages, txn)


# ---------------------------------------------------------------- listing snapshots


def last_price_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily closing snapshot per listing and seller; saved as a table and published as the view ``daily_close``."""
    _prepare(spark)
    result = snapshots.last_price_per_day(read_table(spark, base_dir, "item"))
    save_table(result, "last_price_per_day")
    return publish_view(spark, "daily_close", "last_price_per_day")


def dedup_item_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot per declared key, repeats and corrected re-deliveries resolved."""
    _prepare(spark)
    return snapshots.dedup_item_snapshots(read_table(spark, base_dir, "item"))


def daily_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a listing's closing price changed against its previous close."""
    _prepare(spark)
    return snapshots.daily_price_changes(read_table(spark, base_dir, "item"))


def sale_price_vs_daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct order next to the listing's closing price on the day of the sale."""
    _prepare(spark)
    txn, item = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "item")
    return snapshots.sale_price_vs_daily_close(txn, item)


def category_snapshot_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: listings, snapshots, and the range and mean of snapshot prices."""
    _prepare(spark)
    item, category = read_table(spark, base_dir, "item"), read_table(spark, base_dir, "category")
    return snapshots.category_snapshot_price_stats(item, category)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile snapshot price per category."""
    _prepare(spark)
    item, category = read_table(spark, base_dir, "item"), read_table(spark, base_dir, "category")
    return snapshots.approx_price_quantiles(item, category)


def approx_distinct_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct listings per category, from sketches."""
    _prepare(spark)
    item, category = read_table(spark, base_dir, "item"), read_table(spark, base_dir, "category")
    return snapshots.approx_distinct_listings(item, category)


STALE_AFTER_DAYS = 30


def stale_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings not seen for more than 30 days while their seller still has recently seen listings."""
    _prepare(spark)
    return snapshots.stale_listings(read_table(spark, base_dir, "item"), STALE_AFTER_DAYS)


def category_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily median closing price per category and its change against the previous day."""
    _prepare(spark)
    item, category = read_table(spark, base_dir, "item"), read_table(spark, base_dir, "category")
    return snapshots.category_price_index(item, category)


# ---------------------------------------------------------------- listing job: collected responses


LISTING_CAP = 150
BINS = 30
DENSITY_POINTS = 200


def _listing_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "terms"),
        read_table(spark, base_dir, "search_pages"),
        read_table(spark, base_dir, "batch_responses"),
    )


def export_path(spark: SparkSession, name: str) -> str:
    """Where the listing job writes its CSV exports: a folder under the shared working folder."""
    return f"{shared_dir(spark).rstrip('/')}/exports/{name}"


def search_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every collected search page parsed into result rows, no paging rule or cap."""
    _prepare(spark)
    return listings.search_results(read_table(spark, base_dir, "search_pages"))


def accepted_pages(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """The search pages each term's paging uses under the scheduled cap."""
    _prepare(spark)
    return listings.accepted_pages(read_table(spark, base_dir, "search_pages"), cap)


def search_listings(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """The capped listing rows of each search term, in order."""
    _prepare(spark)
    terms, pages, _ = _listing_inputs(spark, base_dir)
    return listings.search_listings(terms, pages, cap)


def result_counts(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Per term: pages used, results seen and listings kept."""
    _prepare(spark)
    terms, pages, _ = _listing_inputs(spark, base_dir)
    return listings.result_counts(terms, pages, cap)


def listings_by_many_terms(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Listings found by two or more terms."""
    _prepare(spark)
    terms, pages, _ = _listing_inputs(spark, base_dir)
    return listings.listings_by_many_terms(terms, pages, cap)


def id_batches(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """The listed ids cut into request batches of 20 for the next detail collection."""
    _prepare(spark)
    terms, pages, _ = _listing_inputs(spark, base_dir)
    return listings.id_batches(terms, pages, cap)


def listing_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat item documents unwrapped from the batch lookups, with their scalar fields; unusable lookups are saved as
    the table ``listing_details_rejects``."""
    _prepare(spark)
    batches = read_table(spark, base_dir, "batch_responses")
    save_table(listings.failed_batches(batches), "listing_details_rejects")
    return listings.listing_details(batches)


def listed_item_details(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Each listed row with its listing's detail record."""
    _prepare(spark)
    return listings.listed_item_details(*_listing_inputs(spark, base_dir), cap)


def listing_coverage(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Listed rows whose listing has no detail record yet."""
    _prepare(spark)
    return listings.listing_coverage(*_listing_inputs(spark, base_dir), cap)


def item_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest usable single lookup of every collected item id."""
    _prepare(spark)
    return listings.item_by_id(read_table(spark, base_dir, "item_responses"))


def latest_item_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current detail record per listing id from both lookup tables; saved as a table."""
    _prepare(spark)
    singles, batches = read_table(spark, base_dir, "item_responses"), read_table(spark, base_dir, "batch_responses")
    return save_table(listings.latest_item_details(singles, batches), "latest_item_details")


def records_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable item documents from both lookup tables as one table with a column per scalar key."""
    _prepare(spark)
    singles, batches = read_table(spark, base_dir, "item_responses"), read_table(spark, base_dir, "batch_responses")
    return listings.item_documents_table(singles, batches)


def failed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unusable collected response with its reason, for recollection."""
    _prepare(spark)
    return listings.failed_responses(
        read_table(spark, base_dir, "search_pages"),
        read_table(spark, base_dir, "item_responses"),
        read_table(spark, base_dir, "batch_responses"),
    )


def response_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable share of collected responses per table and collection day."""
    _prepare(spark)
    return listings.response_health(
        read_table(spark, base_dir, "search_pages"),
        read_table(spark, base_dir, "item_responses"),
        read_table(spark, base_dir, "batch_responses"),
    )


# ---------------------------------------------------------------- listing job: report


def _details(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    return listings.listed_item_details(*_listing_inputs(spark, base_dir), cap)


def price_histogram(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Listed item prices in 30 equal-width bins."""
    _prepare(spark)
    return report.price_histogram(_details(spark, base_dir, cap), BINS)


def price_density(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Gaussian kernel density of listed item prices on a 200-point grid."""
    _prepare(spark)
    return report.price_density(_details(spark, base_dir, cap), DENSITY_POINTS, BINS)


def category_counts(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Listed item detail rows per category."""
    _prepare(spark)
    return report.category_counts(_details(spark, base_dir, cap))


def category_mean_price(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Mean listed item price per category."""
    _prepare(spark)
    return report.category_mean_price(_details(spark, base_dir, cap))


def top_categories_by_count(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """The ten categories with the most listed item detail rows."""
    _prepare(spark)
    return report.top_categories_by_count(_details(spark, base_dir, cap), TOP_K)


def top_categories_by_price(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """The ten categories with the highest mean listed price."""
    _prepare(spark)
    return report.top_categories_by_price(_details(spark, base_dir, cap), TOP_K)


def term_price_summary(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Per term: listings, details, priced rows and their price range and mean."""
    _prepare(spark)
    return report.term_price_summary(*_listing_inputs(spark, base_dir), cap)


def approx_listed_price_quantiles(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Approximate quartiles and deciles of listed item prices."""
    _prepare(spark)
    return report.approx_listed_price_quantiles(_details(spark, base_dir, cap))


def export_item_csv(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Export the listed item details as CSV under the shared folder and return the rows read back."""
    _prepare(spark)
    return report.export_item_csv(*_listing_inputs(spark, base_dir), export_path(spark, "item_details"), cap)


def listing_price_report(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """The whole listing job: listings, details, CSV export, price histogram and the two category rankings."""
    _prepare(spark)
    return report.listing_price_report(
        *_listing_inputs(spark, base_dir), export_path(spark, "item_details"), cap, BINS, TOP_K,
        DENSITY_POINTS,
    )


# ---------------------------------------------------------------- table quality


def _core_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in ["client", "category", "item", "transactions"]}


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of every declared not-null column."""
    _prepare(spark)
    return quality.check_not_null(_core_tables(spark, base_dir))


def check_order_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids that are null or sit on more than one row."""
    _prepare(spark)
    return quality.check_order_key(read_table(spark, base_dir, "transactions"))


def check_snapshot_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot keys with a null part or on more than one row."""
    _prepare(spark)
    return quality.check_snapshot_key(read_table(spark, base_dir, "item"))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated client emails and category names."""
    _prepare(spark)
    return quality.check_unique({n: read_table(spark, base_dir, n) for n in ["client", "category"]})


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot sellers and categories without a parent row."""
    _prepare(spark)
    t = _core_tables(spark, base_dir)
    return quality.check_foreign_key(t["item"], t["client"], t["category"])


def check_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts longer than their declared length, per column."""
    _prepare(spark)
    return quality.check_types({n: read_table(spark, base_dir, n) for n in ["client", "item", "transactions"]})


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts per table and check; saved as a table."""
    _prepare(spark)
    t = _core_tables(spark, base_dir)
    report_df = quality.data_quality_report(t["client"], t["category"], t["item"], t["transactions"])
    return save_table(report_df, "data_quality_report")


def linked_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of client accounts that share an email address or phone number, directly or through others."""
    _prepare(spark)
    return accounts.linked_clients(read_table(spark, base_dir, "client"))


def self_dealing_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders between one account and itself or an account linked to it."""
    _prepare(spark)
    shared_dir(spark)
    return accounts.self_dealing_orders(read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "client"))


def also_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every listing, the other listings that most of its buyers also bought."""
    _prepare(spark)
    return demand.also_bought(read_table(spark, base_dir, "transactions"), TOP_K)


def buyer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they bought."""
    _prepare(spark)
    return demand.buyer_segments(read_table(spark, base_dir, "transactions"))


def competing_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings of the same product next to each other's prices."""
    _prepare(spark)
    shared_dir(spark)
    singles, batches = read_table(spark, base_dir, "item_responses"), read_table(spark, base_dir, "batch_responses")
    # Saved, as the documents are parsed for it and it is read twice.
    return offers.competing_offers(listings.latest_item_details(singles, batches).checkpoint())


# Months forecast besides the coming one, to compare with what happened.
FORECAST_MONTHS = 6


def category_order_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per category for the coming month, and for the last months next to the real numbers."""
    _prepare(spark)
    txn, category = read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "category")
    return forecast.category_order_forecast(txn, category, FORECAST_MONTHS)


# ---------------------------------------------------------------- from responses to tables, and back to requests


def snapshots_from_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load collected item documents into the declared item table; bad snapshots go to item_quarantine."""
    _prepare(spark)
    found = recollect.snapshots_from_responses(read_table(spark, base_dir, "item_responses"), read_table(spark, base_dir, "batch_responses"))
    return ingest.ingest(found, "item")


def recollection_requests(spark: SparkSession, base_dir: str, cap: int = LISTING_CAP) -> DataFrame:
    """Search pages and listing details to request in the next collection run."""
    _prepare(spark)
    terms, pages, batches = (read_table(spark, base_dir, x) for x in ("terms", "search_pages", "batch_responses"))
    return recollect.recollection_requests(terms, pages, batches, cap)


# ---------------------------------------------------------------- listings over time

# Days compared on each side of a price change, and days searched for a lower price before a cut.
EFFECT_DAYS = 7
DISCOUNT_DAYS = 30


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a listing's price and state stayed the same."""
    _prepare(spark)
    return history.listing_history(read_table(spark, base_dir, "item"))


def price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in the week before and the week after every price change."""
    _prepare(spark)
    return history.price_change_effect(read_table(spark, base_dir, "item"), read_table(spark, base_dir, "transactions"), EFFECT_DAYS)


def sale_price_vs_last_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order next to the price last seen for its listing before the sale."""
    _prepare(spark)
    return history.sale_price_vs_last_snapshot(read_table(spark, base_dir, "transactions"), read_table(spark, base_dir, "item"))


def discount_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price cuts next to the lowest price of the month before."""
    _prepare(spark)
    return history.discount_check(read_table(spark, base_dir, "item"), DISCOUNT_DAYS)


# ---------------------------------------------------------------- category registration


def resolve_listing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category that most snapshots and orders of a listing name."""
    _prepare(spark)
    t = _core_tables(spark, base_dir)
    return quality.resolve_listing_categories(t["item"], t["transactions"], t["category"])


# Category names the scheduled run registers; one is already known and one repeats.
NEW_CATEGORY_NAMES = [
    "Hogar > Robots de limpieza",
    "Deportes > Bicicletas eléctricas",
    "Hogar > Robots de limpieza",
    CATEGORY_NAME,
]


def assign_category_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number new category names after the highest issued id and append them to the category table.

    Names that earlier runs over the same folder registered keep their ids, also after the categories are loaded again.
    """
    _prepare(spark)
    shared_dir(spark)
    category, tag = read_table(spark, base_dir, "category"), _folder_tag(base_dir)
    registered = create_table(spark, f"registered_category_{tag}", schemas.CATEGORY)
    # The names' ids are fixed before the tables they come from are appended to.
    result = quality.assign_category_ids(category, NEW_CATEGORY_NAMES, registered=registered).checkpoint()
    quality.register_new_categories(result, f"registered_category_{tag}")
    if not has_origin(spark, "category", tag):
        save_table(category, "category")
        set_origin(spark, "category", tag)
    quality.register_new_categories(result, "category")
    return result


# ---------------------------------------------------------------- loading the declared tables


def ingest_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load clients into the declared table; bad rows go to client_quarantine."""
    _prepare(spark)
    return ingest.ingest(read_table(spark, base_dir, "client"), "client")


def _registered_categories(spark: SparkSession, base_dir: str) -> DataFrame | None:
    registered = f"registered_category_{_folder_tag(base_dir)}"
    return spark.table(registered) if spark.catalog.tableExists(registered) else None


def ingest_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load categories into the declared table; bad rows go to category_quarantine. Registered categories stay."""
    _prepare(spark)
    loaded = ingest.ingest(read_table(spark, base_dir, "category"), "category", keep=_registered_categories(spark, base_dir))
    set_origin(spark, "category", _folder_tag(base_dir))
    return loaded


def ingest_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load snapshots into the declared table; bad rows go to item_quarantine."""
    _prepare(spark)
    return ingest.ingest(read_table(spark, base_dir, "item"), "item")


def ingest_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load orders into the declared table; bad rows go to transactions_quarantine."""
    _prepare(spark)
    return ingest.ingest(read_table(spark, base_dir, "transactions"), "transactions")


def load_declared_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all four declared tables with references enforced; returns how many rows each took and refused."""
    _prepare(spark)
    result = ingest.load_declared_tables(_core_tables(spark, base_dir), _registered_categories(spark, base_dir))
    set_origin(spark, "category", _folder_tag(base_dir))
    return result


# ---------------------------------------------------------------- streaming jobs


def stream_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """A stable folder for one stream over one source: a rerun resumes from its saved progress.

    The library version is part of the name, because a release may change a stream's state layout and an old
    checkpoint could not be resumed by the new query.
    """
    return f"{stream_root(spark)}/{name}-v{__version__}-{_folder_tag(base_dir)}"


# Micro-batches a change-log result may collect before a run compacts it.
COMPACT_AFTER_EPOCHS = 20


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _settle(spark: SparkSession, name: str, out: str, *queries) -> None:
    """Wait until the stream has caught up, then compact its result table when enough batches have landed."""
    _await(*queries)
    streams.compact_if_due(spark, name, out, COMPACT_AFTER_EPOCHS)


def stream_last_price_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream snapshots into the daily-close table; runs until caught up, then returns the table."""
    _prepare(spark)
    out = stream_dir(spark, "last_price_per_day", base_dir)
    query = streams.start_last_price_per_day(streams.read_stream(spark, base_dir, "item"), out)
    _settle(spark, "last_price_per_day", out, query)
    return streams.read_last_price_per_day(spark, out)


def stream_dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream orders into the one-row-per-order table; runs until caught up."""
    _prepare(spark)
    out = stream_dir(spark, "dedup_transactions", base_dir)
    query = streams.start_dedup_transactions(streams.read_stream(spark, base_dir, "transactions"), out)
    _settle(spark, "dedup_transactions", out, query)
    return streams.read_dedup_transactions(spark, out)


def stream_seller_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream orders into running per-seller daily totals; runs until caught up."""
    _prepare(spark)
    out = stream_dir(spark, "seller_daily_sales", base_dir)
    query = streams.start_seller_daily_sales(streams.read_stream(spark, base_dir, "transactions"), out)
    _settle(spark, "seller_daily_sales", out, query)
    return streams.read_seller_daily_sales(spark, out)


def stream_monthly_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream orders into the monthly sales of the scheduled category; runs until caught up."""
    _prepare(spark)
    out = stream_dir(spark, "monthly_category_sales", base_dir)
    orders = streams.read_stream(spark, base_dir, "transactions")
    category, client = read_table(spark, base_dir, "category"), read_table(spark, base_dir, "client")
    query = streams.start_monthly_category_sales(orders, category, CATEGORY_NAME, out)
    _settle(spark, "monthly_category_sales", out, query)
    return streams.read_monthly_category_sales(spark, out, client)


def stream_search_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream search pages into result rows; runs until caught up."""
    _prepare(spark)
    out = stream_dir(spark, "search_results", base_dir)
    query = streams.start_search_results(streams.read_stream(spark, base_dir, "search_pages"), out)
    _settle(spark, "search_results", out, query)
    return streams.read_search_results(spark, out)


def stream_listing_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream batch lookups into detail rows and rejects; runs until caught up."""
    _prepare(spark)
    out = stream_dir(spark, "listing_details", base_dir)
    queries = streams.start_listing_details(streams.read_stream(spark, base_dir, "batch_responses"), out)
    _settle(spark, "listing_details", out, *queries)
    return streams.read_listing_details(spark, out)


def stream_failed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream all three response tables into one rejects table; runs until caught up."""
    _prepare(spark)
    out = stream_dir(spark, "failed_responses", base_dir)
    pages, singles, batches = (
        streams.read_stream(spark, base_dir, n) for n in ["search_pages", "item_responses", "batch_responses"]
    )
    _await(streams.start_failed_responses(pages, singles, batches, out))
    return streams.read_failed_responses(spark, out)


def stream_item_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream snapshots through the not-null and length rules; returns the quarantine."""
    _prepare(spark)
    out = stream_dir(spark, "item_validation", base_dir)
    _await(streams.start_item_validation(streams.read_stream(spark, base_dir, "item"), out))
    return streams.read_item_quarantine(spark, out)
