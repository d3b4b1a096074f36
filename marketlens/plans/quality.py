"""Declared-constraint checks. Spark's Parquet tables accept ``NOT NULL`` without enforcing it and reject keys and
unique constraints, so each declared rule is a job that returns its violations as a DataFrame.

Counting checks run as one global aggregate per table (partial in every task). Key checks group twice: first by
the whole row, which gives the distinct rows with their multiplicity, then by the key. Reference checks aggregate
the child values before joining, so the join sees one row per distinct value.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.keys import category_key
from marketlens.operators.joins import join_small
from marketlens.schemas import MAX_LENGTH, NOT_NULL, PRIMARY_KEYS, UNIQUE
from marketlens.session import shared_dir
from marketlens.sources.sinks import save_table


def _unpivot_counts(df: DataFrame, table: str, counts: Mapping[str, F.Column], value_name: str) -> DataFrame:
    """One aggregate pass over ``df`` turned into rows (table_name, column_name, value_name)."""
    spark = df.sparkSession
    if not counts:
        return spark.createDataFrame([], f"table_name string, column_name string, {value_name} bigint")
    row = df.agg(*[c.cast("bigint").alias(name) for name, c in counts.items()])
    stacked = row.unpivot([], list(counts), "column_name", value_name)
    return stacked.select(F.lit(table).alias("table_name"), "column_name", value_name)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count of every declared not-null column (0 when there is none); repeated rows count each time."""
    parts = [
        _unpivot_counts(df, name, {c: F.count_if(F.col(c).isNull()) for c in NOT_NULL.get(name, [])}, "null_rows")
        for name, df in tables.items()
    ]
    return _union(parts)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS null_rows FROM {t}"
    for t in ["client", "category", "item", "transactions"]
    for c in NOT_NULL[t]
)


def check_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose text is longer than its declared length in code points, per declared text column."""
    parts = []
    for name, df in tables.items():
        limits = MAX_LENGTH.get(name, {})
        counts = {c: F.count_if(F.char_length(F.col(c)) > n) for c, n in limits.items()}
        part = _unpivot_counts(df, name, counts, "over_rows")
        lengths = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(n))]) if limits else None
        if lengths is not None:
            part = part.withColumn("max_length", lengths[F.col("column_name")].cast("int"))
        else:
            part = part.withColumn("max_length", F.lit(None).cast("int"))
        parts.append(part.select("table_name", "column_name", "max_length", "over_rows"))
    return _union(parts)


CHECK_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS over_rows FROM {t}"
    for t in ["client", "item", "transactions"]
    for c, n in MAX_LENGTH[t].items()
)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that have a null part or sit on more than one stored row.

    ``rows`` counts the stored rows with the key, ``distinct_rows`` the distinct rows among them; nulls group
    together.
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("rows") > 1) | any_null).select(
        *keys, F.col("rows").cast("bigint").alias("rows"), F.col("distinct_rows").cast("bigint").alias("distinct_rows")
    )


def check_order_key(transactions: DataFrame) -> DataFrame:
    return key_violations(transactions, PRIMARY_KEYS["transactions"])


CHECK_ORDER_KEY_SQL = """
SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM transactions GROUP BY ALL) r
GROUP BY order_id HAVING sum(n) > 1 OR order_id IS NULL
"""


def check_snapshot_key(item: DataFrame) -> DataFrame:
    return key_violations(item, PRIMARY_KEYS["item"])


CHECK_SNAPSHOT_KEY_SQL = """
SELECT datetime_ref, item_id, seller_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM item GROUP BY ALL) r
GROUP BY datetime_ref, item_id, seller_id
HAVING sum(n) > 1 OR datetime_ref IS NULL OR item_id IS NULL OR seller_id IS NULL
"""


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null values of declared unique columns that occur on more than one stored row (exact text)."""
    parts = []
    for name, df in tables.items():
        for c in UNIQUE.get(name, []):
            repeated = (
                df.where(F.col(c).isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
            )
            parts.append(
                repeated.select(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.col("rows").cast("bigint").alias("rows"),
                )
            )
    return _union(parts)


CHECK_UNIQUE_SQL = """
SELECT 'client' AS table_name, 'email' AS column_name, email AS value, CAST(count(*) AS BIGINT) AS rows
FROM client WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'category', 'category_name', category_name, CAST(count(*) AS BIGINT)
FROM category WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
"""


def check_foreign_key(item: DataFrame, client: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct non-null seller and category values of ``item`` without a parent row, with their row counts.

    Children are counted per distinct value first, so the anti-join sees one row per value.
    """
    rows = F.count(F.lit(1)).alias("rows")
    sellers = item.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(rows)
    orphan_sellers = sellers.join(
        client.select(F.col("client_id").alias("seller_id")), "seller_id", "left_anti"
    ).select(F.lit("item.seller_id").alias("reference"), F.col("seller_id").alias("value"), "rows")
    cats = (
        item.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(rows)
        .withColumn("_key", category_key("category_id"))
    )
    # Repeated parent ids cannot change an anti-join, so the parent side needs no de-duplication.
    known = category.select(F.col("category_id").alias("_key"))
    orphan_cats = join_small(cats, known, "_key", "left_anti").select(
        F.lit("item.category_id").alias("reference"), F.col("category_id").alias("value"), "rows"
    )
    return orphan_sellers.unionByName(orphan_cats).select(
        "reference", "value", F.col("rows").cast("bigint").alias("rows")
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT 'item.seller_id' AS reference, seller_id AS value, CAST(count(*) AS BIGINT) AS rows
FROM item i WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client c WHERE c.client_id = i.seller_id)
GROUP BY seller_id
UNION ALL
SELECT 'item.category_id', category_id, CAST(count(*) AS BIGINT)
FROM item i
WHERE category_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM category c WHERE c.category_id =
    CASE WHEN regexp_full_match(trim(i.category_id), '[0-9]+') THEN TRY_CAST(trim(i.category_id) AS BIGINT) END)
GROUP BY category_id
"""


def data_quality_report(
    client: DataFrame, category: DataFrame, item: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Violation counts per table and check: not_null, key, unique, foreign_key and length; zeros are listed.

    A table's null, length and key counts come from one aggregate by its key: the rows, nulls and long texts of each
    key value, which are then summed. Only keys and counts are shuffled, never whole rows.
    """
    tables = {"client": client, "category": category, "item": item, "transactions": transactions}
    parts = []
    for name, df in tables.items():
        keys, longest = PRIMARY_KEYS[name], MAX_LENGTH.get(name, {})
        nulls = _total([F.col(c).isNull().cast("int") for c in NOT_NULL.get(name, [])])
        longs = _total([F.coalesce((F.char_length(c) > n).cast("int"), F.lit(0)) for c, n in longest.items()])
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("nulls"), F.sum(longs).alias("longs")
        )
        any_null = functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counts = {"not_null": F.sum("nulls"), "key": F.sum(F.when((F.col("rows") > 1) | any_null, F.col("rows")))}
        if longest:
            counts["length"] = F.sum("longs")
        row = per_key.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(check) for check, c in counts.items()])
        found = row.unpivot([], list(counts), "check_name", "violations")
        parts.append(found.select(F.lit(name).alias("table_name"), "check_name", "violations"))
        if name in UNIQUE:
            parts.append(_summed(check_unique({name: df}), name, "unique"))
    parts.append(_summed(check_foreign_key(item, client, category), "item", "foreign_key"))
    return _union(parts)


def _summed(violations: DataFrame, table: str, check: str) -> DataFrame:
    total = violations.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
    return total.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations")


def _key_rows_sql(table: str) -> str:
    keys = PRIMARY_KEYS[table]
    missing = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, 'key' AS check_name, n AS violations "
        f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {missing})"
    )


DATA_QUALITY_REPORT_SQL = f"""
WITH grid (table_name, check_name) AS (VALUES
  ('client', 'not_null'), ('client', 'key'), ('client', 'unique'), ('client', 'length'),
  ('category', 'not_null'), ('category', 'key'), ('category', 'unique'),
  ('item', 'not_null'), ('item', 'key'), ('item', 'foreign_key'), ('item', 'length'),
  ('transactions', 'not_null'), ('transactions', 'key'), ('transactions', 'length')),
found AS (
  SELECT table_name, 'not_null' AS check_name, null_rows AS violations FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT table_name, 'length', over_rows FROM ({CHECK_TYPES_SQL})
  UNION ALL SELECT table_name, 'unique', rows FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT 'item', 'foreign_key', rows FROM ({CHECK_FOREIGN_KEY_SQL})
  UNION ALL {" UNION ALL ".join(_key_rows_sql(t) for t in ["client", "category", "item", "transactions"])})
SELECT table_name, check_name, CAST(coalesce(sum(violations), 0) AS BIGINT) AS violations
FROM grid LEFT JOIN found USING (table_name, check_name) GROUP BY table_name, check_name
"""


def assign_category_ids(
    category: DataFrame, new_names: Iterable[str] | DataFrame, highest_issued: int | None = None,
    registered: DataFrame | None = None,
) -> DataFrame:
    """Existing categories unchanged (``is_new`` false) plus one row per distinct new name not already present,
    numbered ``highest_issued + 1, + 2, ...`` in code point order of the name (``is_new`` true).

    ``registered`` (category_id, category_name) are categories that earlier runs added: their names keep their ids,
    and no id of theirs is issued again. ``highest_issued`` defaults to the largest id present; pass the highest id ever issued to never reuse the id
    of a deleted category. The new names are the caller's list, so the numbering window runs over that list only.
    """
    spark = category.sparkSession
    names = (
        new_names
        if isinstance(new_names, DataFrame)
        else spark.createDataFrame([(n,) for n in new_names], T.StructType([T.StructField("category_name",
                                                                                            T.StringType())]))
    )
    issued = category.select("category_id", "category_name")
    if registered is not None:
        issued = issued.unionByName(registered.select("category_id", "category_name"))
    if highest_issued is None:
        highest_issued = issued.agg(F.max("category_id")).first()[0] or 0
    fresh = (
        names.where(F.col("category_name").isNotNull())
        .distinct()
        .join(category.select("category_name"), "category_name", "left_anti")
    )
    named = issued.groupBy("category_name").agg(F.min("category_id").alias("category_id"))
    earlier = fresh.join(named, "category_name").select("category_id", "category_name", F.lit(True).alias("is_new"))
    numbered = fresh.join(named, "category_name", "left_anti").select(
        (F.lit(highest_issued) + F.row_number().over(Window.orderBy("category_name"))).cast("bigint").alias(
            "category_id"
        ),
        "category_name",
        F.lit(True).alias("is_new"),
    )
    existing = category.select("category_id", "category_name", F.lit(False).alias("is_new"))
    return existing.unionByName(earlier).unionByName(numbered)


def _total(parts: list[F.Column]) -> F.Column:
    return functools.reduce(lambda a, b: a + b, parts) if parts else F.lit(0)


def _union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def register_new_categories(assigned: DataFrame, table: str = "category") -> DataFrame:
    """Append the new rows of ``assign_category_ids`` to the catalog table ``table`` and return a scan of it.

    A missing table is first created from the existing rows. Names the table already holds are not appended
    again, so re-running the same assignment leaves the table as it is. The rows to append are checkpointed
    before the write, so the write never reads the table it appends to.
    """
    spark = assigned.sparkSession
    shared_dir(spark)
    if not spark.catalog.tableExists(table):
        save_table(assigned.where(~F.col("is_new")).select("category_id", "category_name"), table)
    known = spark.table(table).select("category_name")
    fresh = (
        assigned.where(F.col("is_new"))
        .select("category_id", "category_name")
        .join(known, "category_name", "left_anti")
        .select("category_id", "category_name")
        .checkpoint(eager=True)
    )
    return save_table(fresh, table, mode="append")


def resolve_listing_categories(item: DataFrame, transactions: DataFrame, category: DataFrame) -> DataFrame:
    """The category that most rows of a listing name, for rows whose own category is missing or unreadable.

    Every distinct snapshot and order of an item_id has one vote for the category that its text stands for; ties go to the
    smallest id. Returns item_id, category_id (null without votes), votes for it, and unmatched: rows without a readable,
    known category. Votes are counted per text first, so only a few rows of a busy listing meet.
    """
    texts = [x.distinct().groupBy("item_id", "category_id").agg(F.count("*").alias("n")) for x in (item, transactions)]
    texts = texts[0].unionByName(texts[1]).where("item_id is not null").withColumn("_key", category_key("category_id"))
    known = category.select(F.col("category_id").alias("_key"), F.col("category_id").alias("_known")).distinct()
    votes = join_small(texts, known, "_key", "left").groupBy("item_id", "_known").agg(F.sum("n").alias("n"))
    best = F.max(F.when(F.col("_known").isNotNull(), F.struct("n", (-F.col("_known")).alias("order")))).alias("best")
    unmatched = F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("unmatched")
    return votes.groupBy("item_id").agg(best, unmatched).select(
        "item_id", (-F.col("best.order")).alias("category_id"), F.coalesce("best.n", F.lit(0)).alias("votes"), "unmatched"
    )


RESOLVE_LISTING_CATEGORIES_SQL = """
WITH r AS (
  SELECT item_id, category_id FROM (SELECT DISTINCT * FROM item) i
  UNION ALL SELECT item_id, category_id FROM (SELECT DISTINCT * FROM transactions) t),
v AS (
  SELECT r.item_id, c.category_id, count(*) AS n
  FROM r LEFT JOIN (SELECT DISTINCT category_id FROM category) c ON c.category_id =
    CASE WHEN regexp_full_match(trim(r.category_id), '[0-9]+') THEN TRY_CAST(trim(r.category_id) AS BIGINT) END
  WHERE item_id IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY category_id IS NULL, n DESC, category_id) AS place FROM v)
SELECT item_id, max(category_id) FILTER (WHERE place = 1) AS category_id,
       CAST(coalesce(max(n) FILTER (WHERE place = 1 AND category_id IS NOT NULL), 0) AS BIGINT) AS votes,
       CAST(coalesce(sum(n) FILTER (WHERE category_id IS NULL), 0) AS BIGINT) AS unmatched
FROM o GROUP BY item_id
"""
