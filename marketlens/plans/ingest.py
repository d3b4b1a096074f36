"""Load raw rows into the declared tables, keeping valid rows and quarantining the rest with their reasons.

Rows are read with the declared schema and exact repeats collapse. A distinct row is bad when it breaks a declared
rule: a required column is null, a text is longer than its declared length, or a key or unique value is shared
with a different row (then every row sharing it is bad). Good and quarantined rows together are exactly the
distinct input rows.

A row that repeats another, exactly or in part, shares its key or a unique value. So keys and unique values are counted first,
and only rows on which one comes again, normally few, are shuffled to collapse repeats and to find what clashes.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.keys import category_key
from marketlens.operators.dedup import distinct_rows
from marketlens.operators.joins import fits_broadcast, join_small
from marketlens.schemas import MAX_LENGTH, NOT_NULL, PRIMARY_KEYS, SCHEMAS, UNIQUE
from marketlens.session import shared_dir
from marketlens.sources.sinks import save_table


@dataclass(frozen=True)
class Rules:
    required: Sequence[str]
    max_length: Mapping[str, int]
    unique_groups: Sequence[Sequence[str]]


def declared_rules(table: str, required: Sequence[str] | None = None) -> Rules:
    """The declared rules of a table: required columns, text lengths, and its key and unique columns."""
    groups = [PRIMARY_KEYS[table]] + [[c] for c in UNIQUE.get(table, [])]
    return Rules(
        required=list(required if required is not None else NOT_NULL.get(table, [])),
        max_length=MAX_LENGTH.get(table, {}),
        unique_groups=groups,
    )


# Every declared rule per table; the key columns of item and transactions are required too.
RULES = {
    "client": declared_rules("client"),
    "category": declared_rules("category", ["category_id", "category_name"]),
    "item": declared_rules("item"),
    "transactions": declared_rules("transactions", ["order_id", *NOT_NULL["transactions"]]),
}


def _set_apart(raw: DataFrame, unique_groups: Sequence[Sequence[str]]) -> tuple[DataFrame | None, DataFrame]:
    """(rows that share neither their key nor a unique value with another row, the other rows).

    A hash stands for the values; a row that shares one by chance is among the others. So are rows without a key, which can be
    repeats too. If the hashes that come again are too many to send to every task, all rows are among the others.
    """
    marked, marks = raw, []
    for i, keys in enumerate(unique_groups):
        value = F.xxhash64(*keys)
        if i:  # a missing unique value is not shared
            value = F.when(functools.reduce(Column.__and__, (F.col(c).isNotNull() for c in keys)), value)
        again = raw.groupBy(value.alias(f"_value{i}")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        again = again.select(f"_value{i}", F.lit(True).alias(f"_again{i}")).checkpoint()
        if not fits_broadcast(again):
            return None, raw
        marked = marked.withColumn(f"_value{i}", value).join(F.broadcast(again), f"_value{i}", "left")
        marks.append(f"_again{i}")
    alone = F.coalesce(*marks).isNull()
    return marked.where(alone).select(raw.columns), marked.where(~alone).select(raw.columns)


def flag_rows(raw: DataFrame, rules: Rules) -> DataFrame:
    """Distinct rows with a ``reason`` column: null for a good row, else the broken rules joined by commas."""
    shared_dir(raw.sparkSession)
    alone, others = _set_apart(raw, rules.unique_groups)
    # Written once: the clashes of every key, and the size checks on them, read the distinct rows again.
    rows = distinct_rows(others).checkpoint(eager=True)
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in rules.required]
    reasons += [F.when(F.char_length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in rules.max_length.items()]
    for i, keys in enumerate(rules.unique_groups):
        keys = list(keys)
        flag = f"_shared{i}"
        clashing = (
            rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(*keys, F.lit(True).alias(flag))
        )
        rows = join_small(rows, clashing, keys, "left")
        reasons.append(F.when(F.col(flag), F.lit("shared:" + "+".join(keys))))
    if alone is not None:
        rows = rows.unionByName(alone, allowMissingColumns=True)
    flagged = rows.withColumn("reason", F.concat_ws(",", *reasons))
    flagged = flagged.withColumn("reason", F.when(F.col("reason") != "", F.col("reason")))
    return flagged.select(*raw.columns, "reason")


def split_rows(raw: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """(good rows with the input columns, quarantined rows with ``reason``)."""
    flagged = flag_rows(raw, rules)
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad


def ingest(
    raw: DataFrame, table: str, target: str | None = None, quarantine: str | None = None, keep: DataFrame | None = None
) -> DataFrame:
    """Load ``raw`` into the catalog table ``target`` (default: the table's name), replacing it, and its bad rows
    into ``quarantine`` (default: ``<table>_quarantine``). Returns the loaded rows.

    ``keep`` has rows that other jobs added to the table. They stay in it, unless a loaded row has their key or one of their
    unique values; they are not among the rows returned.

    The flagged rows are checkpointed once so both writes read the same result without recomputing it.
    """
    shared_dir(raw.sparkSession)
    return _save_flagged(flag_rows(raw, RULES[table]).checkpoint(eager=True), table, target, quarantine, keep)


def _save_flagged(
    flagged: DataFrame, table: str, target: str | None = None, quarantine: str | None = None, keep: DataFrame | None = None
) -> DataFrame:
    target = target or table
    quarantine = quarantine or f"{table}_quarantine"
    save_table(flagged.where(F.col("reason").isNotNull()), quarantine)
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    if keep is None:
        return save_table(good, target)
    for keys in RULES[table].unique_groups:
        keep = keep.join(good.select(*keys), list(keys), "left_anti")
    save_table(good.unionByName(keep), target)
    return good


def _flag_orphans(flagged: DataFrame, col: str, key: Column, parents: DataFrame) -> DataFrame:
    """Add ``missing:<col>`` to the reasons of rows whose ``col`` has no match in ``parents`` (one column). ``key`` is what
    ``col`` stands for there. Values are looked up once each, and only those without a match, normally few, meet the rows."""
    values = flagged.where(F.col(col).isNotNull()).select(col).distinct().withColumn("_key", key)
    orphans = values.join(parents.toDF("_key"), "_key", "left_anti").select(col, F.lit(f"missing:{col}").alias("_missing"))
    found = join_small(flagged, orphans, col, "left")
    reason = F.when(F.col("_missing").isNull(), F.col("reason")).otherwise(F.concat_ws(",", "reason", "_missing"))
    return found.withColumn("reason", reason).select(flagged.columns)


def load_declared_tables(raw: Mapping[str, DataFrame], keep_categories: DataFrame | None = None) -> DataFrame:
    """Load ``client``, ``category``, ``item`` and ``transactions`` together, so that every loaded snapshot has its seller
    and its category among the loaded rows. Snapshots without one go to quarantine with the other bad rows.

    Returns one row per table: table_name, read_rows (as stored), loaded and quarantined (distinct rows).
    ``keep_categories`` are rows that other jobs added to the category table; they stay, but count nowhere.
    """
    shared_dir(raw["client"].sparkSession)
    counts, good = [], {}
    for table in ("client", "category", "transactions", "item"):
        flagged = flag_rows(raw[table], RULES[table]).checkpoint()
        if table == "item":
            flagged = _flag_orphans(flagged, "seller_id", F.col("seller_id"), good["client"].select("client_id"))
            flagged = _flag_orphans(flagged, "category_id", category_key("category_id"), good["category"].select("category_id")).checkpoint()
        good[table] = flagged.where("reason is null")
        _save_flagged(flagged, table, keep=keep_categories if table == "category" else None)
        read = raw[table].agg(F.count("*").alias("read_rows"), F.lit(0).cast("long").alias("loaded"), F.lit(0).cast("long").alias("quarantined"))
        kept = flagged.agg(
            F.lit(0).cast("long").alias("read_rows"), F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
        )
        counts += [x.select(F.lit(table).alias("table_name"), "*") for x in (read, kept)]
    return functools.reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*(F.sum(x).alias(x) for x in ("read_rows", "loaded", "quarantined")))


def ingest_sql(table: str, columns: Sequence[str]) -> str:
    """Plain SQL (DuckDB dialect) for the good rows of ``table`` under its declared rules."""
    rules = RULES[table]
    conds = [f"{c} IS NOT NULL" for c in rules.required]
    conds += [f"coalesce(length({c}) <= {n}, true)" for c, n in rules.max_length.items()]
    for keys in rules.unique_groups:
        k = ", ".join(keys)
        filled = " AND ".join(f"{c} IS NOT NULL" for c in keys)
        conds.append(f"({k}) NOT IN (SELECT ({k}) FROM d WHERE {filled} GROUP BY {k} HAVING count(*) > 1)")
    cols = ", ".join(columns)
    return f"WITH d AS (SELECT DISTINCT * FROM {table}) SELECT {cols} FROM d WHERE " + " AND ".join(conds)


def load_declared_tables_sql() -> str:
    """Plain SQL (DuckDB dialect) for the counts of ``load_declared_tables``."""
    good = {table: f"({ingest_sql(table, SCHEMAS[table].fieldNames())})" for table in RULES}
    good["item"] = f"""(
      SELECT i.* FROM {good["item"]} i WHERE seller_id IN (SELECT client_id FROM {good["client"]} c)
      AND CASE WHEN regexp_full_match(trim(category_id), '[0-9]+') THEN TRY_CAST(trim(category_id) AS BIGINT) END
          IN (SELECT category_id FROM {good["category"]} c))"""
    counts = (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS read_rows, (SELECT count(*) FROM {rows} g) AS loaded,"
        f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows"
        for table, rows in good.items()
    )
    return f"SELECT table_name, read_rows, loaded, distinct_rows - loaded AS quarantined FROM ({' UNION ALL '.join(counts)}) t"
