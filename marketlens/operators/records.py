"""Open-ended JSON documents to a table: one column per key seen in any document, types inferred.

Types are inferred by one distributed aggregate over (key, value type) pairs; only the resulting list of keys and
their type names reaches the driver, never the documents. Merge rules: integers only give ``bigint``; numbers with
a fraction give ``double``; text gives ``string``; booleans give ``boolean``; keys that are always null, or hold
values of different kinds, give ``string``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J

_INTEGRAL = {"TINYINT", "SMALLINT", "INT", "BIGINT"}


def scalar_variant_fields(v: Column) -> Column:
    """Top-level fields of a document that hold a string, number, boolean or null, as ``map<string,variant>``."""
    as_map = F.when(J.is_object(v), v.try_cast("map<string,variant>"))
    return F.map_filter(
        as_map,
        lambda k, x: ~(F.schema_of_variant(x).startswith("OBJECT") | F.schema_of_variant(x).startswith("ARRAY")),
    )


def merge_type(kinds: set[str]) -> str:
    """The Spark type for a key from the set of variant type names its values had."""
    kinds = {k for k in kinds if k != "VOID"}
    if not kinds:
        return "string"
    if kinds <= _INTEGRAL or all(k in _INTEGRAL or (k.startswith("DECIMAL(") and k.endswith(",0)")) for k in kinds):
        return "bigint"
    if all(k in _INTEGRAL or k.startswith("DECIMAL") or k in ("FLOAT", "DOUBLE") for k in kinds):
        return "double"
    if kinds == {"BOOLEAN"}:
        return "boolean"
    return "string"


def infer_types(df: DataFrame, fields: str) -> dict[str, str]:
    """Key → Spark type name over every document's ``fields`` map."""
    pairs = (
        df.select(F.explode(fields).alias("k", "v"))
        .groupBy("k")
        .agg(F.collect_set(F.schema_of_variant("v")).alias("kinds"))
    )
    return {r["k"]: merge_type(set(r["kinds"])) for r in pairs.collect()}


def column_names(keys: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A column name for every key that no other column has, upper and lower case taken as equal: the key itself, or
    with ``_2``, ``_3``, ... behind it. An empty key is called ``_``."""
    used, names = {name.lower() for name in taken}, {}
    for key in keys:
        name, n = key or "_", 1
        while name.lower() in used:
            n += 1
            name = f"{key}_{n}"
        used.add(name.lower())
        names[key] = name
    return names


def records_to_table(df: DataFrame, fields: str, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` followed by one column per key of the ``fields`` maps, in key order; a key missing from a
    document is null, and a value that does not fit the inferred type reads as its text (string columns) or
    null. Keys that clash with an earlier column get a number behind their name (see ``column_names``)."""
    types = infer_types(df, fields)
    cols = [F.col(c) for c in (keep or [])]
    names = column_names(sorted(types), keep or [])
    for key, name in names.items():
        value = F.col(fields)[key]
        if types[key] == "string":
            cols.append(value.cast("string").alias(name))
        else:
            cols.append(F.try_variant_get(value, "$", types[key]).alias(name))
    return df.select(*cols)
