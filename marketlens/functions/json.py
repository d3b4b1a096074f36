"""Expressions over collected JSON documents, held as Spark ``VARIANT`` values.

Payloads are parsed once: broken text gives null instead of failing the job, and with
``spark.sql.variant.allowDuplicateKeys`` a repeated key keeps its last value. Field readers are type-strict: a text
field that holds a number, or a number field that holds text, reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def allow_duplicate_keys(spark) -> None:
    """Let documents repeat a key, the later value counting. Without this setting Spark reads such a document as
    broken (null), which would drop whole pages and lookups; every plan that parses payloads calls this first."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Strict JSON for from_json, matching the variant parser: no single quotes, no NaN or Infinity literals.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(payload: Column | str) -> Column:
    """Parse JSON text into a variant; null for null or broken text, which includes text after the document.

    Spark's parsers stop at the end of the first document. Read as the first of two array elements, a document with
    anything behind it no longer gives exactly two that end with the mark, a checksum that the text itself cannot hold.
    """
    mark = F.xxhash64(_c(payload)).cast("string")
    pair = F.from_json(F.concat(F.lit("["), _c(payload), F.lit(',"'), mark, F.lit('"]')), "array<variant>", _STRICT)
    ends_well = lambda x: (F.size(x) == 2) & F.try_variant_get(F.get(x, F.lit(1)), "$", "string").eqNullSafe(mark)
    return F.get(F.filter(F.array(pair), ends_well), F.lit(0))[0]


# The next number outside strings: everything up to it (other characters and whole strings), then the number itself.
# Every repetition is possessive, so long documents need no backtracking.
_NEXT_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def quote_numbers(payload: Column | str) -> Column:
    """Valid JSON text with every number turned into a string of the same characters.

    A parsed number loses its spelling (``80.0`` and ``1e3`` come back as ``80`` and ``1000``); a string keeps it.
    """
    return F.regexp_replace(_c(payload), F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))


def array_text_elements(payload: Column | str) -> Column:
    """The elements of a JSON array text as ``array<variant>``; null for broken text or any other JSON kind."""
    return _only(F.array(parse(payload)), is_array, "array<variant>")


def object_array_field(payload: Column | str, key: str) -> Column:
    """The array field ``key`` of a JSON object text, each element as a variant; null for broken text, a text that
    is not an object, or a field that is absent, null or not an array. A repeated key keeps its last value."""
    return _only(F.array(field(parse(payload), key)), is_array, "array<variant>")


def _only(one: Column, test, target: str) -> Column:
    """The single element of ``one`` as ``target`` if it passes ``test``; held in an array, it is parsed once."""
    return F.get(F.transform(F.filter(one, test), lambda v: F.try_variant_get(v, "$", target)), F.lit(0))


def kind(v: Column | str) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN or VOID
    for a JSON null; null when the value itself is missing."""
    return F.schema_of_variant(_c(v))


def is_object(v: Column | str) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column | str) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def field(v: Column | str, key: str) -> Column:
    """A top-level field of an object as a variant; null when absent or when ``v`` is not an object."""
    return F.try_variant_get(_c(v), f"$.{key}", "variant") if key.isidentifier() else F.try_variant_get(
        _c(v), f"$['{key}']", "variant"
    )


def as_text(v: Column | str) -> Column:
    """A JSON string's text; null for any other type."""
    x = _c(v)
    return F.when(kind(x) == "STRING", F.variant_get(x, "$", "string"))


def as_double(v: Column | str) -> Column:
    """A JSON number as double; null for any other type."""
    x = _c(v)
    return F.when(kind(x).rlike(_NUMBER_TYPES), F.try_variant_get(x, "$", "double"))


def as_bigint(v: Column | str) -> Column:
    """A JSON integer as bigint; null for fractions, other types and integers beyond 64 bits."""
    x = _c(v)
    return F.when(kind(x).rlike(_INTEGER_TYPES), F.try_variant_get(x, "$", "bigint"))


def as_decimal(v: Column | str, target: str) -> Column:
    """A JSON number as the decimal type ``target``, halves rounded away from zero; null for any other type and for numbers
    too large for it."""
    x = _c(v)
    return F.when(kind(x).rlike(_NUMBER_TYPES), F.try_variant_get(x, "$", target))


def integer_digits(v: Column | str) -> Column:
    """A JSON integer of up to 38 digits as text; null for fractions and other types."""
    x = _c(v)
    return F.when(kind(x).rlike(_INTEGER_TYPES), F.variant_get(x, "$", "string"))


def text_field(v: Column | str, key: str) -> Column:
    return as_text(field(v, key))


def double_field(v: Column | str, key: str) -> Column:
    return as_double(field(v, key))


def bigint_field(v: Column | str, key: str) -> Column:
    return as_bigint(field(v, key))


def scalar_fields(v: Column | str) -> Column:
    """Top-level fields of an object that hold a string, number, boolean or null, as ``map<string,string>``.

    Objects and arrays are left out, even empty ones; nothing is unnested. Strings come out unquoted, numbers and
    booleans as text, and a JSON null as a null value. Null when ``v`` is not an object. Numbers keep their spelling
    only in documents parsed from ``quote_numbers`` text.
    """
    x = _c(v)
    as_map = F.when(is_object(x), x.try_cast("map<string,variant>"))
    kept = F.map_filter(
        as_map,
        lambda k, val: ~(F.schema_of_variant(val).startswith("OBJECT") | F.schema_of_variant(val).startswith("ARRAY")),
    )
    return F.transform_values(kept, lambda k, val: val.cast("string"))
