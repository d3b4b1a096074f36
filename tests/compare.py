"""Order-insensitive comparison of a Spark result with rows from DuckDB or from a brute-force Python version."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    """Order rows by their non-float values, then by floats rounded coarsely, so that last-bit differences
    between engines never reorder rows."""
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple(round(x, 3) for x in row if isinstance(x, float))
    return exact, approx


def normalize(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _same_value(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10 ** -(digits + 3), abs_tol=10 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same_value(x, y, digits) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list:
    rows = df if isinstance(df, list) else df.collect()
    return [tuple(r) for r in rows]


def assert_same(spark_df, expected_rows, digits: int = 6, columns: list[str] | None = None) -> None:
    if columns is not None and not isinstance(spark_df, list):
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalize(spark_rows(spark_df), digits)
    if hasattr(expected_rows, "collect"):
        expected_rows = spark_rows(expected_rows)
    want = normalize(expected_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _same_value(g, w, digits), f"first difference:\n got  {g}\n want {w}"


def assert_matches_sql(spark_df, con, sql: str, digits: int = 6) -> None:
    rel = con.sql(sql)
    assert_same(spark_df, rel.fetchall(), digits, columns=list(rel.columns))
