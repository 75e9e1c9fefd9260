"""Compare a Spark result with a DuckDB result as multisets of rows, floats with a tolerance."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "sale_rows",
    "sale_rows_text",
    "sale_rows_legacy",
    "summary_snapshot",
    "top_products_snapshot",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _canonical(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, sort_by: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL result hold the same rows (order ignored)."""
    columns, expected = duckdb_rows(sql, tables_dir)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    actual = [tuple(_canonical(v) for v in row) for row in spark_df.collect()]
    expected = [tuple(_canonical(v) for v in row) for row in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    idx = [columns.index(c) for c in sort_by] if sort_by else list(range(len(columns)))

    def key(row):
        return _sort_key([row[i] for i in idx])

    actual.sort(key=key)
    expected.sort(key=key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for name, x, y in zip(columns, a, e):
            assert _close(x, y), f"column {name}: {x!r} != {y!r}\nrow spark={a}\nrow sql={e}"
