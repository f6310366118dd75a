"""Result comparison for tests: Spark rows against DuckDB rows, as multisets.

Rows are compared column by column after normalising nested values; floats
compare with a relative tolerance because sums in different engines can
differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from pyspark.sql import Row

TABLES = ["taxi_trips", "legacy_trips", "taxi_zones", "bike_rentals", "census_people", "salary_history",
          "employees", "emp_salaries", "emp_titles", "dept_manager", "movies", "cars", "documents",
          "customer", "supplier", "part", "orders", "lineitem", "nation", "region"]


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` ('sf0.01', 'odd', ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6g}"))
        if isinstance(v, (int, bool)):
            return (1, float(v))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """Assert the Spark result and the SQL result hold the same rows (order ignored)."""
    names, expected = duckdb_rows(sql, tables_dir)
    cols = columns or names
    assert set(cols) <= set(spark_df.columns), (spark_df.columns, cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs:\n spark {g}\n sql   {w}"
