"""Input tables for the tests, and comparison of rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pandas as pd

TABLES = (
    "assignments", "experiment_variants", "account_master", "tier_prices", "click_events", "staged_events",
    "account_keys", "offer_rules", "revenue_lines", "listed_products", "care_contacts", "support_queues",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(root: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and pd.isna(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_normalise(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i} col {j}: {a} vs {e}"
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i} col {j}: {a} vs {e}"
            else:
                assert x == y, f"row {i} col {j}: {a} vs {e}"
