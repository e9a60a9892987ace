"""Compare a Spark result with the same question asked in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("bids", "incidents", "address_categories", "address_districts", "flights",
          "movies", "ratings", "user_lines")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(sql: str, base_dir: str) -> pd.DataFrame:
    return duck(base_dir).execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False)]


def _key(row, digits):
    def part(v):
        if isinstance(v, float) and not math.isinf(v):
            v = round(v, digits)
        return (v is None, str(type(v)), v if v is not None else 0)
    return tuple(part(v) for v in row)


def _same(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, float):
        return a == e or math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e))
    return a == e


def assert_matches(spark_df, sql: str, base_dir: str, ordered: bool = False,
                   digits: int = 6) -> None:
    """Same columns, and the same rows (as a bag unless ``ordered``); floats
    are sorted by ``digits`` decimals and compared with a relative tolerance."""
    expected_pdf = run_sql(sql, base_dir)
    actual_pdf = spark_df.toPandas()
    assert list(actual_pdf.columns) == list(expected_pdf.columns), (
        list(actual_pdf.columns), list(expected_pdf.columns))
    actual = rows_of(actual_pdf, 15)
    expected = rows_of(expected_pdf, 15)
    if not ordered:
        actual = sorted(actual, key=lambda r: _key(r, digits))
        expected = sorted(expected, key=lambda r: _key(r, digits))
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert _same(a, e), (a, e)
