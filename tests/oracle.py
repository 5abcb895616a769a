"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "student_info", "student_registration", "vle", "student_vle", "assessments", "student_assessment",
    "score_log", "paper_text", "paper_catalog",
)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches(df: DataFrame, sql: str, folder: str, digits: int = 6) -> int:
    """Assert equal column names and equal multisets of rows (doubles rounded); return the row count."""
    names, expected = duck_rows(sql, folder)
    assert list(df.columns) == names, (df.columns, names)
    got = sorted(df.collect(), key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    exp = sorted(expected, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(tuple(g), tuple(e), digits), (g, e)
    return len(got)


def _close(a, b, digits: int) -> bool:
    """Equal values, with doubles equal to within 10**-digits (so rounding at a half-way point is no mismatch)."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=0.0, abs_tol=10.0 ** -digits)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def canonical(rows) -> list[tuple]:
    """Rows as tuples in a stable order that tolerates NULLs."""
    return sorted((tuple(r) for r in rows), key=_key)
