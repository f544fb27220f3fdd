"""Comparing Spark results with reference SQL run in DuckDB."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["skill_records", "employee_skill_scores", "staffing_targets", "staffing_plans", "skill_requests"]


def duck_views(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes, dict)) else v)
    return out


def _missing(v):
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _same(a, b, tol):
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def _plain(v):
    if _missing(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v.item() if hasattr(v, "item") else v


def rows_of(pdf: pd.DataFrame, columns):
    pdf = _normalize(pdf)[list(columns)]
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_plain(v) for v in rec))
    return rows


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_matches_sql(sdf, con, sql, tol=1e-9, ordered=False):
    """The Spark DataFrame holds the same rows as the SQL, by column name."""
    expected = con.execute(sql).df()
    got = sdf.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g = sorted(g, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_same(a, b, tol) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
