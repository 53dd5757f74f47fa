"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

TABLES = ["fx_bars", "currency_regions", "policy_obs", "macro_obs", "wdi_annual", "series_feed", "series_catalog",
          "label_aliases"]


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return str(a) == str(b)


def assert_same_rows(df, sql: str, con, rel: float = 1e-6):
    """Spark rows equal DuckDB rows as a multiset, floats to a relative tolerance."""
    spark_rows = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel_ = con.execute(sql)
    cols = [d[0] for d in rel_.description]
    duck_rows = sorted((tuple(_norm(x) for x in r) for r in rel_.fetchall()), key=_key)
    assert df.columns == cols
    assert len(spark_rows) == len(duck_rows)
    bad = [(a, b) for a, b in zip(spark_rows, duck_rows) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, bad[:3]
