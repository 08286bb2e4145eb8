"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sales_records", "sales_landing", "products", "stores", "item_costs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v + 0.0:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, data_dir: str, sql: str) -> None:
    con = duck(data_dir)
    got, want = spark_rows(df), sql_rows(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols, (df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def assert_same_keyed(df, data_dir: str, sql: str, keys: list[str], scratch: str) -> None:
    """Large results: write the Spark rows to Parquet and compare in DuckDB by key.

    Doubles match within a relative 1e-9; every other value exactly; nulls
    match nulls. Both sides must have the same keys and row count.
    """
    path = os.path.join(scratch, "spark_result")
    df.write.mode("overwrite").parquet(path)
    con = duck(data_dir)
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    got_cols = [d[0] for d in con.execute("SELECT * FROM got LIMIT 0").description]
    want_cols = [d[0] for d in con.execute("SELECT * FROM want LIMIT 0").description]
    assert got_cols == want_cols, (got_cols, want_cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, (n_got, n_want)
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE want)").fetchall())
    on = " AND ".join(f"g.{k} IS NOT DISTINCT FROM w.{k}" for k in keys)
    checks = []
    for c in want_cols:
        if types[c] in ("DOUBLE", "FLOAT"):
            checks.append(f"NOT ((g.{c} IS NULL AND w.{c} IS NULL) OR "
                          f"abs(g.{c} - w.{c}) <= 1e-9 * greatest(1.0, abs(w.{c})))")
        else:
            checks.append(f"g.{c} IS DISTINCT FROM w.{c}")
    bad = con.execute(
        f"SELECT count(*) FROM got g FULL OUTER JOIN want w ON {on} WHERE "
        + " OR ".join(f"({x})" for x in checks)).fetchone()[0]
    assert bad == 0, f"{bad} rows differ"
