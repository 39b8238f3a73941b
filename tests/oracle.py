"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "application", "bureau", "bureau_balance", "previous_application", "installments_payments",
    "pos_cash_balance", "credit_card_balance", "model_scores", "experiment_log",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected)
    a, b = normalized(got, digits), normalized(expected, digits)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and not (math.isinf(u) or math.isinf(v)):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
