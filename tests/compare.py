"""Compare a Spark result with a pandas result as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

TABLES = [
    "parcels", "valuations", "assessments", "mall_customers", "airconditioningtype", "architecturalstyletype",
    "buildingclasstype", "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype",
]


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)) or type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, v if v.is_integer() else float(f"{v:.9g}")))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    data = pdf[columns].astype(object).itertuples(index=False, name=None)
    return sorted((tuple(_norm(v) for v in r) for r in data), key=_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{rb}"
            elif isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} column {c}: {x!r} != {y!r}"
            else:
                assert x == y, f"row {i} column {c}: {x!r} != {y!r}"
