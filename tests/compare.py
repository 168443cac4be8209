"""Order-free comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def spark_rows(df, columns) -> list:
    return rows(tuple(r) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    return rows(rel.select(*[f'"{c}"' for c in columns]).fetchall())
