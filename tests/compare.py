"""Order-insensitive comparison of query results with rows computed another way."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = (
    "posts categories products site_globals field_specs change_events pending_entries import_items api_requests"
).split()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return normalize(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "tolist"):
        return normalize(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def as_json(v):
    """JSON text compared as a parsed value; text that is not JSON stays as it is."""
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def spark_rows(df, json_columns=()):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if c in json_columns and v is not None:
                v = as_json(v)
            vals.append(normalize(v.asDict(recursive=True) if hasattr(v, "asDict") else v))
        out.append(tuple(vals))
    return sorted(out, key=key)


def duck_rows(sql: str, data_dir: str, columns: list[str], json_columns=()):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in columns]
    out = []
    for r in rows:
        vals = []
        for i, c in zip(idx, columns):
            v = r[i]
            if c in json_columns and v is not None:
                v = as_json(v)
            vals.append(normalize(v))
        out.append(tuple(vals))
    return sorted(out, key=key), names


def diff(a, b, limit=5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]
