"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "watchlist", "price_bars", "news_items", "post_messages", "model_replies", "corpus_texts",
    "teacher_replies", "chat_examples", "student_outputs", "training_log",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables; dates come back as epoch days and timestamps as epoch microseconds,
    because dates far in the future do not fit Python's datetime."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TEMP VIEW _q AS {sql}")
    exprs = []
    for name, typ, *_ in con.execute("DESCRIBE _q").fetchall():
        q = '"' + name.replace('"', '""') + '"'
        if typ == "DATE":
            exprs.append(f"({q} - DATE '1970-01-01') AS {q}")
        elif typ.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        else:
            exprs.append(q)
    cur = con.execute(f"SELECT {', '.join(exprs)} FROM _q")
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> list[tuple]:
    """Collect with dates as epoch days and timestamps as epoch microseconds."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, DateType):
            c = F.unix_date(c)
        elif isinstance(f.dataType, TimestampType | TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        exprs.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*exprs).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if not isinstance(x, tuple) else repr(x)) for x in row)


def compare(spark_df, tables_dir: str, sql: str, float_tol: float = 1.5e-6) -> None:
    """Assert the Spark result and the DuckDB result hold the same rows (as multisets).

    Floats may differ by ``float_tol``: means rounded to 6 places can land on either side of a tie
    when two engines add the same doubles in a different order."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_rows(spark_df)]
    d_cols, d_raw = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        for x, y, c in zip(a, b, s_cols):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol, (c, a, b)
            else:
                assert x == y, (c, a, b)

