"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "submissions", "accounts", "roster", "cost_sheet", "posts", "responses", "snapshots",
    "link_lines", "sheet_files", "campaigns",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows(values, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in values)


def assert_same(spark_df, con, sql: str, places: int = 6) -> None:
    cols = spark_df.columns
    got = rows([tuple(r) for r in spark_df.select(*cols).collect()], places)
    ref = con.sql(sql)
    want = rows(ref.select(*[f'"{c}"' for c in cols]).fetchall(), places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )


def json_values(df_rows, cols, json_cols):
    """Rows with the named JSON-text columns parsed, for comparing JSON as values."""
    import json

    idx = [cols.index(c) for c in json_cols]
    out = []
    for r in df_rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True, ensure_ascii=False)
        out.append(tuple(r))
    return out


def assert_same_json(spark_df, con, sql: str, json_cols: list[str], places: int = 6) -> None:
    cols = spark_df.columns
    got = rows(json_values([tuple(r) for r in spark_df.select(*cols).collect()], cols, json_cols), places)
    ref = con.sql(sql).select(*[f'"{c}"' for c in cols]).fetchall()
    want = rows(json_values(ref, cols, json_cols), places)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
