import datetime
import os

import duckdb
import pytest

from viewtally.session import build_session

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ["page_views", "view_wire", "landed_lines", "topic_catalog"]


def folder(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8)
    yield session


def duck(folder_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder_path}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
