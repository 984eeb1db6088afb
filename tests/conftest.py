"""Shared fixtures: one local Spark session and helpers to compare frames with DuckDB SQL."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["card_txns", "tx_messages", "user_profiles", "country_cities", "events", "fraud_reports"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cardwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-tests-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cardwatch-test-")


def _normal_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, list):
        return tuple(_normal_value(x) for x in v)
    return v


def _grouped(rows: Counter) -> dict:
    """Rows keyed by their exact (non-float) values, with the finite floats kept aside."""
    groups: dict = {}
    for row, n in rows.items():
        key = tuple("~" if isinstance(v, float) else v for v in row)
        floats = tuple(v for v in row if isinstance(v, float))
        groups.setdefault(key, []).extend([floats] * n)
    return {k: sorted(v) for k, v in groups.items()}


def same_rows(got: Counter, want: Counter, rel: float = 1e-9) -> tuple[list, list]:
    """Multiset comparison where finite doubles match within a relative tolerance."""
    g, w = _grouped(got), _grouped(want)
    missing, extra = [], []
    for key in set(g) | set(w):
        a, b = g.get(key, []), w.get(key, [])
        if len(a) != len(b):
            (missing if len(b) > len(a) else extra).append((key, len(a), len(b)))
            continue
        for x, y in zip(a, b):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-9) for p, q in zip(x, y)):
                missing.append((key, y))
                extra.append((key, x))
    return missing, extra


def comparable_spark_rows(df: DataFrame) -> Counter:
    """Rows as a multiset with timestamps as epoch microseconds and floats rounded."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.unix_date(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return Counter(tuple(_normal_value(v) for v in row) for row in df.select(*cols).collect())


def comparable_sql_rows(sql: str, scale_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(scale_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    select = []
    for c in columns:
        t = types[c]
        if t.startswith("TIMESTAMP"):
            select.append(f'epoch_us("{c}") AS "{c}"')
        elif t == "DATE":
            select.append(f'CAST(("{c}" - DATE \'1970-01-01\') AS INTEGER) AS "{c}"')
        else:
            select.append(f'"{c}"')
    rows = con.sql(f"SELECT {', '.join(select)} FROM ({sql})").fetchall()
    return Counter(tuple(_normal_value(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, sql: str, scale_dir: str, ignore: tuple[str, ...] = ()) -> int:
    columns = [c for c in df.columns if c not in ignore]
    got = comparable_spark_rows(df.select(*columns))
    want = comparable_sql_rows(sql, scale_dir, columns)
    missing, extra = same_rows(got, want)
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]}"
    return sum(want.values())
