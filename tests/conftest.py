import os
import tempfile

import duckdb
import pytest

from shopledger.session import build_session

TABLES = ("store_orders", "order_items", "order_adjustments", "order_addresses", "order_transactions",
          "store_customers", "customer_emails", "products", "discounts", "tax_rates", "file_downloads",
          "order_events", "sessions", "site_records", "request_log", "email_log")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-test-"))
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    from decimal import Decimal
    import datetime as dt
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(round(v, 6))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(root, sql):
    return sorted((tuple(norm(v) for v in r) for r in duck(root).sql(sql).fetchall()), key=repr)


def assert_matches_sql(df, root, sql):
    got, want = rows_of_spark(df), rows_of_sql(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]


def make_table(spark, name, rows):
    """A store table from partial rows; columns not given are NULL (lists empty)."""
    import datetime as dt
    from decimal import Decimal
    from pyspark.sql import types as T
    from shopledger.sources.schemas import SCHEMAS
    schema = SCHEMAS[name]
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is None and isinstance(f.dataType, T.ArrayType):
                v = []
            if v is not None and isinstance(f.dataType, T.DecimalType):
                v = Decimal(str(v))
            if v is not None and isinstance(f.dataType, T.TimestampType) and isinstance(v, str):
                v = dt.datetime.fromisoformat(v).replace(tzinfo=dt.timezone.utc)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def make_store(spark, **tables):
    from shopledger.sources.schemas import SCHEMAS
    from shopledger.sources.store import Store
    full = {n: make_table(spark, n, tables.get(n, [])) for n in SCHEMAS}
    return Store(spark, None, full)
