"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from loanbook import jobs
from loanbook.oracles import ORACLE_SQL

TABLES = (
    "branches", "agents", "customers", "loans", "repayments",
    "repayment_batch", "customer_batch", "risk_snapshots",
)


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, decimal.Decimal)):
        return (2, format(decimal.Decimal(value).normalize(), "f"))
    if isinstance(value, float):
        return (2, "nan" if math.isnan(value) else f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (3, value.isoformat())
    return (4, str(value))


def canonical(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def reference_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = df.collect()
    cols, expected = reference_rows(data_dir, ORACLE_SQL[name])
    assert df.columns == cols
    assert canonical(got) == canonical(expected)
