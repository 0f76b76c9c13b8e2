"""Jobs against the SQL statements that state what they return, run in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from lakecensus.operators import changes
from lakecensus.plans import jobs
from tests.conftest import data_root

SCALES = ["sf0.001", "sf0.01"]


def duck(location: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW change_feed AS SELECT * FROM '{location}/change_feed.parquet'")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_feed(spark, scale):
    location = str(data_root() / scale)
    got = Counter((r["seq"], r["topic"], r["value"], r["landed_at"].replace(tzinfo=None))
                  for r in jobs.dedupe_change_feed(spark, location).collect())
    expected = Counter((s, t, v, ts.replace(tzinfo=None)) for s, t, v, ts in duck(location, changes.DISTINCT_FEED_SQL))
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_routes(spark, scale):
    location = str(data_root() / scale)
    assert spark_rows(jobs.route_changes(spark, location)) == duck(location, changes.ROUTED_CHANGES_SQL)
