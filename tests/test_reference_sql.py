"""Every query that has reference SQL beside it returns the rows that DuckDB finds with that SQL."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

from hangar import plans
from hangar.plans import documents, flights, records, reports, runs

SQL = {f.stem: f.read_text() for f in sorted((Path(plans.__path__[0]) / "sql").glob("*.sql"))}
TABLES = ["flights", "locations", "airfields", "staged_files", "media_listing", "task_runs",
          "damage_report_json", "damage_txn_json"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_its_sql(spark, tables, name):
    root, con = tables
    query = next(getattr(m, name) for m in (documents, flights, records, reports, runs) if hasattr(m, name))
    assert _rows(query(spark, root).collect()) == _rows(con.execute(SQL[name]).fetchall())
