"""Each named query against its reference SQL, run by DuckDB on the same tables.

The reference SQL is written separately from the Spark code, from the
query's definition; both must give the same multiset of rows.
"""

from __future__ import annotations

import inspect
from pathlib import Path

import duckdb
import pytest

from helpers import as_multiset
from stmtlens.plans import groupings, insights, loads, rankings, rowlevel, selections

MODULES = (selections, groupings, rankings, rowlevel, insights, loads)


def _catalogue():
    functions, sql = {}, {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                sql[name[: -len("_SQL")].lower()] = value
            elif inspect.isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(value).parameters)
                if params[:2] == ["spark", "folder"]:
                    functions[name] = value
    return {name: (functions[name], sql[name]) for name in sorted(functions) if name in sql}


CATALOGUE = _catalogue()
TABLES = ("statements", "network_io", "locations", "report_specs", "report_runs")


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    folder = data_dir.parent / "odd" if not (data_dir / "odd").exists() else data_dir / "odd"
    if not Path(folder, "statements.parquet").exists():
        pytest.skip("no odd-rows tables next to the test data")
    return str(folder), _duck(str(folder))


def test_catalogue_is_complete():
    assert len(CATALOGUE) >= 50


@pytest.mark.parametrize("name", sorted(CATALOGUE))
def test_query_matches_reference_sql(spark, sf001, duck_sf001, name):
    fn, sql = CATALOGUE[name]
    df = fn(spark, sf001)
    expected = duck_sf001.execute(sql)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in expected.description]
    assert as_multiset(df.collect()) == as_multiset(expected.fetchall())


@pytest.mark.parametrize("name", sorted(CATALOGUE))
def test_query_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    folder, con = duck_odd
    fn, sql = CATALOGUE[name]
    assert as_multiset(fn(spark, folder).collect()) == as_multiset(con.execute(sql).fetchall())
