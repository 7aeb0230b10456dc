"""Reports compared with SQL stating their expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tickflow.plans import reports
from tickflow.plans.sql import expected_sql


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_totals_current(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daily_totals AS SELECT * FROM read_parquet('{folder}/daily_totals.parquet')")
    want = {(r[0], r[1]): r[2:6] for r in con.execute(expected_sql("stored_totals_current")).fetchall()}
    got = {
        (r.day, r.code): (r.version, r.sum_trade_volume, r.sum_trade_amount, r.trade_count)
        for r in reports.current_stored_totals(spark, folder).collect()
    }
    assert got == want
