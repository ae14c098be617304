"""Each job agrees with its DuckDB statement, as a multiset of rows, on clean and dirty tables."""

from __future__ import annotations

import pytest

from tests.conftest import as_bag, data_root, duckdb_rows
from vaultmart.plans import jobs
from vaultmart.sql.oracles import ORACLES

TABLES = ["orders_raw", "customers_raw", "inventory_raw", "landing_files", "quality_rules"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    job = getattr(jobs, f"{name}_job")
    got = job(spark, data_dir)
    cols = got.columns
    expected, ecols = duckdb_rows(ORACLES[name], data_dir, TABLES)
    assert ecols == cols
    left = as_bag(got.collect(), cols)
    right = as_bag(expected, cols)
    missing = right - left
    extra = left - right
    assert not missing and not extra, f"{name}: {len(missing)} missing e.g. {list(missing)[:2]}, {len(extra)} extra e.g. {list(extra)[:2]}"
