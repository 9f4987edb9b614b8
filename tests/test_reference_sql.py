"""Each table-level view against its reference SQL, run by DuckDB over the same tables (sf0.01)."""

import pytest

from conftest import assert_same_rows, tables_dir
from eventlake.plans import  gold


def test_sorted_rollup_order(spark, duck):
    assert_same_rows(gold.daily_magnitudes_sorted(spark, tables_dir()),
                     duck.execute(gold.DAILY_MAGNITUDES_SORTED_SQL).fetchall(), ordered=True)
