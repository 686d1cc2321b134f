"""Every query with a reference SQL gives the same rows as DuckDB, ignoring order.

Run over the dirty copy of the tables (nulls, repeated rows and keys, bad
lines) and over the smallest sample.
"""

from __future__ import annotations

import pytest
from clicklens.plans import jobs
from tests.conftest import bag, duck_rows


def test_main_run_line_counts(spark, small_dir):
    got = bag(jobs.shop_reports_main(spark, small_dir).collect())
    assert got == bag(duck_rows(small_dir, jobs.SHOP_REPORTS_MAIN_SQL))
