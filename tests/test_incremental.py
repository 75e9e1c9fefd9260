"""Runs over new rows only end with the figures of one run over everything."""

from __future__ import annotations

from pathlib import Path

import pytest

import tillroll.plans
from tillroll.operators.normalize import normalize_sales
from tillroll.plans.incremental import RunningReport
from tillroll.session import new_run_dir

SQL = Path(tillroll.plans.__file__).parent


def test_a_repeated_run_counts_once_and_leaves_other_parts_alone(spark):
    schema = "category string, region string, product_id string, product_name string, total_amount double, quantity long, profit_margin double"
    day = lambda *rows: normalize_sales(spark.createDataFrame([(c, r, p, "n", a, 1, None) for c, r, p, a in rows], schema))
    report = RunningReport(spark, new_run_dir(spark, "test-running"), k=1)
    report.add(day(*[(f"c{i}", "North", f"p{i}", 1.0) for i in range(40)]), 1)
    before = report.groups._locations(spark, 2)
    first = report.add(day(("c1", "North", "p1", 2.0), (None, None, None, 5.0)), 2)
    again = report.add(day(("c1", "North", "p1", 2.0), (None, None, None, 5.0)), 2)
    assert first == again and (again.rows_read, again.changed_keys, again.new_keys, again.entered_top, again.left_top) == (2, 2, 1, 2, 1)
    found = {r.category: (r.region, r.total_sales, r.total_quantity) for r in report.summary(2).collect()}
    assert len(found) == 41 and found["c1"] == ("North", 3.0, 2) and found[None] == (None, 5.0, 1)
    after = report.groups._locations(spark, 3)
    assert sum(after[part] != location for part, location in before.items()) <= 2
