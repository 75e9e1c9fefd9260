"""Reports through time on small made-up sales, against plain searches."""

from __future__ import annotations

import math
import random
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from tests.compare import duckdb_rows
from tillroll.operators import history
from tillroll.operators import names as name_search
from tillroll.operators.names import suggested_names
from tillroll.plans import history as reports

SALES = "category string, region string, product_id string, product_name string, total_amount double, quantity long, profit_margin double, sold_at timestamp, sale_id long"


def sale(month, amount, category="Books", region=None, product="P"):
    return (category, region, product, "n", amount, 1, None, month and datetime(2025, month, 7, 12), 1)


def cheapest_cuts(values):
    """Every way to cut the months, the cheapest first."""
    n, penalty = len(values), 3 * math.log(len(values)) * float((np.diff(values) ** 2).mean()) / 2 if len(values) > 1 else 0.0
    options = []
    for cuts in (c for size in range(n) for c in combinations(range(1, n), size)):
        parts = np.split(np.array(values, float), cuts)
        total = sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)
        options.append((round(total, 6), len(cuts), [0, *cuts]))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(12))
def test_levels_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(0, 9, 3) * 50, [3, 4, 2]) + rng.integers(0, 1 + seed, 9)
    assert history.level_starts(values.astype(float)) == cheapest_cuts(values)


def test_level_changes_fill_months_without_sales(spark):
    rows = [sale(m, 10.0) for m in (1, 2, 3)] + [sale(m, 100.0) for m in (5, 6, 7)] + [sale(6, float("nan")), sale(6, None)]
    rows += [sale(8, None, category=None, region="North"), sale(None, 5.0)]
    found = history.level_changes(spark.createDataFrame(rows, SALES)).orderBy("category", "first_month").collect()
    spans = [(r.category, r.region, r.first_month.month, r.last_month.month, r.mean_sales) for r in found]
    assert spans[0] == (None, "North", 1, 8, 0.0)
    months = [m for _, _, first, last, _ in spans[1:] for m in range(first, last + 1)]
    assert months == list(range(1, 9))
    assert history.level_changes(spark.createDataFrame([sale(None, 1.0)], SALES)).count() == 0
    assert [r.mean_sales for r in history.level_changes(spark.createDataFrame([sale(3, 1.0)], SALES)).collect()] == [1.0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_levels_cover_every_month_once(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    found = reports.sales_level_changes(spark, tables).toPandas()
    sums = duckdb_rows("SELECT sum(total_amount) FROM sale_rows WHERE sold_at IS NOT NULL AND NOT isnan(total_amount)", tables)[1][0][0]
    length = lambda r: 12 * (r.last_month.year - r.first_month.year) + r.last_month.month - r.first_month.month + 1
    found["months"] = found.apply(length, axis=1)
    assert found.groupby(["category", "region"], dropna=False)["months"].sum().nunique() == 1
    assert (found["months"] * found["mean_sales"]).sum() == pytest.approx(sums)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_products_are_near_exact_counts(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = duckdb_rows(
        """WITH s AS (SELECT region, product_id, date_trunc('month', sold_at)::DATE AS sold_in FROM sale_rows WHERE sold_at IS NOT NULL),
        months AS (SELECT unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH))::DATE AS month FROM s)
        SELECT region, a.month, b.month, count(DISTINCT product_id) FROM months a JOIN months b ON a.month <= b.month
        JOIN s ON sold_in BETWEEN a.month AND b.month GROUP BY ALL""",
        tables,
    )[1]
    found = {tuple(r)[:3]: r.distinct_products for r in reports.distinct_products_by_month_span(spark, tables).collect()}
    assert set(found) == {tuple(r[:3]) for r in exact}
    assert all(abs(found[tuple(r[:3])] - r[3]) <= 0.05 * r[3] for r in exact)


def test_names_of_few_letters_and_moved_parts(spark):
    known = ["abc", "té 250 ml", "a", "", "café solo grande", "xyz" * 900]
    sold = ["abd", "ABC ", "té 750 ml", "te 250ml", "b", "cafe solo grandes", "solo café grande", "xyz" * 899 + "xy", None, "12"]
    names = spark.createDataFrame([(n,) for n in known + [None]], "product_name string")
    found = {(r.item_name, r.suggested_name): r.edits for r in suggested_names(spark.createDataFrame([(n,) for n in sold], "item_name string"), names).collect()}
    assert found == {
        ("abd", "abc"): 1, ("té 750 ml", None): None, ("te 250ml", "té 250 ml"): 2, ("b", "a"): 1, ("b", ""): 1,
        ("cafe solo grandes", "café solo grande"): 2, ("solo café grande", None): None, ("xyz" * 899 + "xy", "xyz" * 900): 1, ("12", None): None,
    }


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_names(spark):
    # Invented names of few letters, so that parts repeat and move.
    rng = random.Random(5)
    known, sold = ({"".join(rng.choices("abé1", (6, 6, 2, 1), k=rng.randrange(12))) for _ in range(150)} for _ in range(2))
    expected = set()
    for name in sold - known:
        near = {k: _edits(name, k) for k in known if k.count("1") == name.count("1")}
        fewest = min(near.values(), default=3)
        expected |= {(name, k, n) for k, n in near.items() if n == fewest <= 2} or {(name, None, None)}
    frames = (spark.createDataFrame([(n,) for n in names], f"{c} string") for names, c in ((sold, "item_name"), (known, "product_name")))
    assert {tuple(r)[:3] for r in suggested_names(*frames).collect()} == expected


def test_long_names_are_paired_without_their_texts(spark, monkeypatch):
    # Invented names that share a description of thousands of characters.
    described = " — producto de uso diario, materiales resistentes" * 60
    known = spark.createDataFrame([(f"taza {c * 5}{described}",) for c in "abcdef"], "product_name string")
    sold = spark.createDataFrame([(f"taza {c * 4}x{described}",) for c in "abcdef"] * 50, "item_name string")
    paired, candidates = [], name_search.candidates
    monkeypatch.setattr(name_search, "candidates", lambda *args: paired.append(candidates(*args)) or paired[-1])
    found = suggested_names(sold, known).collect()
    assert {(r.item_name[5:9], r.suggested_name[5:9], r.edits, r.row_count) for r in found} == {(c * 4, c * 4, 1, 50) for c in "abcdef"}
    assert dict(paired[0].dtypes) == {"item_id": "bigint", "name_id": "bigint"}
