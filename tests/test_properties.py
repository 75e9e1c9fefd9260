"""Random dirty sales tables: Spark results equal a plain-Python computation of the same rules."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.export import to_fixed_decimal
from tillroll.operators.ranking import rank_products, top_products
from tillroll.operators.summaries import product_totals_by_region, summary_by_category_region

CANONICAL = (
    "category string, region string, product_id string, product_name string, "
    "total_amount double, quantity long, profit_margin double"
)

# Generated sales rows are invented: label spellings, nulls, NaN and signed zeros on purpose.
labels = st.sampled_from(["Books", "books", " Books ", "", None, "Toys"])
regions = st.sampled_from(["North", "north", " North ", "", None, "South"])
products = st.sampled_from(["P1", "P2", "P10", "", None])
names = st.sampled_from(["Atlas", "atlas", "Átlas", None])
amounts = st.one_of(
    st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0), st.floats(-500, 500, allow_nan=False).map(lambda x: round(x, 2))
)
quantities = st.one_of(st.none(), st.integers(-5, 50))
rows = st.lists(st.tuples(labels, regions, products, names, amounts, quantities, amounts), min_size=0, max_size=40)


def _sum(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    if any(isinstance(v, float) and math.isnan(v) for v in present):
        return float("nan")
    return sum(present)


def _mean(values):
    present = [v for v in values if v is not None]
    total = _sum(present)
    return None if total is None else total / len(present)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _groups(data, key):
    out = {}
    for row in data:
        out.setdefault(key(row), []).append(row)
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_summary_matches_python(spark, data):
    got = {(r.category, r.region): r for r in summary_by_category_region(spark.createDataFrame(data, CANONICAL)).collect()}
    expected = _groups(data, lambda r: (r[0], r[1]))
    assert set(got) == set(expected)
    for key, group in expected.items():
        assert _same(got[key].total_sales, _sum([r[4] for r in group]))
        assert _same(got[key].avg_profit_margin, _mean([r[6] for r in group]))
        assert got[key].total_quantity == _sum([r[5] for r in group])


def _product_key(total):
    (region, product_id, product_name), units = total
    return (units is None, -(units or 0), product_id is None, product_id or "", product_name is None, product_name or "")


@SETTINGS
@given(data=rows)
def test_rankings_match_python(spark, data):
    df = spark.createDataFrame(data, CANONICAL).repartition(3)
    totals = {key: _sum([r[5] for r in group]) for key, group in _groups(data, lambda r: (r[1], r[2], r[3])).items()}
    by_region = _groups(list(totals.items()), lambda t: t[0][0])
    expected = {}
    for region, members in by_region.items():
        for position, (key, _units) in enumerate(sorted(members, key=_product_key), start=1):
            expected[key] = position
    ranked = {(r.region, r.product_id, r.product_name): r.rank for r in rank_products(product_totals_by_region(df)).collect()}
    assert ranked == expected
    top = {(r.region, r.product_id, r.product_name): r.rank for r in top_products(product_totals_by_region(df), 2).collect()}
    assert top == {key: rank for key, rank in expected.items() if rank <= 2}


@SETTINGS
@given(
    values=st.lists(
        st.one_of(st.none(), st.sampled_from([float("nan"), float("inf"), float("-inf")]), st.floats(-1e15, 1e15)),
        max_size=20,
    )
)
def test_fixed_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(to_fixed_decimal(F.col("x"))).collect()]
    for value, result in zip(values, got):
        if value is None or math.isnan(value) or math.isinf(value):
            assert result is None
        else:
            wide = Context(prec=60)
            assert result == Decimal(repr(value)).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP, context=wide)


digits = st.text(alphabet="0123456789", min_size=1, max_size=12)
padding = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def decimal_texts(draw):
    """A plain decimal number spelt out from its parts, with the value it must parse to."""
    sign = draw(st.sampled_from(["", "+", "-"]))
    whole = draw(digits)
    fraction = draw(st.one_of(st.just(""), digits.map(lambda d: "." + d)))
    exponent = draw(st.one_of(st.just(""), st.integers(-5, 5).map(lambda e: f"e{e}")))
    text = draw(padding) + sign + whole + fraction + exponent + draw(padding)
    return text, float(sign + whole + fraction + exponent)


@st.composite
def whole_texts(draw):
    """A whole number with an optional fraction, with the integer part it must give (None past 64 bits)."""
    sign = draw(st.sampled_from(["", "+", "-"]))
    whole = draw(st.text(alphabet="0123456789", min_size=1, max_size=21))
    fraction = draw(st.one_of(st.just(""), digits.map(lambda d: "." + d)))
    value = int(sign + whole)
    expected = value if -(2**63) <= value < 2**63 else None
    return draw(padding) + sign + whole + fraction + draw(padding), expected


# Invented dirty values: currency signs, commas, letters and exponents where they do not belong.
dirty = st.text(alphabet="0123456789.$,€ abcE-", min_size=1, max_size=10).filter(
    lambda t: any(ch in t for ch in "$,€abc") or t.strip() == ""
)


@SETTINGS
@given(valid=st.lists(decimal_texts(), max_size=15), invalid=st.lists(dirty, max_size=10))
def test_text_to_double_matches_its_definition(spark, valid, invalid):
    from tillroll.functions.parsing import text_to_double

    values = [text for text, _ in valid] + invalid
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text_to_double(F.col("v"))).collect()]
    assert got[: len(valid)] == [value for _, value in valid]
    assert got[len(valid) :] == [None] * len(invalid)


@SETTINGS
@given(valid=st.lists(whole_texts(), max_size=15), invalid=st.lists(dirty, max_size=10))
def test_text_to_whole_number_matches_its_definition(spark, valid, invalid):
    from tillroll.functions.parsing import text_to_whole_number

    values = [text for text, _ in valid] + invalid
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text_to_whole_number(F.col("v"))).collect()]
    assert got[: len(valid)] == [value for _, value in valid]
    assert got[len(valid) :] == [None] * len(invalid)


@st.composite
def deliveries(draw):
    """Invented deliveries: few sale ids, so ids repeat, and few arrival times, so arrivals tie."""
    count = draw(st.integers(0, 30))
    rows = []
    for _ in range(count):
        rows.append(
            (
                draw(st.integers(1, 6)),
                draw(st.sampled_from([1, 2, 3])),
                draw(st.sampled_from(["North", "South", None])),
                draw(st.one_of(st.none(), st.sampled_from([1.5, 2.0, -3.0]))),
            )
        )
    return rows


@st.composite
def redeliveries(draw):
    """Invented feed rows drawn from a small pool, so exact repeats and corrections both occur."""
    pool = draw(
        st.lists(
            st.tuples(
                st.integers(1, 4),
                st.sampled_from([10, 20]),
                st.sampled_from(["A", "a", None]),
                st.sampled_from([0.0, -0.0, 1.5, float("nan"), None]),
            ),
            min_size=1,
            max_size=8,
        )
    )
    return draw(st.lists(st.sampled_from(pool), max_size=30))


def _canonical(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value + 0.0
    return value


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["North", "South", None]),
            st.sampled_from(["Books", "Toys", "books", None]),
            st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 100, allow_nan=False).map(lambda x: round(x, 2))),
        ),
        max_size=25,
    )
)
def test_sales_matrix_matches_a_pandas_pivot(spark, rows):
    import pandas as pd

    from tillroll.operators.reports import column_names, sales_matrix

    # Invented long-form totals; the pivot drops null keys and treats null and NaN cells as 0.
    df = spark.createDataFrame(rows, "region string, category string, total_sales double")
    got = sales_matrix(df)
    frame = pd.DataFrame(rows, columns=["region", "category", "total_sales"], dtype=object)
    frame["total_sales"] = frame["total_sales"].astype(float)
    frame = frame.dropna(subset=["region", "category"])
    if frame.empty:
        assert got.count() == 0
        return
    pivot = frame.pivot_table(index="region", columns="category", values="total_sales", aggfunc="sum", fill_value=0)
    pivot = pivot.reindex(columns=sorted(frame["category"].unique()), fill_value=0)
    assert got.columns == ["region", *column_names(pivot.columns)]
    expected = [(region, *[float(v) for v in values]) for region, values in zip(pivot.index, pivot.values.tolist())]
    actual = [tuple(r) for r in got.collect()]
    assert [a[0] for a in actual] == [e[0] for e in expected]
    for a, e in zip(actual, expected):
        assert all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a[1:], e[1:]))


@SETTINGS
@given(
    totals=st.dictionaries(
        st.one_of(st.none(), st.sampled_from(["Books", "books", "Toys", " Toys", "", "Garden"])),
        st.one_of(st.none(), st.just(float("nan")), st.sampled_from([5.0, 1.0, -2.0, 0.0])),
        max_size=6,
    )
)
def test_category_sales_positions_match_python(spark, totals):
    from tillroll.operators.reports import category_sales_report

    # Invented per-category totals, including ties, missing totals and a null category.
    df = spark.createDataFrame(list(totals.items()), "category string, total_sales double")
    got = [r.category for r in category_sales_report(df).orderBy("position").collect()]

    def key(item):
        category, total = item
        missing = total is None or math.isnan(total)
        return (missing, 0.0 if missing else -total, category is None, category or "")

    assert got == [category for category, _ in sorted(totals.items(), key=key)]


@SETTINGS
@given(data=rows)
def test_margin_by_category_matches_python(spark, data):
    from tillroll.operators.reports import margin_by_category

    summary = summary_by_category_region(spark.createDataFrame(data, CANONICAL))
    got = {r.category: r.avg_profit_margin for r in margin_by_category(summary).collect()}
    regional = {}
    for (category, _region), group in _groups(data, lambda r: (r[0], r[1])).items():
        if category is None:
            continue
        mean = _mean([r[6] for r in group])
        regional.setdefault(category, [])
        if mean is not None and not math.isnan(mean):
            regional[category].append(mean)
    expected = {c: (sum(v) / len(v) if v else None) for c, v in regional.items()}
    assert set(got) == set(expected)
    for category, value in expected.items():
        assert _same(got[category], value)
