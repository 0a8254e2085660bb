"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    query,
    read_table,
    collect_tuples,
)
from tillroll.plans.estimates import audiences, distributions
from tillroll.specs import PRODUCTS

SALES_FROM_CLAUSE = "FROM stored_transactions JOIN stored_products USING (barcode) WHERE final_quantity > 0"


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_brand_reach(spark, data_dir):
    buyers = defaultdict(set)
    for brand, user, scan_date in query(
        data_dir, f"SELECT brand, user_id, scan_date {SALES_FROM_CLAUSE}"
    ):
        if None not in (brand, user, scan_date):
            for period in (
                f"{scan_date.year}-Q{(scan_date.month + 2) // 3}",
                f"{scan_date.year}",
                "all",
            ):
                buyers[brand, period].add(user)

    actual = {
        row[:2]: row[2]
        for row in collect_tuples(audiences.approx_brand_reach(spark, data_dir))
    }
    assert actual == pytest.approx(
        {key: len(users) for key, users in buyers.items()}, rel=0.05
    )


def test_audience_overlap(spark, data_dir):
    buyers_by_category = defaultdict(lambda: defaultdict(list))
    for category, brand, user in query(
        data_dir, f"SELECT category_2, brand, user_id {SALES_FROM_CLAUSE}"
    ):
        if None not in (category, brand, user):
            buyers_by_category[category][brand].append(user)
    expected = {}
    for category, buyers in buyers_by_category.items():
        top_brands = [
            brand
            for _, brand in sorted(
                (-len(users), brand) for brand, users in buyers.items()
            )[:10]
        ]
        for a, b in combinations(sorted(top_brands), 2):
            union_size = len({*buyers[a], *buyers[b]})
            intersection_size = len({*buyers[a]} & {*buyers[b]})
            expected[category, a, b] = pytest.approx(
                (union_size, intersection_size), abs=0.08 * union_size
            )

    assert {
        row[:3]: row[3:]
        for row in collect_tuples(audiences.approx_audience_overlap(spark, data_dir))
    } == expected


def test_high_cardinality_sketches_are_accurate_compact_and_mergeable(spark):
    transactions = spark.range(200_000).select(
        F.floor(F.col("id") / 100_000).alias("barcode"),
        (F.col("id") % 150_000).cast("string").alias("user_id"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("scan_date"),
        F.lit(1).alias("final_quantity"),
    )
    products = make_dataframe(
        spark,
        PRODUCTS.schema,
        [{"barcode": n, "category_2": "c", "brand": "AB"[n]} for n in (0, 1)],
    )

    ((*_, union_size, intersection_size),) = collect_tuples(
        audiences.estimate_top_brand_overlaps(transactions, products)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (150_000, 50_000), abs=0.05 * 150_000
    )

    sketches = audiences.quarterly_audiences(transactions, products)
    assert all(
        len(sketch) < 33_000
        for (sketch,) in collect_tuples(sketches.select("audience"))
    )
    sample_sketches = audiences.quarterly_audiences(
        transactions.sample(fraction=0.5, seed=1).repartition(3), products
    )
    assert_same_rows(
        audiences.estimate_reach_by_period(sketches.union(sample_sketches)),
        audiences.estimate_reach_by_period(sketches),
    )


def test_unit_price_quantiles(spark, data_dir):
    prices = dict(
        query(
            data_dir,
            f"""SELECT category_2, list_sort(list(final_sale::DOUBLE / final_quantity::DOUBLE))
                {SALES_FROM_CLAUSE} AND final_sale > 0 AND category_2 IS NOT NULL GROUP BY category_2""",
        )
    )
    actual = collect_tuples(distributions.approx_unit_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        category: len(values) for category, values in prices.items()
    }
    for category, count, *estimates in actual:
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates, strict=True):
            lower_bound = prices[category][
                max(1, math.floor((quantile - 0.005) * count)) - 1
            ]
            upper_bound = prices[category][
                min(count, math.ceil((quantile + 0.005) * count)) - 1
            ]
            assert lower_bound * (1 - 1e-9) <= estimate <= upper_bound * (1 + 1e-9)


def test_heavy_keys(spark, data_dir):
    transactions = read_table(data_dir, "stored_transactions")
    actual = collect_tuples(distributions.approx_heavy_keys(spark, data_dir))
    for column in ("user_id", "barcode", "store_name"):
        counts = Counter(
            str(row[column]) for row in transactions if row[column] is not None
        )
        estimates = {
            value: estimate for name, value, estimate in actual if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(estimates)
        assert all(counts[value] >= 0.005 * counts.total() for value in estimates)
        assert estimates == pytest.approx(
            {value: counts[value] for value in estimates}, abs=0.005 * counts.total()
        )
