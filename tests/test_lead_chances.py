"""Tests for each brand's probability of leading its category, against analytical values and a NumPy simulation."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, make_dataframe, query, collect_tuples
from tillroll.plans.markets.confidence import (
    bootstrap_lead_probabilities,
    leading_brand_confidence,
)
from tillroll.specs import PRODUCTS, TRANSACTIONS


def test_lead_probabilities_match_analytical_values(spark):
    sales = [
        ("equal rivals", "A", "ann", "0.3"),
        ("equal rivals", "B", None, "0.1"),
        ("equal rivals", "B", None, "0.2"),
        ("one buyer", "A", "ann", "1"),
        ("one buyer", "B", "ann", "2"),
        ("refunds", "A", "ann", "-5"),
    ]
    products = [
        {"barcode": n, "category_2": category, "brand": brand}
        for n, (category, brand, *_) in enumerate(sales)
    ]
    transactions = [
        (None, None, None, None, user, barcode, 1, sale)
        for barcode, (*_, user, sale) in enumerate(sales)
    ]
    actual = collect_tuples(
        bootstrap_lead_probabilities(
            make_dataframe(spark, TRANSACTIONS.schema, transactions),
            make_dataframe(spark, PRODUCTS.schema, products),
        )
    )

    p_tie = sum(math.exp(-2) / math.factorial(weight) ** 2 for weight in range(9))
    p_zero_weight = math.exp(-1)
    expected = [(1 + p_tie) / 2, (1 - p_tie) / 2, p_zero_weight, 1 - p_zero_weight, 1]
    assert [row[4] for row in sorted(actual)] == pytest.approx(expected, abs=0.04)


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_lead_probabilities_match_simulation_and_are_deterministic(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sales_by_category = defaultdict(lambda: defaultdict(dict))
    sales_sql = """
        SELECT category_2, brand, user_id, sum(final_sale) FROM stored_transactions JOIN stored_products USING (barcode)
        WHERE final_quantity > 0 AND category_2 IS NOT NULL AND brand IS NOT NULL AND final_sale IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    for category, brand, buyer, sales in query(data_dir, sales_sql):
        sales_by_category[category][brand][buyer] = sales

    actual = collect_tuples(leading_brand_confidence(spark, data_dir))
    assert_same_rows(leading_brand_confidence(spark, data_dir), actual)
    for category, brands in sales_by_category.items():
        buyers = list(
            dict.fromkeys(
                buyer for buyer_sales in brands.values() for buyer in buyer_sales
            )
        )
        scaled_sales = np.array(
            [
                [float(buyer_sales.get(buyer, 0) * 10_000) for buyer in buyers]
                for buyer_sales in brands.values()
            ]
        )
        leaders = (
            scaled_sales @ np.random.default_rng(1).poisson(1, (len(buyers), 4000))
        ).argmax(axis=0)
        rows = sorted(row[1:] for row in actual if row[0] == category)
        totals = [
            (brand, float(sum(buyer_sales.values())), float(max(buyer_sales.values())))
            for brand, buyer_sales in brands.items()
        ]
        assert_same_rows([row[:3] for row in rows], totals)
        assert [row[3] for row in rows] == pytest.approx(
            np.bincount(leaders, minlength=len(rows)) / 4000, abs=0.05
        )
        assert sum(row[3] for row in rows) == 1
