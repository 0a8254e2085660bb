"""Tests for functional dependency profiling against a brute-force Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

from tests.support import assert_same_rows, make_dataframe, recording_plans, records
from tillroll.operators import sizing
from tillroll.plans.quality.dependencies import dependencies


def test_dependencies_match_hand_computed_example(spark):
    df = make_dataframe(
        spark,
        "id bigint, name string",
        [(1, "a"), (1, "a"), (1, "A"), (2, "a"), (3, None), (None, "b")],
    )
    assert_same_rows(
        dependencies(df),
        [("id", "name", 4, 2, 1, 1, 0.75), ("name", "id", 4, 2, 1, 1, 0.75)],
    )


def test_handles_mixed_types_skew_and_all_null_column(spark, without_broadcast):
    rng = random.Random(1)
    choices = {
        "count bigint": [7] * 300 + list(range(600)),
        "text string": ["", " ", "é", "x" * 5000, None],
        "time timestamp_ntz": [
            "0001-01-01",
            "2024-03-10 02:30",
            "2024-03-10 03:30",
            "2024-03-10 03:30:00.000001",
        ],
        "amount decimal(18,4)": [
            "0.0001",
            "0.0002",
            "-99999999999999.9999",
            "-99999999999999.9998",
            None,
        ],
        "unused boolean": [None],
    }
    df = make_dataframe(
        spark,
        ", ".join(choices),
        [tuple(map(rng.choice, choices.values())) for _ in range(4000)],
    )
    assert_same_rows(dependencies(df), brute_force_dependencies(df))


def test_skewed_values_are_counted_once_with_bounded_task_size(spark):
    rng = random.Random(2)
    values = [0] * 70 + [None] * 5 + list(range(-20, 20))
    df = make_dataframe(
        spark,
        "a bigint, b bigint, c bigint, d bigint",
        [rng.choices(values, k=4) for _ in range(10_000)],
    )
    with patch.object(sizing, "_ROWS_PER_TASK", 400), recording_plans() as plans:
        assert_same_rows(dependencies(df), brute_force_dependencies(df))
    assert re.search(r"hashpartitioning\(column#\d+, value#\d+L, 20\)", "".join(plans))


def brute_force_dependencies(df) -> list[tuple]:
    rows, expected = records(df), []
    for determinant in (*combinations(df.columns, 1), *combinations(df.columns, 2)):
        for dependent in set(df.columns) - set(determinant):
            groups = defaultdict(Counter)
            for row in rows:
                if all(row[name] is not None for name in (*determinant, dependent)):
                    groups[tuple(row[name] for name in determinant)][
                        row[dependent]
                    ] += 1
            row_count = sum(group.total() for group in groups.values())
            violation_count = row_count - sum(
                max(group.values()) for group in groups.values()
            )
            counts = (
                row_count,
                len(groups),
                sum(len(group) > 1 for group in groups.values()),
                violation_count,
            )
            expected.append(
                (
                    ",".join(determinant),
                    dependent,
                    *counts,
                    1 - violation_count / row_count if row_count else None,
                )
            )
    return expected
