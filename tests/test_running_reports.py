"""Tests that incremental updates scale with delivery size and produce the same reports as a full rebuild."""

from __future__ import annotations

import random
import re
import shutil
from collections import Counter
from unittest.mock import patch

import pytest

from tests.support import (
    assert_same_rows,
    make_dataframe,
    plan_of,
    recording_plans,
    recording_reads,
    collect_tuples,
)
from tests.test_merging import make_delivery, lines
from tillroll.operators import sieve
from tillroll.plans.merging.erasure import without_mentions
from tillroll.plans.merging.history import (
    apply_transaction_delivery,
    monthly_brand_sales,
)
from tillroll.plans.merging.warehouse import DeliveryBatch
from tillroll.sources import tally
from tillroll.sources.indexed_history import IndexedHistory
from tillroll.sources.table import Table
from tillroll.sources.tally import AggregateTable
from tillroll.specs import TRANSACTIONS

CATALOG = [
    ("Health & Wellness", "Dips & Salsa", "Hummus", None, None, "ZESTY", 1),
    ("Snacks", "Dips & Salsa", "Salsa", None, None, "ZESTY", 2),
    ("Snacks", "Dips & Salsa", "Salsa", None, None, "ROJO", 3),
]
ACCOUNTS = [("ann", "2020-01-01", "1980-01-01", "NY", None, None)]
PURCHASES = [
    ("r1", "2024-01-05", "2024-01-05", None, "ann", 1, "1", "4"),
    ("r2", "2024-02-05", "2024-02-05", None, "ann", 2, "1", "3"),
    ("r3", "2024-03-05", "2024-03-05", None, "bob", 2, "2", None),
    ("r4", "2024-04-05", "2024-04-05", None, "bob", 3, "1", "5"),
    ("r5", "2024-05-05", "2024-05-05", None, "eve", 9, "1", "6"),
]


def consignment(spark, spec, *rows: tuple) -> DeliveryBatch:
    return DeliveryBatch(
        {
            spec: make_dataframe(
                spark,
                spec.delivery_schema,
                [(line_no, *row) for line_no, row in enumerate(rows)],
            )
        }
    )


def test_erasure_matches_only_whole_user_ids_in_malformed_lines(
    spark, without_broadcast
):
    # The IDs and malformed lines are synthetic.
    long_id = "5f" * 12
    matching_lines = [
        'a,"ann',
        "ann",
        'x,\u00a0ann\t,"',
        '"two\nann\r\nlines',
        f'"a;{long_id};b',
        f"id={long_id}",
        "ann",
    ]
    other_lines = [
        "anna,joann",
        '"ann street',
        "ANN",
        f"{long_id}0",
        ",,",
        "",
        None,
        "anna,joann",
    ]
    accounts_df = make_dataframe(
        spark, "user_id string", [("ann",), ("ann",), (long_id,), ("",), (None,)]
    )
    actual_df = without_mentions(
        make_dataframe(
            spark,
            "line_text string",
            [(text,) for text in matching_lines + other_lines],
        ),
        accounts_df,
    )
    assert_same_rows(actual_df, [(text,) for text in other_lines])


def test_receipt_update_rewrites_one_segment_and_insert_rewrites_none(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    rejects = Table(spark, str(tmp_path / "rejects"))
    stored_rows = lines(*[(f"r{i}", 1 + i % 3, 1) for i in range(120)])
    IndexedHistory.create(
        table, make_dataframe(spark, TRANSACTIONS.schema, stored_rows), slices=4
    )
    segments_before = set(table.segments())

    with recording_reads() as reads:
        apply_transaction_delivery(table, make_delivery(spark, ("new", 1, 5)), rejects)
    assert (
        len(segments_before) == 12
        and segments_before < set(table.segments())
        and not reads[table.location]
    )

    with recording_reads() as reads:
        apply_transaction_delivery(table, make_delivery(spark, ("r4", 7, 2)), rejects)
    (rewritten,) = segments_before - set(table.segments())
    assert (
        reads[table.location] == {rewritten.partition}
        and len(reads[f"{table.location}/index"]) == 1
    )

    history = IndexedHistory.open(table)
    moved_df = make_dataframe(spark, "receipt_id string", [("r4",)])
    assert [partition[:7] for partition in history.parts_with(moved_df)] == ["2024-07"]
    assert (
        history.index.read().groupBy().sum("lines").first()[0]
        == table.read().count()
        == 121
    )
    with pytest.raises(ValueError, match="not indexed"):
        history.parts_with(moved_df.toDF("user_id"))


def test_aggregate_table_matches_counter_and_compacts_buckets(spark, tmp_path):
    rng = random.Random(1)
    expected = Counter()
    schema = "key bigint, kind string, n bigint"
    aggregates = AggregateTable.create(
        Table(spark, str(tmp_path)),
        ["key", "kind"],
        make_dataframe(spark, schema, []),
        buckets=3,
    )
    with patch.object(tally, "_WRITES_PER_BUCKET", 2):
        for _ in range(5):
            deltas = [
                tuple(map(rng.choice, ([None, 1, 2, 3, 4], ["a", None], [-1, 1])))
                for _ in range(20)
            ]
            aggregates = aggregates.add(make_dataframe(spark, schema, deltas))
            for key, kind, n in deltas:
                expected[key, kind] += n
    expected_rows = [(*key, n) for key, n in expected.items() if n]
    assert_same_rows(aggregates.read(), expected_rows)
    assert_same_rows(
        aggregates.lookup(make_dataframe(spark, "key bigint", [(None,), (2,)])),
        [r for r in expected_rows if r[0] in (None, 2)],
    )
    assert max(map(len, aggregates.table.piles().values())) <= 2


def test_delivery_shuffles_raw_rows_instead_of_wider_partial_aggregates(spark):
    items_df = make_delivery(spark, ("r1", 1, 5), ("r1", 1, 5)).items()
    assert (
        "Aggregate" not in plan_of(items_df).partition("Exchange")[2]
        and items_df.count() == 1
    )


def test_merge_writes_partitions_and_index_without_rebalance(
    spark, without_broadcast, tmp_path
):
    table = Table(spark, f"{tmp_path}/history")
    rejects = Table(spark, f"{tmp_path}/rejects")
    with recording_plans() as plans:
        history = IndexedHistory.create(
            table, make_dataframe(spark, TRANSACTIONS.schema, PURCHASES[:2])
        )
        apply_transaction_delivery(
            table, make_delivery(spark, ("r1", 2, 5), ("new", 2, 5)), rejects
        )
    assert "REBALANCE" not in "".join(plans)
    outcomes = [("r1", "replaced"), ("r2", None), ("new", "inserted")]
    assert_same_rows(table.read().select("receipt_id", "outcome"), outcomes)
    receipts_df = make_dataframe(
        spark, "receipt_id string", [("r1",), ("r1",), ("new",), (None,)]
    )
    assert collect_tuples(history.candidates(receipts_df)) == [("r1",)]


def test_bloom_joins_are_exact_despite_false_positives(spark, without_broadcast):
    keys = [(key,) for key in [*range(200), None] * 2]
    df = make_dataframe(spark, "key bigint", keys)
    lookup_df = make_dataframe(spark, "key bigint", [*keys[:30], (0,), (None,)])
    with patch.object(sieve, "_LOOKUP_SLOTS", 1):
        assert 60 < sieve.bloom_prefilter(df, lookup_df).count() < len(keys)
        assert_same_rows(sieve.bloom_semi_join(df, lookup_df), keys[:30] * 2)
        assert_same_rows(sieve.bloom_anti_join(df, lookup_df), keys[30:201] * 2)
