"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe, settings, collect_tuples
from tillroll.operators import skew
from tillroll.operators.ranking import with_place
from tillroll.operators.reconcile import mark_duplicates, trace_reconciliation
from tillroll.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    with_size_stats,
    repartition_small_scan,
)
from tillroll.operators.skew import (
    skew_join,
    find_hot_keys,
    remembering_hot_keys,
    with_group_totals,
)
from tillroll.scratch import materialize
from tillroll.specs import TEXT, TableSpec

NUM_ROWS = 60_000
COPIES_SPEC = TableSpec("copies", {"key": TEXT, "value": TEXT}, "key", ("key",))


@pytest.fixture(autouse=True)
def static_plans(spark, without_broadcast):
    """Disable adaptive query execution so that any load balancing comes from the operator under test."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are duplicates of one hot key, and a third have a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, "hot").when(
        remainder == 1, (F.col("id") % 500).cast("string")
    )
    return spark.range(0, NUM_ROWS, 1, 60).select(
        F.col("id").alias("line_no"), key.alias("key"), F.lit("v").alias("value")
    )


@pytest.fixture
def lookup(spark):
    return make_dataframe(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), *((n, n) for n in range(450))],
    )


def get_max_task_share(df, *group_columns: str) -> float:
    """Return the fraction of rows produced by the largest task."""
    row_counts = Counter()
    for partition_id, *_, row_count in collect_tuples(
        df.groupBy(F.spark_partition_id(), *group_columns).count()
    ):
        row_counts[partition_id] += row_count
    return max(row_counts.values()) / row_counts.total()


def test_only_hot_keys_are_found(rows):
    assert find_hot_keys(rows, ["key"]).count() == 2
    assert find_hot_keys(rows, ["line_no"]) is None


def test_hot_key_salt_buckets_are_deterministic(spark, rows):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        first, *others = (
            sorted(collect_tuples(find_hot_keys(rows, ["key"]))) for _ in range(3)
        )
    assert others == [first, first]


def test_hot_key_detection_is_cached_within_job(rows):
    with patch.object(
        skew, "_probe", wraps=skew._probe
    ) as probe, remembering_hot_keys():
        assert (
            find_hot_keys(rows, ["key"]).count()
            == find_hot_keys(rows, ["key"]).count()
            == 2
        )
        assert find_hot_keys(rows, ["line_no"]) is None
    assert probe.call_count == 2


def test_group_totals_reuse_materialized_input(rows):
    materialized_df = materialize(rows)
    assert set(
        with_group_totals(materialized_df, ["key"], size=F.count("*")).inputFiles()
    ) == set(materialized_df.inputFiles())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_with_balanced_tasks(rows, lookup, how):
    skew_join_df = skew_join(rows, lookup, "key", how)
    plain_join_df = rows.join(lookup, "key", how)
    assert_same_rows(skew_join_df, plain_join_df)
    assert get_max_task_share(skew_join_df) < 0.3 < get_max_task_share(plain_join_df)


def test_skew_join_distributes_identical_rows(rows, lookup):
    assert (
        get_max_task_share(skew_join(rows.select("key"), lookup, "key", "left")) < 0.25
    )


def test_skew_join_stays_balanced_when_aqe_demotes_broadcast(spark, rows):
    key = F.when(F.col("id") > 0, F.col("id").cast("string")).otherwise("hot")
    compressible_df = spark.range(3000).select(
        key.alias("key"), F.repeat(F.lit("x"), F.col("id").cast("int") % 2 + 500)
    )
    lookup_df = (
        materialize(compressible_df.toDF("key", "text"))
        .groupBy("key")
        .agg(F.min("text").alias("text"))
    )
    borderline_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(2 * estimated_bytes(lookup_df)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, borderline_broadcast_conf):
        skew_join_df = skew_join(rows, lookup_df, "key")
        plain_join_df = rows.join(lookup_df, "key")
        # AQE demotes the broadcast join only when both the lookup and the next step already shuffle on the join key.
        assert (
            get_max_task_share(skew_join_df, "key", "text")
            < 0.3
            < get_max_task_share(plain_join_df, "key", "text")
        )


def test_skew_join_supports_null_safe_equality(rows, lookup):
    plain_join_df = rows.join(lookup, rows.key.eqNullSafe(lookup.key)).select(
        "line_no", "label"
    )
    assert_same_rows(
        skew_join(rows, lookup, "key", nulls_match=True).select("line_no", "label"),
        plain_join_df,
    )


def test_skew_join_matches_hot_keys_across_integer_types(spark):
    facts_df = spark.range(NUM_ROWS).select((F.col("id") % 2).alias("key"))
    assert (
        skew_join(facts_df, make_dataframe(spark, "key int", [(1,)]), "key").count()
        == NUM_ROWS // 2
    )


def test_skew_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew_join(rows, lookup, "key", "full")


def test_group_totals_match_window_aggregate(rows):
    totals_df = with_group_totals(rows, ["key"], size=F.count("*"))
    assert_same_rows(
        totals_df, rows.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    )
    assert get_max_task_share(totals_df) < 0.25


def test_hot_duplicate_group_is_distributed_across_tasks(rows):
    assert get_max_task_share(mark_duplicates(rows, COPIES_SPEC)) < 0.15
    assert get_max_task_share(trace_reconciliation(rows, COPIES_SPEC)) < 0.15


def test_ranking_is_distributed_across_tasks(rows):
    assert get_max_task_share(with_place(rows, ["value", "line_no"])) < 0.5


def test_fits_broadcast_uses_session_threshold(spark):
    df = spark.range(1000)
    for threshold, expected in (
        ("-1", False),
        ("7k", False),
        ("8KB", True),
        ("10485760b", True),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(df) is expected


def test_size_stats_make_small_aggregate_of_large_table_broadcastable(spark):
    totals_df = spark.range(100_000).groupBy((F.col("id") % 3).alias("key")).count()
    assert with_size_stats(totals_df) is totals_df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(totals_df) and fits_broadcast(
            with_size_stats(totals_df)
        )


def test_large_scan_is_not_repartitioned(spark):
    df = spark.range(10**12)
    assert repartition_small_scan(df, F.col("id")) is df
