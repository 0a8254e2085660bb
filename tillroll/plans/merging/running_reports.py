"""Maintain the headline reports incrementally, so that cost scales with a delivery's changes, not the full history.

A delivery affects an existing line if it resends the line's receipt, or changes a user or product attribute that
the reports use. The history index locates those lines. For dimension changes, lines are retracted from the totals
using the old users and products, then added back using the new ones. Separately, the existing lines of a resent
receipt are replaced with the incoming ones. The two steps are additive, so they can be computed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.operators.sieve import bloom_semi_join
from tillroll.operators.sizing import fits_broadcast, with_size_stats
from tillroll.plans import star
from tillroll.plans.reports import totals
from tillroll.plans.reports.publishing import Report, Snapshot, Tables
from tillroll.plans.reports.totals import ReportTotals
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.indexed_history import RECEIPT, IndexedHistory
from tillroll.sources.table import COMPRESSION, Table
from tillroll.sources.tally import AggregateTable, estimate_bucket_count, sum_by_key
from tillroll.specs import TRANSACTIONS

INDEXED_COLUMNS = (RECEIPT, "user_id", "barcode")

# The dimension columns used by the reports and the monthly summary. Changes to other columns affect no lines.
_USER_COLUMNS = ("id", "created_date", "birth_date")
_PRODUCT_COLUMNS = ("barcode", "brand", "category_1", "category_2", "category_3")
_LINE_COLUMNS = [name for name in TRANSACTIONS.columns if name != "store_name"]
_KEYS = {
    "figures": totals.METRIC_KEY,
    "products": totals.PRODUCT_KEY,
    "buyers": totals.BUYER_KEY,
}


class DimensionChange(NamedTuple):
    """A dimension table `before` and `after` a delivery. `after` is None if the delivery has no rows for it."""

    before: DataFrame
    after: DataFrame | None = None

    @property
    def current(self) -> DataFrame:
        """The dimension table with the delivery applied."""
        return self.before if self.after is None else self.after

    def changed_keys(self, key: str, *columns: str) -> DataFrame:
        """Return the keys whose row count or values in `columns` changed."""
        weighted = self.before.select(key, *columns, _weight(-1)).union(
            self.after.select(key, *columns, _weight(1))
        )
        return materialize(
            sum_by_key(star.filter_not_null(weighted, key), [key, *columns])
            .select(key)
            .distinct()
        )


def compute_deltas(
    history: IndexedHistory,
    incoming: DataFrame | None,
    users: DimensionChange,
    products: DimensionChange,
) -> list[Snapshot]:
    """Return a delivery's deltas as snapshots of lines with `weight` 1 or -1 and the dimensions to join them to.

    Any sum over the old tables, plus the same sum over these snapshots, equals that sum over the new tables.

    Args:
        history: The transaction lines before the delivery, indexed by `INDEXED_COLUMNS`.
        incoming: The delivery's lines with their merge `outcome`, or None if it has no transactions.
    """
    line_deltas, changed_keys = [], []
    if incoming is not None:
        resent_ids = materialize(
            incoming.where(F.col("outcome") == "replaced").select(RECEIPT).distinct(),
            COMPRESSION,
        )
        line_deltas = [
            _weighted(_stored_lines(history, resent_ids), -1),
            _weighted(incoming, 1),
        ]
    if users.after is not None:
        changed_keys.append(users.changed_keys(*_USER_COLUMNS).toDF("user_id"))
    if products.after is not None:
        changed_keys.append(products.changed_keys(*_PRODUCT_COLUMNS))
    if not changed_keys:
        lines = union_all(
            line_deltas or [_weighted(history.table.read((), history.version), 1)]
        )
        return [_build_pruned_snapshot(lines, users.before, products.before)]
    affected = _stored_lines(history, *changed_keys)
    return [
        compute_retraction(affected, users.before, products.before),
        _build_pruned_snapshot(
            union_all([_weighted(affected, 1), *line_deltas]),
            users.current,
            products.current,
        ),
    ]


def compute_retraction(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> Snapshot:
    """Return the delta that retracts existing lines from the totals without replacing them."""
    return _build_pruned_snapshot(_weighted(lines, -1), users, products)


@dataclass(frozen=True)
class IncrementalReports:
    """The persisted aggregates that back the reports.

    The reports read only `figures`, which has roughly one row per brand. `products` and `buyers` hold the counts
    behind the two non-additive metrics. Applying a delta reads only the affected buckets of those two tables.
    """

    figures: AggregateTable
    products: AggregateTable
    buyers: AggregateTable

    @classmethod
    def create(cls, location: str, tables: Tables) -> IncrementalReports:
        """Build the initial aggregate tables under `location` from the full history."""
        spark = tables.transactions.sparkSession
        num_buckets = estimate_bucket_count(tables.transactions)
        full_totals = ReportTotals.of(
            tables.transactions, tables.users, tables.products
        )

        def create_table(name: str, df: DataFrame, num_buckets: int) -> AggregateTable:
            return AggregateTable.create(
                Table(spark, f"{location}/{name}"), _KEYS[name], df, num_buckets
            )

        tasks = [
            partial(create_table, name, getattr(full_totals, name), num_buckets)
            for name in ("products", "buyers")
        ]
        sales, products, buyers = run_concurrently(
            spark, [partial(materialize, full_totals.sales), *tasks]
        )
        metrics = ReportTotals(
            sales, products.table.read(), buyers.table.read()
        ).figures()
        return cls(create_table("figures", metrics, 1), products, buyers)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, versions: Mapping[str, int]
    ) -> IncrementalReports:
        """Open the aggregate tables under `location` at the given `versions`."""
        return cls(
            *(
                AggregateTable(Table(spark, f"{location}/{name}"), key, versions[name])
                for name, key in _KEYS.items()
            )
        )

    @property
    def versions(self) -> dict[str, int]:
        """The version of each aggregate table, which `open` needs to reload this state."""
        return {name: getattr(self, name).version for name in _KEYS}

    def corrected(self, deltas: list[Snapshot]) -> IncrementalReports:
        """Return new aggregates with `compute_deltas` output applied. These are unchanged, so retries are safe."""
        spark = self.figures.table.spark
        change = ReportTotals.sum(
            ReportTotals.of(delta.transactions, delta.users, delta.products)
            for delta in deltas
        )
        tasks = [
            partial(materialize, totals.to_metric_rows(change.sales)),
            partial(_recount, self.products, change.products, totals.product_figures),
            partial(_recount, self.buyers, change.buyers, totals.buyer_figures),
        ]
        sales_delta, (products, product_delta), (buyers, buyer_delta) = (
            run_concurrently(spark, tasks)
        )
        return IncrementalReports(
            self.figures.add(union_all([sales_delta, product_delta, buyer_delta])),
            products,
            buyers,
        )

    def results(self) -> dict[Report, DataFrame]:
        """Build each headline report from the stored metrics, without scanning transactions."""
        return totals.build_reports_from_metrics(self.figures.read())


def _recount(
    counts: AggregateTable, change: DataFrame, figures_of: Callable[..., DataFrame]
) -> tuple[AggregateTable, DataFrame]:
    """Apply `change` and return the updated counts and the metric deltas (new minus old) for the affected keys."""
    change = materialize(change)
    old_counts = counts.lookup(change.select(*counts.key))
    new_counts = sum_by_key(old_counts.unionByName(change), counts.key)
    return counts.add(change), figures_of(new_counts).union(
        figures_of(old_counts, sign=-1)
    )


def _build_pruned_snapshot(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> Snapshot:
    """Build a snapshot with dimensions pruned to the keys in `lines`, so small deltas don't shuffle large tables."""

    def prune_dimension(dimension: DataFrame, key: str, foreign_key: str) -> DataFrame:
        if fits_broadcast(dimension) or lines.count() > dimension.count():
            return dimension
        referenced_keys = with_size_stats(
            lines.select(F.col(foreign_key).alias(key)).distinct()
        )
        return materialize(bloom_semi_join(dimension, referenced_keys), COMPRESSION)

    users = users.select(*_USER_COLUMNS)
    products = products.select(*_PRODUCT_COLUMNS)
    return Snapshot(
        prune_dimension(products, "barcode", "barcode"),
        lines,
        prune_dimension(users, "id", "user_id"),
    )


def _stored_lines(history: IndexedHistory, *keys: DataFrame) -> DataFrame:
    return materialize(history.lines_with(*keys).select(_LINE_COLUMNS), COMPRESSION)


def _weighted(lines: DataFrame, sign: int) -> DataFrame:
    return lines.select(*_LINE_COLUMNS, _weight(sign))


def _weight(sign: int) -> Column:
    return F.lit(sign).cast("long").alias(star.WEIGHT)
