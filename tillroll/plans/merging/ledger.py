"""Track deliveries so that each is applied to a table exactly once.

A delivery is identified by a content fingerprint, which a table records in the same commit as
the delivery's rows. This makes merges idempotent: a rerun, or a restart after an interruption,
skips work that is already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.identity import row_hash
from tillroll.functions.measures import or_zero
from tillroll.operators.cleaning import (
    raw_columns,
    clean,
    inspect_cells,
    filter_without_pushdown,
    drop_null_entities,
)
from tillroll.operators.reconcile import reconcile_items
from tillroll.scratch import scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import CommitMetadata, Table
from tillroll.specs import TableSpec


@dataclass(frozen=True)
class Delivery:
    """A batch of raw, string-typed `rows` for one table, identified by `id`."""

    rows: DataFrame
    spec: TableSpec
    id: str

    @classmethod
    def fingerprinted(cls, df: DataFrame, spec: TableSpec) -> Delivery:
        """Create a delivery with a content-based id, so that it is recognised regardless of file name."""
        return cls(df, spec, fingerprint(df))

    def keyed(self) -> DataFrame:
        """Return the cleaned rows with a non-null entity key."""
        return drop_null_entities(clean(self.rows, self.spec), self.spec)

    def items(self) -> DataFrame:
        """Return the keyed rows, reconciled to one row per item."""
        return reconcile_items(self.keyed(), self.spec).select(self.spec.columns)

    def unkeyed(self) -> DataFrame:
        """Return the raw rows that cannot be merged because their entity key is missing."""
        inspected = inspect_cells(self.rows, self.spec)
        return filter_without_pushdown(inspected, F.isnull(self.spec.entity)).select(
            raw_columns(self.spec)
        )

    def is_in(self, table: Table) -> bool:
        """Return whether this delivery has already been applied to the table."""
        return self.id in get_applied_delivery_ids(table)

    def entry_for(self, table: Table) -> CommitMetadata:
        """Build the commit metadata that records this delivery as applied to the table."""
        return {
            **table.notes(),
            "deliveries": [*get_applied_delivery_ids(table), self.id],
        }

    def reject(self, df: DataFrame, rejects: Table) -> None:
        """Append rows to `rejects`, unless this delivery is already recorded there."""
        if not self.is_in(rejects):
            rejects.append(
                df.withColumn("delivery_id", F.lit(self.id)),
                notes=self.entry_for(rejects),
            )


def fingerprint(df: DataFrame) -> str:
    """Compute a short, order-independent content fingerprint. Assumes the rows are distinct."""
    count, digest = df.agg(
        F.count("*"), F.hex(or_zero(F.bit_xor(row_hash(df.columns))))
    ).first()
    return f"{count}-{digest}"


def get_applied_delivery_ids(table: Table) -> list[str]:
    """Return the ids of the deliveries applied to the table, oldest first."""
    return table.notes().get("deliveries", [])


class WorkingCopy(NamedTuple):
    """A scratch table, the delivery to apply to it, and a table for rejected rows."""

    table: Table
    delivery: Delivery
    rejects: Table


def create_working_copy(
    df: DataFrame,
    data: DataFolder,
    spec: TableSpec,
    write_fn: Callable[[Table, DataFrame], object] = Table.replace,
) -> WorkingCopy:
    """Write `df` to a scratch table and load the data folder's delivery for `spec`."""
    folder = scratch_folder(data.spark)
    table = Table(data.spark, f"{folder}/table")
    tasks = [
        partial(write_fn, table, df),
        partial(Delivery.fingerprinted, data.delivery(spec), spec),
    ]
    _, delivery = run_concurrently(data.spark, tasks)
    return WorkingCopy(table, delivery, Table(data.spark, f"{folder}/rejects"))
