"""Transactions and users stored as co-bucketed Spark tables, so they can be joined without a shuffle.

Once the users table is too large to broadcast, every job that joins or groups by user shuffles all transaction
lines. Bucketing shuffles them once, at write time. A user with a large share of all lines would skew a bucket,
so these hot users and their lines are stored in separate unbucketed files, where joins distribute them as usual.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.operators.sizing import shuffle_partitions
from tillroll.operators.skew import find_hot_keys, mark_unskewed
from tillroll.session import run_concurrently
from tillroll.sources.table import Segment, Table
from tillroll.specs import TRANSACTIONS, USERS, TableSpec

_USER_KEYS = {TRANSACTIONS: "user_id", USERS: "id"}


class ShopperData(NamedTuple):
    """All `transactions` and `users` rows for a set of user ids."""

    transactions: DataFrame
    users: DataFrame


@dataclass(frozen=True)
class UserBuckets:
    """A bucketed copy of transactions and users in `table`. Any session can read it without a shared catalog."""

    table: Table

    def replace(
        self, transactions: DataFrame, users: DataFrame, buckets: int | None = None
    ) -> None:
        """Atomically overwrite both tables, bucketed by user id. Defaults to one bucket per shuffle partition."""
        buckets = buckets or shuffle_partitions(self.table.spark)
        hot_keys = find_hot_keys(transactions, ["user_id"])
        steps = []
        for spec, df in ((TRANSACTIONS, transactions), (USERS, users)):
            df = df.select(spec.columns)
            unskewed_df = df
            skewed_df = df.where(F.lit(False))
            if hot_keys is not None:
                is_hot = F.xxhash64(_USER_KEYS[spec]) == F.col("_key_hash")
                unskewed_df, skewed_df = (
                    df.join(hot_keys, is_hot, how) for how in ("left_anti", "left_semi")
                )
            steps += [
                partial(self._stage_buckets, unskewed_df, spec, buckets),
                partial(self._stage_crowd, skewed_df, spec),
            ]
        self.table.commit(
            run_concurrently(self.table.spark, steps),
            transactions.schema,
            {"buckets": buckets},
        )

    @property
    def ordinary(self) -> ShopperData:
        """The bucketed data, excluding hot users. Joins and aggregations on user id need no shuffle."""
        return ShopperData(*map(self._open_buckets, _USER_KEYS))

    @property
    def crowded(self) -> ShopperData:
        """The unbucketed data for the few hot users whose lines would skew a bucket."""
        reader = self.table.spark.read
        return ShopperData(
            *(
                reader.schema(spec.schema).parquet(self._path(f"crowded_{spec.name}"))
                for spec in _USER_KEYS
            )
        )

    def per_user(self, transform: Callable[..., DataFrame]) -> DataFrame:
        """Union `transform(transactions=..., users=...)` over both subsets. No row may depend on multiple user ids."""
        return union_all(
            transform(**subset._asdict()) for subset in (self.ordinary, self.crowded)
        )

    def _stage_buckets(self, df: DataFrame, spec: TableSpec, buckets: int) -> Segment:
        key = _USER_KEYS[spec]
        path = f"data/{uuid.uuid4().hex}"
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            _get_catalog_name(path),
            format="parquet",
            path=f"{self.table.address}/{path}",
        )
        return Segment(path, spec.name)

    def _stage_crowd(self, df: DataFrame, spec: TableSpec) -> Segment:
        return Segment(self.table.stage(df)[0].path, f"crowded_{spec.name}")

    def _open_buckets(self, spec: TableSpec) -> DataFrame:
        """Read a bucketed table, registering it if needed because Spark gets bucketing only from the catalog."""
        key = _USER_KEYS[spec]
        path = self._path(spec.name)
        self.table.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_get_catalog_name(path)} ({spec.schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.table.notes()['buckets']} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return mark_unskewed(self.table.spark.table(_get_catalog_name(path)), key)

    def _path(self, name: str) -> str:
        if not self.table.exists():
            raise FileNotFoundError(
                f"Nothing has been laid out at {self.table.location}"
            )
        return f"{self.table.address}/{self.table.piles()[name][0].path}"


def _get_catalog_name(path: str) -> str:
    return f"tillroll_buckets_{path.rpartition('/')[2]}"
