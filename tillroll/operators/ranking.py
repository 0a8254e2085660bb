"""Top-k, ranking, running totals and exact medians, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.measures import or_zero
from tillroll.operators.sizing import repartition_by_keys, repartition_by_range
from tillroll.scratch import materialize


def top_k(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows, overall or per group, with their 1-based row number as `place`.

    Spark's window group limit keeps only each group's top `k` rows per task before the shuffle. It applies
    up to a configured threshold; a larger `k` falls back to filtering a full ranking.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_place(rows, order_by, group_keys)
    else:
        ranked = rows.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
        )
    return ranked.where(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("int")
    )


def with_place(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_keys: Sequence[str] = (),
    num_partitions: int | None = None,
    range_id: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number as `place`, overall or per group. See `with_running_totals` for the options."""
    return with_running_totals(
        rows, order_by, group_keys, num_partitions, range_id, place=F.lit(1)
    ).drop("place_overall")


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_keys: Sequence[str] = (),
    num_partitions: int | None = None,
    range_id: Column | None = None,
    **measures: Column,
) -> DataFrame:
    """Add each measure's running total, including the current row, and its group total as `<name>_overall`.

    Rows are partitioned into ranges of similar size. Each range is summed independently and then offset by
    the total of the preceding ranges, so the group-level window processes only one row per range.
    Spark chooses the number of ranges unless `num_partitions` is given.

    A `range_id` that is non-decreasing in the sort order avoids the range shuffle and materialization, but the
    input must then be cheap to read. Many small ranges balance the load better than one large range per task.
    """
    if range_id is None:
        bucketed = repartition_by_range(rows, [*group_keys, *order_by], num_partitions)
        bucketed = materialize(
            bucketed.withColumn(
                "_range", F.struct(*group_keys, F.spark_partition_id().alias("_number"))
            )
        )
    else:
        bucketed = rows.withColumn(
            "_range", F.struct(*group_keys, range_id.alias("_number"))
        )

    group_window = Window.partitionBy(*[F.col("_range")[key] for key in group_keys])
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = bucketed.groupBy("_range").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = range_sums.select(
        "_range",
        F.struct(
            *[
                or_zero(F.sum(name).over(preceding_window)).alias(name)
                for name in measures
            ]
        ).alias("_earlier"),
        *[F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures],
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_earlier")[name] + or_zero(F.sum(value).over(running_window))
        for name, value in measures.items()
    }
    bucketed = (
        repartition_by_keys(bucketed, ["_range"], num_partitions)
        if num_partitions
        else bucketed
    )
    return (
        bucketed.join(offsets, "_range")
        .withColumns(running_totals)
        .drop("_range", "_earlier")
    )


def lower_medians(
    rows: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact lower `median` of `value_col` and its `row_count` of non-null values."""
    counts = (
        rows.where(F.col(value_col).isNotNull())
        .groupBy(*group_keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    counts = with_running_totals(
        counts, [value_col], group_keys, _through=F.col("_rows")
    )
    row_count = F.col("_through_overall")
    cumulative_count = F.col("_through")
    is_median = (2 * cumulative_count >= row_count) & (
        2 * (cumulative_count - F.col("_rows")) < row_count
    )
    return counts.where(is_median).select(
        *group_keys, F.col(value_col).alias("median"), row_count.alias("row_count")
    )
