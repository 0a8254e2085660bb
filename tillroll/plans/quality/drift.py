"""Measure data drift between a delivery and the stored history to detect source changes before merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_seconds
from tillroll.functions.measures import ratio, record, sum_where
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.ranking import with_running_totals
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import AMOUNT, TABLES, TIME, CellType, TableSpec

_COLUMN_KEY = ["table_name", "column_name"]
_SIDES = ("delivered", "stored")


def count_values(delivered: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Count value frequencies per column in `delivered` and `stored`, scanning each table once.

    Timestamps and amounts are ordered and go in `number`; other values go in `label`. Both are null for null values.
    """
    combined = delivered.select(*spec.columns, F.lit(True).alias("is_new"))
    combined = combined.unionByName(
        stored.select(*spec.columns, F.lit(False).alias("is_new"))
    )
    # Add an all-null row, counted on neither side, so the columns of empty tables still appear in the output.
    combined = combined.unionByName(
        combined.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    cells = F.array(
        *[
            _build_cell_struct(name, cell_type)
            for name, cell_type in spec.cell_types.items()
        ]
    )
    return (
        combined.select("is_new", F.inline(cells))
        .groupBy(F.lit(spec.name).alias("table_name"), "column_name", "number", "label")
        .agg(
            F.count_if("is_new").alias("delivered"),
            F.count_if(~F.col("is_new")).alias("stored"),
        )
    )


def compute_drift_metrics(counts: DataFrame) -> DataFrame:
    """Compute three drift metrics per column from `count_values` output. Each is null if a side it needs is empty.

    `null_share_change` is the delivered null rate minus the stored null rate. The other metrics ignore nulls.
    `unseen_share` is the fraction of delivered cells whose value is absent from the stored data. `distance` ranges
    from 0 to 1: the Kolmogorov-Smirnov statistic for numbers, and the total variation distance for labels.
    """
    is_number = F.isnotnull("number")
    is_label = F.isnotnull("label")
    non_null_counts = {
        side: F.when(is_number | is_label, F.col(side)).otherwise(0) for side in _SIDES
    }
    running_totals = {
        f"{side}_so_far": count for side, count in non_null_counts.items()
    }
    counts = with_running_totals(
        materialize(counts), ["number", "label"], _COLUMN_KEY, **running_totals
    )

    def abs_share_diff(delivered: Column, stored: Column) -> Column:
        return F.abs(
            ratio(delivered, "delivered_so_far_overall")
            - ratio(stored, "stored_so_far_overall")
        )

    null_share = {
        side: ratio(F.sum(F.col(side) - count), F.sum(side))
        for side, count in non_null_counts.items()
    }
    unseen_count = F.sum(
        F.when(F.col("stored") == 0, non_null_counts["delivered"]).otherwise(0)
    )
    ks_statistic = F.max(F.when(is_number, abs_share_diff(*map(F.col, running_totals))))
    total_variation = sum_where(is_label, abs_share_diff(*non_null_counts.values())) / 2
    return counts.groupBy(_COLUMN_KEY).agg(
        (null_share["delivered"] - null_share["stored"]).alias("null_share_change"),
        ratio(unseen_count, F.sum(non_null_counts["delivered"])).alias("unseen_share"),
        F.coalesce(ks_statistic, total_variation).alias("distance"),
    )


def _build_cell_struct(name: str, cell_type: CellType) -> Column:
    epoch = F.lit("1970-01-01").cast(TIME.data_type)
    number = {
        TIME.data_type: elapsed_seconds(epoch, name),
        AMOUNT.data_type: F.col(name),
    }.get(cell_type.data_type)
    label = F.col(name) if number is None else None
    return record(
        column_name=name,
        number=F.lit(number).cast("decimal(20,6)"),
        label=F.lit(label).cast("string"),
    )


@job
def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the cleaned delivery and the stored history."""
    data = DataFolder(spark, data_dir)
    return compute_drift_metrics(
        union_all(
            count_values(data.cleaned(spec), data.stored(spec), spec) for spec in TABLES
        )
    )
