"""Parallel record boundary detection for CSV files whose quoted values contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted value. There are only two possible entry
states, so each file split is scanned speculatively under both and summarized by its exit state under each.
Chaining these summaries in file order resolves the actual entry state of every split.

In a well-formed file, the state is the parity of the preceding quotes. With parity alone, one stray quote would
corrupt the rest of the file, so quotes count only where they can open or close a field. A line that cannot continue
an open value starts a new record, and each line of an unterminated record is emitted as a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.csv_lines import ends_in_open_quote, is_well_formed
from tillroll.functions.measures import or_zero
from tillroll.operators.sizing import repartition_by_keys, estimate_num_partitions
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.scratch import materialize
from tillroll.sources.table import COMPRESSION
from tillroll.specs import LINE_NO

MAX_RECORD_BYTES = 64 * 1024**2

_SPLIT_KEY = ["file_name", "split"]
_ENTRY_STATES = {"outside": False, "inside": True}


def join_records(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Merge lines into one row per record, with its first `line_no`, its `file_name` and its full `line_text`.

    Args:
        lines: `line_no`, `file_name`, `line_text` and the source file `split`, which must follow line order.
            Lines are delimited by LF only. A carriage return is stripped only at the end of a record.
        max_record_bytes: A quote that stays open beyond this size is treated as a stray quote. The lines it spans
            are kept as separate records, so the first of them is later detected as malformed.
    """
    scanned_lines = materialize(
        _scan_splits(
            repartition_by_keys(lines, _SPLIT_KEY, estimate_num_partitions(lines))
        ),
        COMPRESSION,
    )
    resolved_lines = skew_join(
        scanned_lines, materialize(_resolve_split_states(scanned_lines)), _SPLIT_KEY
    ).select(
        LINE_NO,
        "file_name",
        "line_text",
        (F.col("earlier_records") + _select_by_entry_state("records")).alias("record"),
        _select_by_entry_state("starts").alias("starts"),
        (~_select_by_entry_state("open")).alias("ends"),
    )
    is_single_line = F.col("starts") & F.col("ends")
    is_valid = F.bool_or("ends") & (
        F.sum(F.octet_length("line_text") + 1) <= max_record_bytes
    )
    fragments = with_group_totals(
        resolved_lines.where(~is_single_line),
        ["file_name", "record"],
        is_sound=is_valid,
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct(LINE_NO, "line_text")))[
        "line_text"
    ]
    merged_records = fragments.groupBy(
        "file_name", "record", F.when(~F.col("is_sound"), F.col(LINE_NO))
    ).agg(
        F.min(LINE_NO).alias(LINE_NO),
        F.array_join(sorted_texts, "\n").alias("line_text"),
    )
    text = F.col("line_text")
    stripped_text = (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text")
    )
    columns = [LINE_NO, "file_name", stripped_text]
    return (
        resolved_lines.where(is_single_line)
        .select(columns)
        .union(merged_records.select(columns))
    )


def _scan_splits(lines: DataFrame) -> DataFrame:
    """For each entry state, flag whether a line `starts` a record or leaves it `open`, and count `records` so far."""
    text = F.regexp_replace("line_text", r"\r\z", "")
    has_quote = F.col("line_text").contains('"')
    continuation_text = F.concat(F.lit('"'), text)
    opens_quote, stays_open, closes_quote = map(F.col, ("opens", "stays", "closes"))
    flagged_lines = lines.withColumns(
        {
            "opens": has_quote & ends_in_open_quote(text),
            "stays": ~has_quote | ends_in_open_quote(continuation_text),
            "closes": has_quote & is_well_formed(continuation_text),
        }
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy(LINE_NO)
    open_if_inside = stays_open | (~closes_quote & opens_quote)
    flagged_lines = _add_prefix_state(
        flagged_lines, opens_quote, open_if_inside, split_window
    )
    for name, entry_state in _ENTRY_STATES.items():
        is_inside = _state_before(F.lit(entry_state))
        starts_record = ~(is_inside & (stays_open | closes_quote))
        is_open = F.when(is_inside, open_if_inside).otherwise(opens_quote)
        flagged_lines = flagged_lines.withColumns(
            {f"starts_{name}": starts_record, f"open_{name}": is_open}
        )
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    counted_lines = flagged_lines.withColumns(
        {
            f"records_{name}": F.count_if(f"starts_{name}").over(running_window)
            for name in _ENTRY_STATES
        }
    )
    return counted_lines.drop("opens", "stays", "closes", "_is_odd", "_settled")


def _resolve_split_states(scanned_lines: DataFrame) -> DataFrame:
    """Resolve each split's `entered_inside` state and `earlier_records` offset in its file. Sorts one row per split."""
    summary_columns = [
        f"{prefix}_{name}" for prefix in ("open", "records") for name in _ENTRY_STATES
    ]
    splits = scanned_lines.groupBy(_SPLIT_KEY).agg(
        *[F.max_by(column, LINE_NO).alias(column) for column in summary_columns]
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    splits = _add_prefix_state(
        splits, F.col("open_outside"), F.col("open_inside"), file_window
    )
    splits = splits.withColumn("entered_inside", _state_before(F.lit(False)))
    record_offset = F.sum(_select_by_entry_state("records")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.select(
        *_SPLIT_KEY, "entered_inside", or_zero(record_offset).alias("earlier_records")
    )


def _add_prefix_state(
    transitions: DataFrame,
    open_if_outside: Column,
    open_if_inside: Column,
    window: WindowSpec,
) -> DataFrame:
    """Run a prefix scan over the preceding transitions, each of which keeps, toggles or overwrites the quote state.

    `_is_odd` is the parity of all preceding toggles. `_settled` is the last overwrite's value XOR the parity before it.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "_is_odd",
        F.count_if(open_if_outside & ~open_if_inside).over(preceding_window) % 2 == 1,
    )
    base_state = F.when(
        open_if_outside == open_if_inside, open_if_outside != F.col("_is_odd")
    )
    return transitions.withColumn(
        "_settled", F.last(base_state, ignorenulls=True).over(preceding_window)
    )


def _state_before(entry_state: Column) -> Column:
    return F.coalesce("_settled", entry_state) != F.col("_is_odd")


def _select_by_entry_state(prefix: str) -> Column:
    return F.when(F.col("entered_inside"), F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )
